"""A corpus from raw documents to training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; its result
is written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.mixing import mixed
from brisa.llm.ngram_join import one_per_group
from brisa.llm.packing import pack
from brisa.llm.repeats import without_repeats
from brisa.llm.tables import documents, kept
from brisa.llm.toxicity import fit_toxicity, held_out
from brisa.sources.tables import table_path

REPEATED_BYTES = 200     # about 40 words: passages of 50 words and more are always caught


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores as toxic."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out())
    return fit_toxicity(docs, labels).accepted(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked at 80 % similarity of five-word shingles."""
    return one_per_group(docs, size=5, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere out of the texts."""
    return (without_repeats(docs, length=REPEATED_BYTES)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put documents in training order, each as often as its source's target asks for."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in sequences of 2,048, numbered in training order.

    The order is that of the stored rows. Scans take files by size, so it is
    restored from the files' names, which count up, and the rows' places in them.
    """
    name = F.col("_metadata.file_name")
    return pack(docs, order=[F.char_length(name), name, F.col("_metadata.row_index")])


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_join", remove_near_copies),
    ("suffix_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
