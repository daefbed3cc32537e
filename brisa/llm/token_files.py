"""Token ids of a corpus as ORC files in document order.

ORC keeps integers run-length encoded in stripes that tasks read side by side,
with row indexes for each few thousand rows and a Bloom filter on doc_id: a
lookup of some documents skips the other files, stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.blocks import text_blocks
from brisa.llm.tables import documents, kept
from brisa.llm.tokens import shared_encoder, with_end
from brisa.operators.relational import prefix_sum
from brisa.session import job_dir

SCHEMA = "doc_id long, ids array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "5000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Write (doc_id, ids) of every document to ``path``, in ascending doc_id over files and rows.

    ``docs`` has doc_id and text (null: empty); ``end_id`` follows each text's
    ids. The folder must not exist. An empty table leaves no rows.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder()
        for block in text_blocks(batches):
            ids, upto = with_end(*encoded(block), end_id)
            lists = pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), lists], ["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id")
     .mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The (doc_id, ids) rows written by :func:`write_token_files`; filters on doc_id reach the files' indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.uint32, copy=False)
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "n_tokens", "ids_crc32"])


def token_file_digest(stored: DataFrame) -> DataFrame:
    """Per stored document its place in the stream of all ids, its number of ids and their checksum."""
    each = kept(stored.mapInArrow(_digest, "doc_id long, n_tokens long, ids_crc32 long"), "token_digest")
    return prefix_sum(each, ["doc_id"], "n_tokens", "upto").select(
        "doc_id", (F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def documents_as_token_files(spark, base_dir: str) -> DataFrame:
    """Write all documents as token files below the shared folder and describe what is read back."""
    path = job_dir(spark, "token_files")
    write_token_files(documents(spark, base_dir), path)
    return token_file_digest(read_token_files(spark, path))
