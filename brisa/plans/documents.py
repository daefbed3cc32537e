"""Word counts over the documents table: case-sensitive top-k, stop words,
normalised ASCII words (DataFrame and SQL forms) and the saved full ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import SPANISH_STOP_WORDS, ascii_words, space_tokens
from brisa.operators.relational import spread
from brisa.operators.text import ranked_tokens, token_counts, top_tokens
from brisa.session import job_dir
from brisa.sinks import write_lines


def _documents(spark, base_dir):
    return spread(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("text"))


def _top_sql(k, stop=""):
    return f"""
SELECT word, COUNT(*) AS occurrences, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, word) AS INTEGER) AS rank
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents WHERE text IS NOT NULL)
{stop} GROUP BY word ORDER BY occurrences DESC, word LIMIT {k}
"""


WORD_COUNT_SQL = _top_sql(10)


def word_count(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent space-separated tokens of the documents, case-sensitive."""
    docs = _documents(spark, base_dir).where(F.col("text").isNotNull())
    return top_tokens(docs, space_tokens("text"), k)


WORD_COUNT_STOPWORDS_SQL = _top_sql(20, "WHERE word NOT IN ('que','en','de','y','la','el')")


def word_count_stopwords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top tokens without six Spanish stop words; the empty token still counts."""
    docs = _documents(spark, base_dir).where(F.col("text").isNotNull())
    return top_tokens(docs, space_tokens("text"), k, SPANISH_STOP_WORDS)


WORD_COUNT_NORMALIZED_SQL = """
SELECT word, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def word_count_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lower-cased ASCII word (letters, digits, underscore) with its count."""
    docs = _documents(spark, base_dir)
    return token_counts(docs, ascii_words("text"))


def word_count_normalized_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalised word count written as SQL over a token view."""
    docs = _documents(spark, base_dir)
    docs.select(F.explode(ascii_words("text")).alias("word"), F.lit(1).alias("frequency")) \
        .createOrReplaceTempView("document_tokens")
    return spark.sql("SELECT word, SUM(frequency) AS occurrences FROM document_tokens GROUP BY word")


WORD_COUNT_SAVED_SQL = """
SELECT row_number() OVER (ORDER BY COUNT(*) DESC, word) AS rank, word, COUNT(*) AS occurrences,
       '(''' || word || ''', ' || COUNT(*) || ')' AS line
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word NOT IN ('que','en','de','y','la','el') GROUP BY word
"""


def word_count_saved(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Full ranked word count without stop words, lines in tuple form ``('word', n)``.

    The lines are written in rank order to the text folder ``output``, by default a fresh one.
    """
    docs = _documents(spark, base_dir).where(F.col("text").isNotNull())
    ranked = ranked_tokens(docs, space_tokens("text"), SPANISH_STOP_WORDS)
    result = ranked.select(
        F.col("rank").cast("bigint").alias("rank"), "word", "occurrences",
        F.format_string("('%s', %d)", F.col("word"), F.col("occurrences")).alias("line"))
    write_lines(result, output or job_dir(spark, "word_count_saved"), "line", ["rank"])
    return result
