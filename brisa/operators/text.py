"""Word counts over token arrays: exact counting with map-side combine, ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.operators.relational import global_rank, top_k


def token_counts(df: DataFrame, tokens: Column, stop: Sequence[str] | None = None,
                 word_col: str = "word", count_col: str = "occurrences") -> DataFrame:
    """Occurrences of every token, optionally without stop words.

    The explode and count run in one stage with a partial aggregate, so a very
    common token (the empty one, say) costs one row per task in the shuffle.
    """
    words = df.select(F.explode(tokens).alias(word_col))
    if stop:
        words = words.where(~F.col(word_col).isin(list(stop)))
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col))


def top_tokens(df: DataFrame, tokens: Column, k: int, stop: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code-point order."""
    counts = token_counts(df, tokens, stop)
    ranked = top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("word", "occurrences", "rank")


def ranked_tokens(df: DataFrame, tokens: Column, stop: Sequence[str] | None = None) -> DataFrame:
    """Every distinct token with its rank by occurrences (descending) then token."""
    counts = token_counts(df, tokens, stop)
    return global_rank(counts, [F.col("occurrences").desc(), F.col("word").asc()])
