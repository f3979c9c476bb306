"""Word counts and corpus totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.text import explode_words


def word_counts(tokens: DataFrame, keys: Sequence[str] = (), token_col: str = "tokens") -> DataFrame:
    """Occurrences per word: ``(*keys, word, n)``.

    The aggregation is partial on the map side, so a word that makes up a
    large share of all tokens is combined before it is shuffled.
    """
    return (
        explode_words(tokens, keys, F.col(token_col))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def token_total(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``N = sum of n`` per key (one row when there are no keys)."""
    return counts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("total_tokens"))


def frequent_words(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """Words seen at least ``min_count`` times."""
    return counts.where(F.col("n") >= min_count)


def capped_words(counts: DataFrame, docs: DataFrame, min_count: int = 10, ratio: float = 0.1) -> DataFrame:
    """Frequent words whose count is at most ``floor(ratio * documents)``."""
    limit = docs.agg(F.floor(F.lit(ratio) * F.count(F.lit(1))).alias("_cap"))
    return (
        frequent_words(counts, min_count)
        .crossJoin(F.broadcast(limit))
        .where(F.col("n") <= F.col("_cap"))
        .select("word", "n")
    )


def corpus_summary(docs: DataFrame, counts: DataFrame, min_count: int = 10) -> DataFrame:
    """One row: documents, tokens, distinct words and frequent words."""
    d = docs.agg(F.count(F.lit(1)).alias("docs"))
    w = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count_if(F.col("n") >= min_count).alias("frequent_words"),
    )
    return d.crossJoin(w)
