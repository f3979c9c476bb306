"""Rare words matched with a frequent word one edit away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(counts: DataFrame, side: str) -> DataFrame:
    """Each word whole (``at`` 0) and without its letter number ``at``: ``(left, at, gone, <side>, <side>_n)``."""
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    cut = counts.select("word", "n", at)
    left = F.concat(F.substr("word", F.lit(1), F.col("at") - 1), F.substr("word", F.col("at") + 1))
    gone = F.when(F.col("at") > 0, F.substr("word", F.col("at"), F.lit(1)))
    return cut.select(
        F.when(F.col("at") > 0, left).otherwise(F.col("word")).alias("left"), F.col("at").alias(f"{side}_at"), gone.alias(f"{side}_gone"),
        F.col("word").alias(side), F.col("n").alias(f"{side}_n"))


def spelling_candidates(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """Rare words with the commonest frequent word one edit away: ``(word, n, suggestion, suggestion_n)``.

    An edit adds, removes or changes a letter, or swaps two neighbours.  Words
    one edit apart are equal once each has lost one letter at most, so an
    equi-join on the shortened words finds them all and pairs few others.
    """
    frequent = counts.where(F.col("n") >= min_count)
    # One row.  No longer word can be one edit away, so that very long runs of letters are never cut up.
    longest = frequent.agg(F.max(F.length("word")).alias("_longest"))
    rare = counts.where(F.col("n") < min_count).join(F.broadcast(longest), F.length("word") <= F.col("_longest") + 1)
    a, b = F.col("word_at"), F.col("suggestion_at")
    added_or_removed = (a == 0) | (b == 0)
    swapped = (F.abs(a - b) == 1) & (F.col("word_gone") == F.col("suggestion_gone"))
    near = _shortened(rare, "word").join(_shortened(frequent, "suggestion"), "left").where(added_or_removed | (a == b) | swapped)
    best = F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best")
    return near.groupBy("word", F.col("word_n").alias("n")).agg(best).select(
        "word", "n", "best.suggestion", (-F.col("best.less")).alias("suggestion_n"))
