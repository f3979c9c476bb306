"""Approximate operators: bounded memory or sub-quadratic work, with stated error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.operators.divergence import JS_DECIMALS, js_for_pairs, materialise


def approx_distinct(words: DataFrame, keys: list[str], rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct counts per key: ``(*keys, distinct_est)``.

    Sketches merge map-side, so a key holding most rows costs no more than
    any other.  ``rsd = 0.005`` keeps four standard errors within 2%.
    """
    return words.groupBy(*keys).agg(F.approx_count_distinct("word", rsd).alias("distinct_est"))


def heavy_hitters(words: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Frequent words in one pass with bounded memory: ``(word, n_est)``.

    One aggregate holds both the token total ``T`` and a frequent-items sketch
    that errs by less than ``error / 2 * T``.  Reporting estimates of
    ``(support - error / 2) * T`` or more returns every word with ``support * T``
    occurrences and none below ``(support - error) * T``.
    """
    tracked = math.ceil(7 / error)
    # No more words than this can reach the reported share.
    most = math.ceil(1 / (support - error)) + 1
    summary = words.agg(F.count("word").alias("total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return summary.select("total", F.inline("top")).where(
        F.col("count") >= F.lit(support - error / 2) * F.col("total")
    ).select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("n_est"))


def signatures(dist: DataFrame, draws: int) -> DataFrame:
    """``draws`` seeded contexts of every word: ``(word, draw, context)``.

    Each draw takes the context of least ``-ln(u) / p``, where ``u`` in (0, 1)
    is a hash of draw and context.  Any context can be drawn, with
    probability ``p``, and words of similar distributions draw the same one.
    """
    u = (F.shiftrightunsigned(F.xxhash64("draw", "context"), 12) + F.lit(0.5)) / F.lit(2.0**52)
    drawn = dist.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    least = F.min(F.struct((-F.log(u) / F.col("p")).alias("e"), "context"))
    return drawn.groupBy("word", "draw").agg(least.alias("_l")).select("word", "draw", F.col("_l.context").alias("context"))


def approx_nearest(dist: DataFrame, draws: int = 16) -> DataFrame:
    """Near neighbours without comparing all pairs: ``(word, neighbour, js)``.

    Candidates are the words that drew the same context in one of ``draws``
    signatures; their JS is computed exactly and the least wins (rounded,
    ties by word).  A word without candidates is compared with every word it
    shares a context with.  One that shares none is at ``ln 2`` from all
    others and gets the first of them in binary order.
    """
    dist = materialise(dist)
    drawn = materialise(signatures(dist, draws))
    a, b = (drawn.withColumnRenamed("word", w) for w in ("word_a", "word_b"))
    cand = materialise(a.join(b, ["draw", "context"]).where(F.col("word_a") < F.col("word_b")).select("word_a", "word_b").distinct())
    words = dist.select("word").distinct()
    covered = cand.select(F.explode(F.array("word_a", "word_b")).alias("word"))
    lonely = materialise(words.join(covered, "word", "left_anti"))
    others = dist.select(F.col("word").alias("word_b"), "context")
    shared = materialise(
        dist.join(lonely, "word", "left_semi").select(F.col("word").alias("word_a"), "context")
        .join(others, "context").where(F.col("word_a") != F.col("word_b")).select("word_a", "word_b").distinct()
    )
    first_two = words.orderBy("word").limit(2).agg(F.collect_list("word").alias("_two"))
    apart = (
        lonely.join(shared.select(F.col("word_a").alias("word")), "word", "left_anti")
        .crossJoin(F.broadcast(first_two))
        .select(F.col("word").alias("word_a"), F.when(F.get("_two", 0) == F.col("word"), F.get("_two", 1)).otherwise(F.get("_two", 0)).alias("word_b"))
        .where(F.col("word_b").isNotNull())
    )
    js = js_for_pairs(dist, cand.unionByName(shared).unionByName(apart))
    both = js.select(F.col("word_a").alias("word"), F.col("word_b").alias("neighbour"), "js").unionByName(
        js.select(F.col("word_b").alias("word"), F.col("word_a").alias("neighbour"), "js")
    )
    best = both.groupBy("word").agg(F.min(F.struct(F.round("js", JS_DECIMALS).alias("_r"), "neighbour", "js")).alias("_b"))
    return best.select("word", F.col("_b.neighbour").alias("neighbour"), F.col("_b.js").alias("js"))
