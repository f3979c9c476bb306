"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise

# Buckets of one histogram level, as bits of the document's hash, and the number of levels.
BITS = 10
LEVELS = 5


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: int = 3) -> DataFrame:
    """Words each source should give: ``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn, repeating.
    Together they give ``share`` of all words.  No source gives more than
    ``most_repeats`` times what it has; the excess is shared again by weight
    among the others.  That fixed point is found in one pass: with sources
    ordered by capacity per unit of weight, the full ones form a prefix.
    Empty sources give nothing.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * F.lit(float(most_repeats))).alias("cap"),
    )
    by_room = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    # The water level is that of the first source that is not full.
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full") | final.isNull(), F.col("cap")).otherwise(final * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_plan(df: DataFrame, id_col: str, source_col: str, size: Column, weights: Sequence[float],
             share: float = 1.0, most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How a mix takes each source: ``(source, source_size, target, times, below)``, one row per source.

    A source that must give ``q`` times its size and a rest takes every document
    ``q`` times, and once more the documents whose hash lies below a threshold.
    The threshold is found from histograms: words are summed by source and
    hash bucket, the bucket in which the rest runs out is refined by the next
    bits of the hash, and so on.  The rest is met to within half the document
    at the threshold.  ``df`` is read once per level for three narrow columns,
    so give it staged or with a cheap ``size``.

    Documents of one identifier are taken alike.  Null sources form one source.
    Documents without words are taken like any others and add nothing.  Reruns
    agree.  An empty table gives no rows.
    """
    docs = df.select(F.col(source_col).alias("source"), size.cast("bigint").alias("size"), _hash(id_col, seed).alias("h"))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    q = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most_repeats)))
    state = materialise(targets.withColumn("times", F.coalesce(q, F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("times") * F.col("source_size")
    ).withColumn("below", F.lit(0).cast("bigint")))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = docs.join(
            state.select(F.col("source").alias("s"), "below"), F.col("source").eqNullSafe(F.col("s"))
        ).where(F.shiftright("h", shift + BITS) == F.shiftright("below", shift + BITS))
        sums = inside.groupBy("source", F.shiftright("h", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        running = sums.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "s")
        # The first bucket whose words reach past the rest holds the threshold.
        crossing = running.join(state.select(F.col("source").alias("t"), "rest"), F.col("s").eqNullSafe(F.col("t"))).where(
            F.col("upto") > F.col("rest")
        ).groupBy("s").agg(F.min(F.struct("bucket", "upto", "words")).alias("edge"))
        found = state.join(crossing, F.col("source").eqNullSafe(F.col("s")), "left")
        rest = F.col("rest") - (F.col("edge.upto") - F.col("edge.words"))
        if level < LEVELS:
            below = F.shiftleft("edge.bucket", shift)
        else:
            # The last bucket holds one document in practice: take it if that comes nearer.
            below = F.col("edge.bucket") + (2 * rest >= F.col("edge.words")).cast("bigint")
        # One row per source; written so that the next level does not repeat this one.
        state = materialise(found.select(
            "source", "source_size", "target", "times", F.coalesce(rest, F.col("rest")).alias("rest"), F.coalesce(below, F.col("below")).alias("below")
        ))
    return state.drop("rest")


def with_repeats(df: DataFrame, id_col: str, source_col: str, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``df`` plus ``source_size``, ``target`` and ``repeats``: how often the planned mix takes each document.

    Input columns of those names are replaced.  ``seed`` must be that of the plan.
    """
    added = ("source_size", "target", "repeats")
    docs = df.select(F.struct("*").alias("row"), F.col(source_col).alias("its"), _hash(id_col, seed).alias("h"))
    return docs.join(plan, F.col("its").eqNullSafe(F.col("source"))).select(
        *[F.col("row")[c].alias(c) for c in df.columns if c not in added], "source_size", "target",
        (F.col("times") + (F.col("h") < F.col("below")).cast("int")).alias("repeats"),
    )


def _hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND((1 << (BITS * LEVELS)) - 1)
