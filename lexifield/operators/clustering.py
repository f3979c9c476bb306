"""Clusters of words: nearest-center summaries and canopies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise


def cluster_summary(assignments: DataFrame) -> DataFrame:
    """Members, size and plain mean JS per center: ``(center, members, size, mean_js)``."""
    return assignments.groupBy("center").agg(
        F.array_sort(F.collect_list("word")).alias("members"),
        F.count(F.lit(1)).alias("size"),
        F.avg("js").alias("mean_js"),
    )


def cluster_report(clusters: DataFrame) -> DataFrame:
    """Text form of clusters: ``(center, header, member_list)``.

    ``header`` is ``center (mean_js)`` and ``member_list`` the sorted members
    joined by ``', '``.
    """
    return clusters.select(
        "center",
        F.format_string("%s (%s)", F.col("center"), F.col("mean_js").cast("string")).alias("header"),
        F.array_join("members", ", ").alias("member_list"),
    )


def priorities(words: DataFrame, seed: int) -> DataFrame:
    """A seeded random order of words: ``(word, pri)``; ties broken by word."""
    return words.select("word").distinct().withColumn("pri", F.xxhash64(F.lit(seed), F.col("word")))


def _earlier(pri_a, word_a, pri_b, word_b):
    return (pri_a < pri_b) | ((pri_a == pri_b) & (word_a < word_b))


def canopy_centers(words: DataFrame, edges: DataFrame, t2: float, seed: int = 1000) -> DataFrame:
    """Canopy centers: the greedy maximal independent set of ``js <= t2`` in seeded order.

    Picking a random remaining word, making it a center and removing every
    remaining word within ``t2`` is the same as walking a random order, and
    its centers are the greedy independent set in that order.  That set is
    found in parallel rounds: a live word with no live neighbour earlier in
    the order becomes a center; centers and their neighbours leave.  Each
    round cuts its lineage with a reliable checkpoint.  Returns
    ``(word, pri)`` of the centers.
    """
    from lexifield.sources.tables import checkpoint_dir

    checkpoint_dir(words.sparkSession)
    pri = priorities(words, seed).checkpoint()
    if pri.isEmpty():
        return pri
    near = edges.where(F.col("js") <= t2).select(F.col("word_a").alias("u"), F.col("word_b").alias("v"))
    near = near.unionByName(near.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    live = pri
    rounds = []
    while True:
        live_u = live.select(F.col("word").alias("u"), F.col("pri").alias("pu"))
        live_v = live.select(F.col("word").alias("v"), F.col("pri").alias("pv"))
        beaten = (
            near.join(live_u, "u").join(live_v, "v")
            .where(_earlier(F.col("pv"), F.col("v"), F.col("pu"), F.col("u")))
            .select(F.col("u").alias("word"))
            .distinct()
        )
        # Some live word is always earliest among its live neighbours, so each round adds a center.
        fresh = live.join(beaten, "word", "left_anti").checkpoint()
        rounds.append(fresh)
        gone = near.join(fresh.select(F.col("word").alias("u")), "u").select(F.col("v").alias("word"))
        live = live.join(fresh, "word", "left_anti").join(gone, "word", "left_anti").checkpoint()
        if live.isEmpty():
            break
    centers = rounds[0]
    for fresh in rounds[1:]:
        centers = centers.unionByName(fresh)
    return centers


def canopies(words: DataFrame, edges: DataFrame, t1: float = 0.25, t2: float = 0.25, seed: int = 1000) -> DataFrame:
    """Canopy membership ``(word, center, js)``.

    ``word`` is in the canopy of ``center`` when ``js <= t1`` and the center
    comes no later than the first center within ``t2`` of the word; a
    center is in its own canopy at 0.  With ``t1 == t2`` every word is in
    exactly one canopy.
    """
    if t1 < t2:
        raise ValueError("canopies need t1 >= t2")
    centers = canopy_centers(words, edges, t2, seed)
    both = edges.select("word_a", "word_b", "js").unionByName(
        edges.select(F.col("word_b").alias("word_a"), F.col("word_a").alias("word_b"), "js")
    )
    c = centers.select(F.col("word").alias("center"), F.col("pri").alias("cpri"))
    links = both.join(c, both.word_a == c.center).select("center", "cpri", F.col("word_b").alias("word"), "js")
    links = links.unionByName(c.select("center", "cpri", F.col("center").alias("word"), F.lit(0.0).alias("js")))
    first = (
        links.where(F.col("js") <= t2)
        .groupBy("word")
        .agg(F.min(F.struct("cpri", "center")).alias("_first"))
    )
    return (
        links.where(F.col("js") <= t1)
        .join(first, "word")
        .where(F.struct("cpri", "center") <= F.col("_first"))
        .select("word", "center", "js")
    )


def divergence_clusters(cells: DataFrame, start: DataFrame, clusters: int, tolerance: float = 0.001) -> DataFrame:
    """Words regrouped until their clusters' pooled distributions describe them as well as they can: ``(word, center, kl)``.

    ``cells`` is ``(word, context, weight)`` and ``start`` a first grouping
    ``(word, cluster)`` into clusters numbered from 0.  Each round pools the
    cells of every cluster and moves each word to the cluster of least
    ``KL(word || cluster)``; neither step can raise the loss, the sum of all
    words' weight times KL.  The grouping returned is one from which another
    round would lower the loss by ``tolerance`` (a share) at most.  ``center`` is
    the heaviest word of a cluster, ties to the first in binary order.

    A context's pooled weights are one row with a number per cluster, so a
    round joins each cell once and sums all clusters side by side.
    """
    number = range(clusters)
    words = materialise(cells.groupBy("word").agg(
        F.sum("weight").alias("total"), F.sum(F.col("weight") * F.log("weight")).alias("_own")))
    grouping, last, loss = materialise(start), None, None
    while True:
        of = lambda i, value: F.sum(F.when(F.col("cluster") == i, F.col(value)))
        # One row with a number per cluster; an emptied cluster stays empty.
        pooled = words.join(grouping, "word").agg(*[of(i, "total").alias(str(i)) for i in number]).first()
        share = lambda i: F.coalesce(F.log(of(i, "weight") / F.lit(pooled[i])), F.lit(float("-inf")))
        contexts = cells.join(grouping, "word").groupBy("context").agg(F.array(*map(share, number)).alias("_logs"))
        # A cluster that lacks one of a word's contexts is infinitely far from it.
        cross = cells.join(contexts, "context").groupBy("word").agg(
            F.array(*[F.sum(F.col("weight") * F.get("_logs", F.lit(i))) for i in number]).alias("_cross"))
        away = lambda at: (F.col("_own") - at) / F.col("total") - F.log("total")
        moved = materialise(words.join(grouping, "word").join(cross, "word").select(
            "word", "total", "cluster", F.greatest(F.lit(0.0), away(F.get("_cross", F.col("cluster")))).alias("kl"),
            (F.array_position("_cross", F.array_max("_cross")) - 1).cast("int").alias("next")))
        now = moved.agg(F.sum(F.col("total") * F.col("kl"))).first()[0] or 0.0
        if last is not None and now >= loss * (1 - tolerance):
            break
        last, loss, grouping = moved, now, moved.select("word", F.col("next").alias("cluster"))
    centers = last.groupBy("cluster").agg(F.min(F.struct((-F.col("total")).alias("t"), "word")).getField("word").alias("center"))
    return last.join(centers, "cluster").select("word", "center", "kl")
