"""A flat map of words on which those with similar distributions lie close together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexifield.functions.divergence import LN2
from lexifield.operators.divergence import both_ways, materialise, shared_js

# Directions followed at once; more than the two wanted, so that these settle in fewer rounds.
DIRECTIONS = 8
# Rounds end when the two largest eigenvalues' sum grows by less than this share.
SETTLED = 1e-5
# Directions shorter than this share of the longest are rounding errors.
NOTHING = 1e-8


def _products(rows: DataFrame, a: str, b: str, size: int) -> np.ndarray:
    """The ``size`` by ``size`` inner products of the columns held in two arrays."""
    sums = [F.sum(F.get(a, F.lit(i)) * F.get(b, F.lit(j))) for i in range(size) for j in range(size)]
    found = np.array(rows.agg(F.array(*sums)).first()[0], dtype=float).reshape(size, size)
    return (found + found.T) / 2


def _turned(column: str, by: np.ndarray) -> Column:
    """A row's array times a small matrix."""
    return F.array(*[sum((F.get(column, F.lit(i)) * float(x) for i, x in enumerate(turn)), F.lit(0.0)) for turn in by.T])


def word_map(dist: DataFrame, mass: DataFrame) -> DataFrame:
    """Two coordinates per word from classical scaling: ``(word, mass, x, y)``.

    JS is a squared distance between points of a space with many dimensions;
    ``x`` and ``y`` are the two directions in which the points, weighted by
    ``mass``, spread most.  They are the leading eigenvectors of a matrix with
    a row and column per word, which is never built: words that share no
    context are all at ``ln 2``, so a multiplication is a join with the pairs
    that do share one, plus a few sums over all words.  Only matrices of
    ``DIRECTIONS`` rows reach the driver.  Missing directions are 0.
    """
    dist = materialise(dist)
    near = materialise(both_ways(shared_js(dist), "js").select("word_a", "word_b", (LN2 - F.col("js")).alias("near")))
    weights = materialise(mass.select("word", F.col("mass").cast("double").alias("mass")).join(dist.select("word").distinct(), "word"))
    total = weights.agg(F.sum("mass")).first()[0]
    if total is None:
        return weights.select("word", "mass", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    closeness = near.join(weights.withColumnRenamed("word", "word_b"), "word_b").groupBy(F.col("word_a").alias("word")).agg(
        F.sum(F.col("mass") * F.col("near")).alias("_close"))
    # A word's mean divergence from all words, and the mean of those.
    apart = (LN2 * (total - F.col("mass")) - F.coalesce("_close", F.lit(0.0))) / total
    words = materialise(weights.join(closeness, "word", "left").select("word", "mass", F.sqrt("mass").alias("root"), apart.alias("apart")))
    middle = words.agg(F.sum(F.col("mass") * F.col("apart"))).first()[0] / total

    seeded = [F.xxhash64("word", F.lit(i)) / float(2**63) for i in range(DIRECTIONS)]
    image, size, last = words.withColumn("image", F.array(*seeded)), DIRECTIONS, None
    while True:
        lengths, axes = np.linalg.eigh(_products(image, "image", "image", size))
        kept = lengths > max(lengths.max(), 0) * NOTHING
        size = int(kept.sum())
        if not size:
            return weights.select("word", "mass", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
        at = materialise(image.select("word", "mass", "root", "apart", _turned("image", axes[:, kept] / np.sqrt(lengths[kept])).alias("at")))
        part = lambda i: F.get("at", F.lit(i))
        sums = at.agg(*[F.sum(F.col("root") * part(i)) for i in range(size)], *[F.sum(F.col("root") * F.col("apart") * part(i)) for i in range(size)]).first()
        met = near.join(at.select(F.col("word").alias("word_b"), "root", "at"), "word_b").groupBy(F.col("word_a").alias("word")).agg(
            F.array(*[F.sum(F.col("near") * F.col("root") * part(i)) for i in range(size)]).alias("_met"))
        moved = [F.col("root") / 2 * ((F.col("apart") - middle - LN2) * sums[i] + sums[size + i] + LN2 * F.col("root") * part(i)
                                      + F.coalesce(F.get("_met", F.lit(i)), F.lit(0.0))) for i in range(size)]
        image = materialise(at.join(met, "word", "left").select("word", "mass", "root", "apart", "at", F.array(*moved).alias("image")))
        values, turns = np.linalg.eigh(_products(image, "at", "image", size))
        now = values[-2:].sum()
        if last is not None and now <= last * (1 + SETTLED):
            break
        last = now
    # An eigenvalue that is only a rounding error beside the masses counts as 0.
    values = np.where(values > total * 1e-12, values, 0.0)
    leading = (turns * np.sqrt(values))[:, ::-1][:, :2]
    leading = np.pad(leading, ((0, 0), (0, 2 - leading.shape[1])))
    return image.select("word", "mass", "root", _turned("at", leading).alias("_xy")).select(
        "word", "mass", (F.get("_xy", F.lit(0)) / F.col("root")).alias("x"), (F.get("_xy", F.lit(1)) / F.col("root")).alias("y"))
