"""The geometry of the word space: mixtures, weighted divergences, balls and dimensions.

Inputs are a distribution ``(word, context, p)`` and masses ``(word, mass)``.
All pair measures join only shared contexts; the part contributed by
unshared contexts has a closed form.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.divergence import LN2
from lexifield.operators.divergence import all_pairs, both_ways, materialise, normalise_pairs

RADII = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def mixture_distribution(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """Count-weighted mixture of two words: ``(word_a, word_b, context, q)``.

    With ``n = s(w)``, ``n * p(v)`` is just the cell weight, so
    ``q(v) = (c_a(v) + c_b(v)) / (s_a + s_b)``.
    """
    pairs = normalise_pairs(wanted, cells)
    mass = cells.groupBy("word").agg(F.sum("weight").alias("_s"))
    side_a = pairs.join(cells.withColumnRenamed("word", "word_a"), "word_a")
    side_b = pairs.join(cells.withColumnRenamed("word", "word_b"), "word_b")
    both = side_a.select("word_a", "word_b", "context", "weight").unionByName(
        side_b.select("word_a", "word_b", "context", "weight")
    )
    totals = (
        pairs.join(mass.select(F.col("word").alias("word_a"), F.col("_s").alias("_sa")), "word_a")
        .join(mass.select(F.col("word").alias("word_b"), F.col("_s").alias("_sb")), "word_b")
        .select("word_a", "word_b", (F.col("_sa") + F.col("_sb")).alias("_t"))
    )
    return (
        both.groupBy("word_a", "word_b", "context").agg(F.sum("weight").alias("_c"))
        .join(totals, ["word_a", "word_b"])
        .select("word_a", "word_b", "context", (F.col("_c") / F.col("_t")).alias("q"))
    )


def weighted_pair_kl(dist: DataFrame, mass: DataFrame) -> DataFrame:
    """For every pair ``a < b``: ``KL(p_a||q)``, ``KL(p_b||q)`` with the count-weighted mixture ``q``.

    With ``alpha = n_a / (n_a + n_b)``,
    ``KL(p_a||q) = -ln(alpha) + sum over shared v of p_a ln(alpha p_a / q)``
    and symmetrically for ``b``.  Returns ``(word_a, word_b, n_a, n_b, kl_a, kl_b)``.
    """
    m = mass.select("word", F.col("mass").cast("double").alias("_n"))
    d = materialise(dist.join(m, "word"))
    a = d.select(F.col("word").alias("word_a"), "context", F.col("p").alias("p_a"), F.col("_n").alias("n_a"))
    b = d.select(F.col("word").alias("word_b"), "context", F.col("p").alias("p_b"), F.col("_n").alias("n_b"))
    alpha = F.col("n_a") / (F.col("n_a") + F.col("n_b"))
    q = alpha * F.col("p_a") + (1 - alpha) * F.col("p_b")
    shared = (
        a.join(b, "context")
        .where(F.col("word_a") < F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(
            F.sum(F.col("p_a") * F.log(alpha * F.col("p_a") / q)).alias("_sa"),
            F.sum(F.col("p_b") * F.log((1 - alpha) * F.col("p_b") / q)).alias("_sb"),
        )
    )
    pairs = (
        all_pairs(d.select("word"))
        .join(m.select(F.col("word").alias("word_a"), F.col("_n").alias("n_a")), "word_a")
        .join(m.select(F.col("word").alias("word_b"), F.col("_n").alias("n_b")), "word_b")
        .join(shared, ["word_a", "word_b"], "left")
    )
    kl_a = F.greatest(F.lit(0.0), -F.log(alpha) + F.coalesce(F.col("_sa"), F.lit(0.0)))
    kl_b = F.greatest(F.lit(0.0), -F.log(1 - alpha) + F.coalesce(F.col("_sb"), F.lit(0.0)))
    return pairs.select("word_a", "word_b", "n_a", "n_b", kl_a.alias("kl_a"), kl_b.alias("kl_b"))


def weighted_js(pair_kl: DataFrame) -> DataFrame:
    """``score = n_a KL(p_a||q) + n_b KL(p_b||q)`` and ``prob = exp(-score)``."""
    score = F.col("n_a") * F.col("kl_a") + F.col("n_b") * F.col("kl_b")
    return pair_kl.select("word_a", "word_b", score.alias("score"), F.exp(-score).alias("prob"))


def cross_weighted_js(pair_kl: DataFrame) -> DataFrame:
    """The swapped-weight alternative ``n_b KL(p_a||q) + n_a KL(p_b||q)``."""
    score = F.col("n_b") * F.col("kl_a") + F.col("n_a") * F.col("kl_b")
    return pair_kl.select("word_a", "word_b", score.alias("score"))


def weighted_nearest(dist: DataFrame, mass: DataFrame) -> DataFrame:
    """Each word's other word of least count-weighted JS score: ``(word, neighbour, score)``.

    Scores are compared rounded to 10 decimals, then by word.  Pairs that
    share a context are scored through an equi-join on the context.  A pair
    sharing none scores ``(n_a + n_b) H(n_a / (n_a + n_b))``, which grows
    with the partner's mass, so the best such partner is the lightest word
    (ties by word) the word shares nothing with: with words numbered by
    ``(mass, word)``, it is the first id missing among those of the word
    itself and its sharing partners.  No pair is generated that shares
    nothing, so the work follows the shared contexts, not ``k^2``.
    A single word has no row.
    """
    from lexifield.operators.ranking import rank_by_number

    m = mass.select("word", F.col("mass").cast("double").alias("_n"))
    d = materialise(dist.join(m, "word"))
    a = d.select(F.col("word").alias("word_a"), "context", F.col("p").alias("p_a"), F.col("_n").alias("n_a"))
    b = d.select(F.col("word").alias("word_b"), "context", F.col("p").alias("p_b"), F.col("_n").alias("n_b"))
    alpha = F.col("n_a") / (F.col("n_a") + F.col("n_b"))
    q = alpha * F.col("p_a") + (1 - alpha) * F.col("p_b")
    shared = (
        a.join(b, "context")
        .where(F.col("word_a") < F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(
            F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
            F.sum(F.col("p_a") * F.log(alpha * F.col("p_a") / q)).alias("_sa"),
            F.sum(F.col("p_b") * F.log((1 - alpha) * F.col("p_b") / q)).alias("_sb"),
        )
    )
    kl_a = F.greatest(F.lit(0.0), -F.log(alpha) + F.col("_sa"))
    kl_b = F.greatest(F.lit(0.0), -F.log(1 - alpha) + F.col("_sb"))
    # The score is symmetric: each unordered pair is joined and summed once, then given to both words.
    upper = shared.select("word_a", "word_b", (F.col("n_a") * kl_a + F.col("n_b") * kl_b).alias("score"))
    scored = both_ways(materialise(upper), "score")

    words = d.select("word", "_n").distinct()
    idx = rank_by_number(words, F.col("_n"), ["word"], out="idx", descending=False, base=0)
    ids = idx.select(F.col("word").alias("word_b"), F.col("idx").alias("_id"))
    best = F.struct(F.round("score", 10).alias("_r"), F.col("word_b").alias("_o"), F.col("score").alias("_s"))
    nearest = scored.groupBy(F.col("word_a").alias("word")).agg(F.min(best).alias("_b"))
    # The first id that is not taken is 0 or follows a taken one.
    sharing = scored.join(ids, "word_b").select(F.col("word_a").alias("word"), "_id")
    taken = materialise(sharing.unionByName(idx.select("word", F.col("idx").alias("_id"))))
    next_ids = taken.select("word", (F.col("_id") + 1).alias("_id")).unionByName(idx.select("word", F.lit(0).alias("_id")))
    gaps = next_ids.join(taken, ["word", "_id"], "left_anti").groupBy("word").agg(F.min("_id").alias("_gap"))
    lightest = idx.select(F.col("idx").alias("_gap"), F.col("word").alias("_gw"), F.col("_n").alias("_gn"))
    with_gap = idx.join(gaps, "word").join(nearest, "word", "left").join(lightest, "_gap", "left")
    total = F.col("_n") + F.col("_gn")
    apart = -F.col("_n") * F.log(F.col("_n") / total) - F.col("_gn") * F.log(F.col("_gn") / total)
    far = F.when(F.col("_gw").isNotNull(), F.struct(F.round(apart, 10).alias("_r"), F.col("_gw").alias("_o"), apart.alias("_s")))
    chosen = F.least(F.col("_b"), far)
    return with_gap.select("word", chosen.alias("_c")).where(F.col("_c").isNotNull()).select(
        "word", F.col("_c._o").alias("neighbour"), F.col("_c._s").alias("score")
    )


def js_distance(divergences: DataFrame) -> DataFrame:
    """``distance = sqrt(js)``, negative rounding error counted as 0."""
    return divergences.select("word_a", "word_b", F.sqrt(F.greatest(F.col("js"), F.lit(0.0))).alias("distance"))


def ball_mass(shared_js: DataFrame, mass: DataFrame, radii: Sequence[float] = RADII) -> DataFrame:
    """Mass of the words within each radius of a word, itself included: ``(word, radius, mass)``.

    ``shared_js`` holds ``(word_a, word_b, js)`` for pairs sharing a context
    (``a < b``); every other pair lies at ``sqrt(ln 2)``, the largest
    possible distance, so it only counts from that radius on, through the
    total mass minus what the shared pairs already counted.
    """
    m = mass.select("word", F.col("mass").cast("double").alias("_n"))
    both = shared_js.select(F.col("word_a").alias("word"), F.col("word_b").alias("other"), "js").unionByName(
        shared_js.select(F.col("word_b").alias("word"), F.col("word_a").alias("other"), "js")
    ).join(m.select(F.col("word").alias("other"), F.col("_n").alias("_no")), "other")
    radius = F.explode(F.array(*[F.lit(float(r)) for r in radii])).alias("radius")
    near = (
        both.select("word", "js", "_no", radius)
        .where(F.sqrt(F.greatest(F.col("js"), F.lit(0.0))) <= F.col("radius"))
        .groupBy("word", "radius").agg(F.sum("_no").alias("_near"))
    )
    shared_mass = both.groupBy("word").agg(F.sum("_no").alias("_shared"))
    total = m.agg(F.sum("_n").alias("_total"))
    far = F.when(
        F.lit(math.sqrt(LN2)) <= F.col("radius"),
        F.col("_total") - F.col("_n") - F.coalesce(F.col("_shared"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return (
        m.select("word", "_n", radius)
        .join(near, ["word", "radius"], "left")
        .join(shared_mass, "word", "left")
        .crossJoin(F.broadcast(total))
        .select("word", "radius", (F.col("_n") + F.coalesce(F.col("_near"), F.lit(0.0)) + far).alias("mass"))
    )


def distance_cdf(balls: DataFrame, mass: DataFrame) -> DataFrame:
    """Chance that two words drawn by frequency lie within each radius: ``(radius, cdf)``."""
    m = mass.select("word", F.col("mass").cast("double").alias("_n"))
    total = m.agg(F.sum("_n").alias("_total"))
    return (
        balls.join(m, "word")
        .groupBy("radius").agg(F.sum(F.col("_n") * F.col("mass")).alias("_s"))
        .crossJoin(F.broadcast(total))
        .select("radius", (F.col("_s") / (F.col("_total") * F.col("_total"))).alias("cdf"))
    )


def pointwise_dimension(balls: DataFrame, mass: DataFrame) -> DataFrame:
    """Least-squares slope of ``ln mass`` on ``ln radius`` per word, and its mass-weighted mean."""
    m = mass.select("word", F.col("mass").cast("double").alias("_n"))
    dims = balls.groupBy("word").agg(F.regr_slope(F.log("mass"), F.log("radius")).alias("dimension")).join(m, "word")
    mean = dims.agg((F.sum(F.col("_n") * F.col("dimension")) / F.sum("_n")).alias("mean_dimension"))
    return dims.crossJoin(F.broadcast(mean)).select("word", "dimension", "mean_dimension")
