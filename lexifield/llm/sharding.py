"""Uniform shuffle of a table into shards of exact size, without sorting it.

A shuffle of rows that sit in ``p`` partitions into ``s`` shards has a
communication matrix: how many rows go from each partition to each shard.
Its row sums are the partition sizes and its column sums the shard sizes, and
under a uniform shuffle it follows the (multivariate) hypergeometric law.
``shard_rows`` draws that matrix first, from ``p`` numbers.  Every row then
knows its shard and its slot there by arithmetic alone: a permutation of its
partition picks the shard, and a permutation of the shard picks the slot.
One exchange moves the rows; no window or sort runs over them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise

# Rounds of the swap-or-not permutation; its distance from uniform falls exponentially in them.
ROUNDS = 40
# Proposals of the rejection sampler: each is taken with probability over 0.5.
PROPOSALS = 128
# monotonically_increasing_id keeps the partition above this bit and the row's position below it.
POSITION_BITS = 33


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) set by ``key``."""
    return (F.pmod(F.xxhash64(*key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def _log_factorial(x: Column) -> Column:
    """``ln x!``: exact to 20, then Stirling's series (error below 1e-12)."""
    series = (
        (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    )
    return F.when(x <= 20, F.log(F.factorial(x.cast("int")))).otherwise(series)


def hypergeometric(good: Column, bad: Column, sample: Column, *key: Column) -> Column:
    """How many of ``sample`` draws without replacement are ``good``; ``key`` sets the outcome.

    The rarer kind and the smaller of sample and rest are drawn, then mirrored
    back.  Up to 20 possible hits are summed exactly (inversion); beyond, the
    ratio-of-uniforms rejection sampler of Stadlober takes constant time
    whatever the counts.
    """
    total = good + bad
    case = F.struct(
        F.least(good, bad).cast("double").alias("rare"),
        F.greatest(good, bad).cast("double").alias("common"),
        F.least(sample, total - sample).cast("double").alias("m"),
    )

    def log_weight(c, k):
        return -(_log_factorial(k) + _log_factorial(c["rare"] - k) + _log_factorial(c["m"] - k)
                 + _log_factorial(c["common"] - c["m"] + k))

    def log_total(c):
        n = c["rare"] + c["common"]
        return (_log_factorial(c["m"]) + _log_factorial(n - c["m"]) - _log_factorial(n)
                + _log_factorial(c["rare"]) + _log_factorial(c["common"]))

    def by_inversion(c):
        start = F.struct(_uniform(*key, F.lit(0)).alias("left"), F.lit(-1.0).alias("k"))

        def step(s, k):
            k = k.cast("double")
            left = s["left"] - F.exp(log_total(c) + log_weight(c, k))
            return F.when(s["left"] > 0, F.struct(left.alias("left"), k.alias("k"))).otherwise(s)

        return F.aggregate(F.sequence(F.lit(0), F.least(c["rare"], c["m"]).cast("int")), start, step, lambda s: s["k"])

    def by_rejection(c):
        share = c["rare"] / (c["rare"] + c["common"])
        n = c["rare"] + c["common"]
        deviation = F.sqrt((n - c["m"]) * c["m"] * share * (1 - share) / (n - 1) + 0.5)
        hat = F.struct(
            (c["m"] * share + 0.5).alias("centre"),
            # Stadlober's constants 2 sqrt(2/e) and 3 - 2 sqrt(3/e)
            (2 * math.sqrt(2 / math.e) * deviation + (3 - 2 * math.sqrt(3 / math.e))).alias("width"),
            F.floor((c["m"] + 1) * (c["rare"] + 1) / (n + 2)).cast("double").alias("mode"),
        )

        def draw(h):
            def propose(taken, i):
                x, y = _uniform(*key, i, F.lit(1)), _uniform(*key, i, F.lit(2))
                k = F.floor(h["centre"] + h["width"] * (y - 0.5) / x).cast("double")
                inside = (k >= 0) & (k <= F.least(c["rare"], c["m"]))
                accepted = inside & (2 * F.log(x) <= log_weight(c, k) - log_weight(c, h["mode"]))
                return F.coalesce(taken, F.when(accepted, k))

            return F.coalesce(
                F.aggregate(F.sequence(F.lit(1), F.lit(PROPOSALS)), F.lit(None).cast("double"), propose), h["mode"]
            )

        return _let(hat, draw)

    def mirrored(c):
        hits = F.when(F.least(c["rare"], c["m"]) <= 20, by_inversion(c)).otherwise(by_rejection(c))
        return _let(hits, lambda h: F.when(good <= bad, h).otherwise(c["m"] - h))

    drawn = _let(case, lambda c: _let(mirrored(c), lambda h: F.when(sample <= total - sample, h).otherwise(good - h)))
    return drawn.cast("bigint")


def _split_columns(columns: Column, sample: Column, *key: Column) -> Column:
    """Deal ``sample`` items over columns holding the given counts: one hypergeometric draw after another."""
    state = F.struct(
        F.array().cast("array<bigint>").alias("taken"), sample.cast("bigint").alias("left"),
        F.aggregate(columns, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("rest"),
    )

    def step(s, column):
        draw = hypergeometric(column, s["rest"] - column, s["left"], *key, F.size(s["taken"]))
        return _let(draw, lambda d: F.struct(
            F.concat(s["taken"], F.array(d)).alias("taken"), (s["left"] - d).alias("left"), (s["rest"] - column).alias("rest"),
        ))

    return F.aggregate(columns, state, step, lambda s: s["taken"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Draw how many rows each partition sends to each shard.

    ``sizes`` is ``(part, n)`` with distinct parts.  Partitions are halved
    again and again, and each half draws its share of every shard's rows, so
    the halves of one level are drawn in parallel.  Returns ``(part, n, sends,
    base)``: rows sent to each shard, and the rows that earlier partitions
    send there.
    """
    known = sizes.agg(F.count(F.lit(1)).alias("parts"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()
    share = [known["rows"] // shards + (i < known["rows"] % shards) for i in range(shards)]
    zeros = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda _: F.lit(0).cast("bigint"))
    nodes = sizes.agg(F.array_sort(F.collect_list(F.struct("part", F.col("n").cast("bigint").alias("n")))).alias("parts")).select(
        "parts", F.array(*[F.lit(x).cast("bigint") for x in share]).alias("sends"), zeros.alias("base")
    )
    for level in range(max(0, known["parts"] - 1).bit_length()):
        half = F.ceil(F.size("parts") / 2).cast("int")
        first = F.slice("parts", F.lit(1), half)
        rows = F.aggregate(first, F.lit(0).cast("bigint"), lambda a, p: a + p["n"])
        drawn = nodes.withColumn(
            "left", F.when(F.size("parts") > 1, _split_columns(F.col("sends"), rows, F.lit(seed), F.lit(level), F.col("parts")[0]["part"]))
        )
        whole = F.struct("parts", "sends", "base")
        lower = F.struct(first.alias("parts"), F.col("left").alias("sends"), F.col("base"))
        upper = F.struct(
            F.slice("parts", half + 1, F.size("parts")).alias("parts"),
            F.zip_with("sends", "left", lambda a, b: a - b).alias("sends"),
            F.zip_with("base", "left", lambda a, b: a + b).alias("base"),
        )
        nodes = drawn.select(F.explode(F.when(F.size("parts") > 1, F.array(lower, upper)).otherwise(F.array(whole))).alias("node")).select("node.*")
        if level % 6 == 5:
            nodes = nodes.repartition(F.col("parts")[0]["part"])
    return nodes.where(F.size("parts") > 0).select(F.col("parts")[0]["part"].alias("part"), F.col("parts")[0]["n"].alias("n"), "sends", "base")


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """The place of ``x`` in a random permutation of ``0 .. n-1`` set by ``key``.

    The swap-or-not shuffle: each round pairs ``x`` with ``(k - x) mod n`` and
    a bit shared by the pair says whether the two swap, so it is a bijection
    for every ``n`` and needs no state.
    """
    def swap(at, i):
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), n) - at, n)
        return _let(partner, lambda p: F.when(F.xxhash64(*key, i, F.greatest(at, p)) % 2 == 0, p).otherwise(at))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x, swap)


def shard_rows(df: DataFrame, shards: int, seed: int = 0, rows_per_task: int = 20_000, stage: bool = True) -> DataFrame:
    """Deal all rows of ``df`` into ``shards`` shards, uniformly at random.

    Adds ``shard`` (from 0; shard sizes differ by one row at most) and ``slot``
    (``0 .. size-1`` within the shard, a random order); input columns of those
    names are replaced.  Repeated rows, nulls and copies are rows like any
    other, and no column's values matter, so no key can make a hot shard.  An
    empty table gives no rows.

    Places follow from each row's position in its partition, so two reads of
    ``df`` must meet the same rows in the same order.  ``stage`` writes the
    rows to the shared folder first to make sure of it; switch it off for a
    plain scan of stored files, which has that property already.  The rows
    are handed on in tasks of about ``rows_per_task`` rows of one shard.
    """
    if stage:
        df = materialise(df)
    at = F.monotonically_increasing_id()
    rows = df.select(F.struct("*").alias("row"), at.alias("at")).select(
        "row", F.shiftright("at", POSITION_BITS).alias("part"), F.col("at").bitwiseAND((1 << POSITION_BITS) - 1).alias("k")
    )
    sizes = materialise(df.select(F.shiftright(at, POSITION_BITS).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    matrix = materialise(communication_matrix(sizes, shards, seed))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    # ends[s] = rows of the partition that go to shards 0..s
    ends = F.aggregate("sends", F.array().cast("array<bigint>"), lambda a, x: F.concat(a, F.array(x + F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)))))
    places = rows.join(matrix.select("part", "n", "base", "sends", ends.alias("ends")), "part").withColumn(
        "k", permuted(F.col("k"), F.col("n"), F.lit(seed), F.col("part"))
    )
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(shards.bit_length()))])
    shard = F.aggregate(steps, F.lit(0), lambda s, step: F.when(
        (s + step <= shards) & (F.get("ends", s + step - 1) <= F.col("k")), s + step).otherwise(s))
    size = F.lit(total // shards) + (F.col("shard") < total % shards).cast("bigint")
    index = F.get("base", F.col("shard")) + F.col("k") - F.get("ends", F.col("shard")) + F.get("sends", F.col("shard"))
    dealt = places.withColumn("shard", shard).withColumn("slot", permuted(index, size, F.lit(seed + 1), F.col("shard")))
    return (
        dealt.select("row", "shard", "slot")
        .repartition("shard", F.floor(F.col("slot") / rows_per_task))
        .select(*[F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
    )
