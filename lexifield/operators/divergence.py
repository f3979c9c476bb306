"""Distributions over contexts and the divergences between them.

Cells are ``(word, context, weight)``; a distribution is
``(word, context, p)`` with each word's ``p`` summing to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.divergence import LN2, clamp_js, js_term
from lexifield.operators.counting import token_total
from lexifield.operators.ranking import rank_by_string

# Divergences are compared after rounding to this many decimals, then by word.
JS_DECIMALS = 10

# Words of one context that a task pairs with as many others; a context of more words is cut into blocks.
WORDS_PER_BLOCK = 1000

# Words of a block that a task compares with another block, and the fewest blocks, so that few words keep all tasks busy too.
WORDS_COMPARED = 4096
LEAST_BLOCKS = 8
# Words whose terms for one context are worked out at once.
ROWS_AT_ONCE = 256


def _attach(df: DataFrame, one_row_per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a table holding one row per key (or one row in all)."""
    if keys:
        return df.join(one_row_per_key, list(keys))
    return df.crossJoin(F.broadcast(one_row_per_key))


def background_distribution(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``q(v) = n(v) / N`` over all words, rare ones included: ``(*keys, context, q)``."""
    total = token_total(counts, keys)
    return _attach(counts, total, keys).select(
        *keys, F.col("word").alias("context"), (F.col("n") / F.col("total_tokens")).alias("q")
    )


def context_distribution(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Normalise each word's cells to sum to one: ``(*keys, word, context, p)``."""
    return with_row_totals(cells, keys).select(*keys, "word", "context", (F.col("weight") / F.col("total")).alias("p"))


def with_row_totals(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``cells`` plus ``total``, the weight of all cells of the same word.

    The totals are summed on the map side and joined back, so the cells of a
    common word need not meet in one task, as they would in a window.
    ``cells`` is read twice: store it first if it is costly to make.
    """
    return cells.join(cells.groupBy(*keys, "word").agg(F.sum("weight").alias("total")), [*keys, "word"])


def pair_statistics(cells: DataFrame, counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each cell with its word's row total and its context's corpus count."""
    ctx = counts.select(*keys, F.col("word").alias("context"), F.col("n").alias("context_n"))
    return with_row_totals(cells, keys).join(ctx, [*keys, "context"]).select(
        *keys, "word", "context", "weight", "total", "context_n"
    )


def kl_scores(cells: DataFrame, counts: DataFrame, keys: Sequence[str] = (), min_count: int = 10,
              context_min_count: int = 0) -> DataFrame:
    """KL divergence of each frequent word's context distribution from ``q = n/N``.

    ``KL(w) = sum_v p ln(p/q)`` with ``p = c/s``.  Expanding the logarithm,

        KL(w) = (sum_v c (ln c - ln n(v))) / s + ln N - ln s

    so one grouped sum per word suffices: no row total is joined back onto
    the cells and no window runs over them.  Only ``n(context)`` is joined,
    on the cells' context.  Words are filtered by ``n(word) >= min_count``
    after the per-word sum, on a table with one row per word; contexts
    with ``n(context) < context_min_count`` are pruned before the sum.

    Returns ``(*keys, word, n, total, kl)`` for frequent words with cells.
    """
    ctx = counts.select(*keys, F.col("word").alias("context"), F.col("n").alias("_nv"))
    per_word = (
        cells.join(ctx, [*keys, "context"])
        .where(F.col("_nv") >= context_min_count)
        .groupBy(*keys, "word")
        .agg(
            F.sum("weight").alias("total"),
            F.sum(F.col("weight") * (F.log("weight") - F.log("_nv"))).alias("_a"),
        )
    )
    frequent = counts.where(F.col("n") >= min_count)
    scored = _attach(per_word.join(frequent, [*keys, "word"]), token_total(counts, keys), keys)
    kl = F.col("_a") / F.col("total") + F.log("total_tokens") - F.log("total")
    return scored.select(*keys, "word", "n", "total", kl.alias("kl"))


def word_index(words: DataFrame) -> DataFrame:
    """Dense ids from 0 for distinct words in binary order: ``(word, idx)``."""
    return rank_by_string(words.select("word").distinct(), "word", "idx", base=0)


def shared_js_sums(dist_a: DataFrame, dist_b: DataFrame, condition=None) -> DataFrame:
    """Sum of ``js_term`` over contexts shared by ``word_a`` and ``word_b``.

    An equi-join on context: its size is ``sum_v k_a(v) * k_b(v)``.  A hot
    context is split by adaptive skew-join handling.
    """
    a = dist_a.select(F.col("word").alias("word_a"), "context", F.col("p").alias("p_a"))
    b = dist_b.select(F.col("word").alias("word_b"), "context", F.col("p").alias("p_b"))
    joined = a.join(b, "context")
    if condition is not None:
        joined = joined.where(condition)
    return joined.groupBy("word_a", "word_b").agg(F.sum(js_term(F.col("p_a"), F.col("p_b"))).alias("_t"))


def pairs_in_context(dist: DataFrame) -> DataFrame:
    """Every two words ``word_a < word_b`` of each context: ``(word_a, word_b, p_a, p_b)``.

    A context that ``k`` words share makes about ``k * k / 2`` pairs, however
    few bytes its rows take.  Its words are therefore cut into blocks, and
    every two blocks meet under a key of their own, so the pairs of one
    popular context spread over all tasks.  Rows are copied once per block.
    """
    blocks = dist.groupBy("context").agg(F.ceil(F.count(F.lit(1)) / WORDS_PER_BLOCK).alias("_blocks"))
    cut = dist.select("word", "context", "p").join(blocks, "context").withColumn("_block", F.pmod(F.xxhash64("word"), F.col("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
    dealt = cut.withColumn("_other", other).select(
        "context", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"), "_block", "word", "p")
    # A given number of partitions: their bytes say little about their pairs, so they must not be merged by size.
    tasks = int(dist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "context", "_low", "_high")
    side = lambda x: dealt.select("context", "_low", "_high", F.col("_block").alias(f"_of_{x}"), F.col("word").alias(f"word_{x}"), F.col("p").alias(f"p_{x}"))
    # Words of one block meet under the key of that block alone.
    once = (F.col("_low") == F.col("_high")) | (F.col("_of_a") != F.col("_of_b"))
    return side("a").join(side("b"), ["context", "_low", "_high"]).where((F.col("word_a") < F.col("word_b")) & once).select(
        "word_a", "word_b", "p_a", "p_b")


def shared_js(dist: DataFrame) -> DataFrame:
    """JS of every two words that share a context, the only ones below ``ln 2``: ``(word_a, word_b, js)``."""
    return pairs_in_context(dist).groupBy("word_a", "word_b").agg(js_from_sum(F.sum(js_term(F.col("p_a"), F.col("p_b")))).alias("js"))


def js_to_named(dist: DataFrame, names: Sequence[str]) -> DataFrame:
    """JS of each named word to every other word: ``(word, other, js)``, two named words in both directions.

    The distributions of the names, as many as the caller lists, meet all
    others in one pass; no other words are paired.  A name without a
    distribution has no rows.
    """
    names = sorted(set(names))
    named = dist.where(F.col("word").isin(names))
    # Two named words are compared once and reported twice, so both directions agree to the last bit.
    once = (F.col("word_a") != F.col("word_b")) & (~F.col("word_a").isin(names) | (F.col("word_b") < F.col("word_a")))
    shared = shared_js_sums(dist, named, once)
    mirrored = shared.where(F.col("word_a").isin(names)).select(F.col("word_b").alias("word_a"), F.col("word_a").alias("word_b"), "_t")
    words = dist.select(F.col("word").alias("word_a")).distinct()
    known = named.select(F.col("word").alias("word_b")).distinct()
    # At most one row per name.
    pairs = words.crossJoin(F.broadcast(known)).where(F.col("word_a") != F.col("word_b"))
    return pairs.join(shared.unionByName(mirrored), ["word_a", "word_b"], "left").select(
        F.col("word_b").alias("word"), F.col("word_a").alias("other"), js_from_sum(F.col("_t")).alias("js"))


def js_from_sum(t) -> F.Column:
    """JS from the shared-context sum (null when nothing is shared)."""
    return clamp_js(F.lit(LN2) + F.lit(0.5) * F.coalesce(t, F.lit(0.0)))


def all_pairs(words: DataFrame) -> DataFrame:
    """Every pair ``word_a < word_b`` of distinct words, generated without a cross join.

    Each word gets a dense id ``i`` and emits the ids ``i+1 .. k-1``, which
    are then joined back to words on the id.
    """
    idx = word_index(words)
    k = idx.agg(F.count(F.lit(1)).alias("_k"))
    later = F.when(F.col("idx") < F.col("_k") - 1, F.sequence(F.col("idx") + 1, F.col("_k") - 1))
    emitted = idx.crossJoin(F.broadcast(k)).select(
        F.col("word").alias("word_a"), F.explode(F.coalesce(later, F.array().cast("array<bigint>"))).alias("_j")
    )
    right = idx.select(F.col("word").alias("word_b"), F.col("idx").cast("bigint").alias("_j"))
    return emitted.join(right, "_j").drop("_j")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for a table that several branches of a job read: the corpus behind
    it is then scanned once, and the lineage is cut, so a lost executor
    costs a re-read of the written files rather than a recount from the
    raw text.  Parquet rather than an RDD checkpoint: it is compressed and
    columnar, so the readers prune the columns they do not use.
    """
    from lexifield.sources.tables import work_dir

    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def pairwise_js(dist: DataFrame) -> DataFrame:
    """JS divergence of every pair of words with a distribution: ``(word_a, word_b, js)``.

    Shared contexts meet in an equi-join; pairs that share none get ``ln 2``.
    """
    dist = materialise(dist)
    return all_pairs(dist.select("word")).join(shared_js(dist), ["word_a", "word_b"], "left").select(
        "word_a", "word_b", F.coalesce("js", F.lit(LN2)).alias("js"))


def pairwise_js_of_few(dist: DataFrame) -> DataFrame:
    """``pairwise_js`` for a short list of words, such as signature words: their pairs are made from one row that lists them."""
    dist = materialise(dist)
    words = dist.agg(F.array_sort(F.collect_set("word")).alias("_all"))
    first = words.select("_all", F.posexplode("_all").alias("_i", "word_a"))
    pairs = first.select("word_a", F.explode(F.slice("_all", F.col("_i") + 2, F.size("_all"))).alias("word_b"))
    shared = shared_js_sums(dist, dist, F.col("word_a") < F.col("word_b"))
    return pairs.join(shared, ["word_a", "word_b"], "left").select("word_a", "word_b", js_from_sum(F.col("_t")).alias("js"))


def normalise_pairs(wanted: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct wanted pairs ordered ``word_a < word_b`` whose words are known."""
    a, b = F.col("word_a"), F.col("word_b")
    known = words.select("word").distinct()
    return (
        wanted.select(F.least(a, b).alias("word_a"), F.greatest(a, b).alias("word_b"))
        .where(F.col("word_a") < F.col("word_b"))
        .distinct()
        .join(known.withColumnRenamed("word", "word_a"), "word_a", "left_semi")
        .join(known.withColumnRenamed("word", "word_b"), "word_b", "left_semi")
    )


def js_for_pairs(dist: DataFrame, wanted: DataFrame) -> DataFrame:
    """JS for named pairs only: ``(word_a, word_b, js)``.

    Each wanted pair meets the contexts of its first word, then the second
    word's cells on ``(word, context)``, so only the named pairs are paired.
    """
    pairs = normalise_pairs(wanted, dist)
    a = dist.select(F.col("word").alias("word_a"), "context", F.col("p").alias("p_a"))
    b = dist.select(F.col("word").alias("word_b"), "context", F.col("p").alias("p_b"))
    shared = (
        pairs.join(a, "word_a")
        .join(b, ["word_b", "context"])
        .groupBy("word_a", "word_b")
        .agg(F.sum(js_term(F.col("p_a"), F.col("p_b"))).alias("_t"))
    )
    return pairs.join(shared, ["word_a", "word_b"], "left").select(
        "word_a", "word_b", js_from_sum(F.col("_t")).alias("js")
    )


def context_drift(dist: DataFrame, whole: DataFrame, keys: Sequence[str]) -> DataFrame:
    """JS between each word's distribution within a ``keys`` group and its distribution in ``whole``: ``(*keys, word, js)``."""
    met = dist.join(whole.withColumnRenamed("p", "_q"), ["word", "context"])
    return met.groupBy(*keys, "word").agg(js_from_sum(F.sum(js_term(F.col("p"), F.col("_q")))).alias("js"))


def nearest_center(dist: DataFrame, centers: DataFrame) -> DataFrame:
    """Each word with a distribution to its center of least JS: ``(word, center, js)``.

    JS is compared rounded to ``JS_DECIMALS`` and ties go to the first center
    in binary order; a center that shares no context with a word is at
    ``ln 2`` from it.  The centers are a short list.  A context's
    probabilities under all of them lie in one row, so a word's cell meets one
    row and not one per center.  No centers gives no rows.  ``dist`` is read
    twice: store it first if it is costly to make.
    """
    names = sorted(r.word for r in centers.select("word").distinct().collect() if r.word is not None)
    if not names:
        return dist.select("word", F.col("word").alias("center"), F.col("p").alias("js")).where(F.lit(False))
    held = dist.where(F.col("word").isin(names)).groupBy("context").agg(
        *[F.max(F.when(F.col("word") == name, F.col("p"))).alias(f"_p{i}") for i, name in enumerate(names)])
    met = dist.select("word", "context", "p").join(materialise(held), "context", "left")
    sums = met.groupBy("word").agg(*[F.sum(js_term(F.col("p"), F.col(f"_p{i}"))).alias(f"_t{i}") for i in range(len(names))])
    js = sums.select("word", *[js_from_sum(F.col(f"_t{i}")).alias(f"_js{i}") for i in range(len(names))])
    best = F.array_min(F.array(*[
        F.struct(F.round(f"_js{i}", JS_DECIMALS).alias("_r"), F.lit(name).alias("_o"), F.col(f"_js{i}").alias("_js")) for i, name in enumerate(names)]))
    return js.select("word", best.alias("_best")).select("word", F.col("_best._o").alias("center"), F.col("_best._js").alias("js"))


def both_ways(pairs: DataFrame, value: str) -> DataFrame:
    """Each ``(word_a, word_b, value)`` row of a symmetric measure, also as ``(word_b, word_a, value)``.

    One pass over ``pairs`` (an explode), so the join behind it runs once.
    """
    a, b, v = F.col("word_a"), F.col("word_b"), F.col(value)
    mirrored = F.explode(F.array(
        F.struct(a.alias("word_a"), b.alias("word_b"), v.alias(value)),
        F.struct(b.alias("word_a"), a.alias("word_b"), v.alias(value)),
    ))
    return pairs.select(mirrored.alias("_m")).select("_m.*")


def _compared(size: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best partner that each word of two blocks has in the other: ``(idx, best)``.

    Rows ``(i, j, left, right)`` hold the words that a context has in blocks
    ``i <= j``, with their probabilities, and come sorted by the blocks.
    """
    def best(i: int, j: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        js = np.clip(LN2 + sums / 2, 0, LN2)
        if i == j:
            np.fill_diagonal(js, np.inf)
        for own, other, found in ((i, j, js), (j, i, js.T))[:1 + (i != j)]:
            rounded = np.round(found, JS_DECIMALS)
            # The first of equal ones is the first in binary order.
            at = rounded.argmin(1)
            rows = np.arange(len(at))
            some = np.isfinite(found[rows, at])
            rows, at = rows[some], at[some]
            columns = [rounded[rows, at], at + other * size, found[rows, at]]
            yield pa.RecordBatch.from_arrays([pa.array(rows + own * size), pa.StructArray.from_arrays(list(map(pa.array, columns)), ["r", "o", "js"])], names=["idx", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, None
        for batch in batches:
            i, j = (batch.column(c).to_numpy() for c in (0, 1))
            sides = []
            for c in (2, 3):
                items = batch.column(c).flatten()
                ends = np.append(0, np.cumsum(pa.compute.list_value_length(batch.column(c)).to_numpy()))
                p = items.field("p").to_numpy()
                sides.append((ends, items.field("idx").to_numpy() % size, p, p * np.log(p)))
            for row in range(batch.num_rows):
                if (i[row], j[row]) != now:
                    if now:
                        yield from best(*now, sums)
                    now = (int(i[row]), int(j[row]))
                    sums = np.zeros([min(size, words - k * size) for k in now])
                (a, p_a, h_a), (b, p_b, h_b) = ([x[ends[row]:ends[row + 1]] for x in rest] for ends, *rest in sides)
                for low in range(0, len(a), ROWS_AT_ONCE):
                    part = slice(low, low + ROWS_AT_ONCE)
                    both = p_a[part, None] + p_b
                    # The shared context's term, with p ln p of either word taken out of the logarithm.
                    sums[a[part, None], b] += h_a[part, None] + h_b - both * np.log(both)
        if now:
            yield from best(*now, sums)

    return run


def nearest_neighbours(dist: DataFrame) -> DataFrame:
    """Each word's other word of least JS: ``(word, neighbour, js)``.

    JS is compared rounded to ``JS_DECIMALS``, ties go to the first word in
    binary order; words that share no context are at ``ln 2``.  The words are
    cut into blocks.  A task adds up the divergences between two blocks in
    memory and hands on the best partner of each word, so no pair of words is
    ever stored or shuffled; the time still grows with the pairs that share a
    context.  Needs at least two words.
    """
    dist = materialise(dist)
    idx = materialise(word_index(dist.select("word")))
    words = idx.count()
    size = max(1, min(WORDS_COMPARED, -(-words // LEAST_BLOCKS)))
    held = dist.join(idx, "word").groupBy("context", F.floor(F.col("idx") / size).cast("int").alias("block")).agg(
        F.collect_list(F.struct("idx", "p")).alias("words"))
    # Read from both sides of the join.
    held = materialise(held)
    side = lambda block, name: held.select("context", F.col("block").alias(block), F.col("words").alias(name))
    # Two blocks that share no context still have to be compared: their words are all at ln 2.
    blocks = dist.sparkSession.range(-(-words // size)).select(F.col("id").cast("int").alias("i"))
    none = F.array().cast("array<struct<idx:int,p:double>>")
    every = blocks.crossJoin(blocks.withColumnRenamed("i", "j")).where("i <= j").select("i", "j", none.alias("left"), none.alias("right"))
    met = side("i", "left").join(side("j", "right"), "context").where("i <= j").select("i", "j", "left", "right").unionByName(every)
    # A given number of partitions: their bytes say little about their pairs, so they must not be merged by size.
    tasks = int(dist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = met.repartition(tasks, "i", "j").sortWithinPartitions("i", "j")
    found = met.mapInArrow(_compared(size, words), "idx bigint, best struct<r:double,o:bigint,js:double>")
    nearest = found.groupBy("idx").agg(F.min("best").alias("best"))
    other = idx.select(F.col("idx").alias("_o"), F.col("word").alias("neighbour"))
    return nearest.join(idx, "idx").join(other, F.col("best.o") == F.col("_o")).select("word", "neighbour", F.col("best.js").alias("js"))
