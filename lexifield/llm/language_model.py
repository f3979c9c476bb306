"""A byte n-gram language model with modified Kneser-Ney smoothing, counted by Spark.

An n-gram's bytes are packed into one number, a hash without collisions.
Tasks count the n-grams of the highest order in all texts; the lower orders
follow from their distinct n-grams.  Spark also works out the probability of
every n-gram seen.  Tasks get the commonest of them as sorted arrays, looked up
by binary search; texts meet the rest, if there are more, in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.llm.text_arrays import SPACES, text_groups
from lexifield.operators.divergence import materialise

ORDER = 5
# N-grams of each order that tasks hold in memory.
MOST = 1 << 20
# N-grams a task counts together before it hands them on.
GATHERED = 3_000_000
# Discounts of n-grams seen once, twice and more often, where a corpus is too small to tell.
SMALL_CORPUS = (0.5, 1.0, 1.5)

# Every byte's own value, but one for all white space.
_PLAIN = np.arange(256)
_PLAIN[list(SPACES)] = 32


def packed_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` bytes inside the texts of a group, packed, and the place of each one's text.

    White space counts as one kind of byte.  A text shorter than that has none.
    """
    plain = _PLAIN[data]
    packed = np.zeros(max(0, len(data) - ORDER + 1), np.int64)
    for i in range(ORDER):
        packed = packed << 8 | plain[i:i + len(packed)]
    held = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    before = np.cumsum(held) - held
    texts = np.repeat(np.arange(len(held)), held)
    return packed[np.arange(len(texts)) + (offsets[:-1] - before)[texts]], texts


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting = []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["gram", "n"])

    for batch in batches:
        for _, data, offsets in text_groups(batch.column(0)):
            grams, texts = packed_grams(data, offsets)
            # Sorted by n-gram, then text: each text counts once for an n-gram, however often it repeats it.
            told = np.sort(grams.astype(np.uint64) << np.uint64(24) | texts.astype(np.uint64))
            once = (told[np.diff(told, prepend=~told[:1]) != 0] >> np.uint64(24)).astype(np.int64)
            waiting.append(_summed(once, np.ones(len(once), np.int64)))
            if sum(len(k) for k, _ in waiting) > GATHERED:
                keys, counts = _summed(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([counts, *(c for _, c in waiting)]))
                waiting = []
                if len(keys) > GATHERED:
                    yield rows()
                    keys, counts = keys[:0], counts[:0]
    keys, counts = _summed(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([counts, *(c for _, c in waiting)]))
    if len(keys):
        yield rows()


def gram_counts(df: DataFrame, text_col: str) -> DataFrame:
    """In how many texts each n-gram of each order occurs: ``(size, gram, n)``.

    Orders below the highest count the different bytes seen before an
    n-gram, as Kneser-Ney smoothing needs.
    """
    highest = df.select(F.col(text_col).alias("text")).mapInArrow(_count, "gram bigint, n bigint")
    level = materialise(highest.groupBy("gram").agg(F.sum("n").alias("n")))
    # Every n-gram also ends in a shorter one; each of those counts once for the byte before it.
    ending = lambda size: F.col("gram").bitwiseAND((1 << 8 * size) - 1)
    endings = F.array(*[F.struct(F.lit(size - 1).alias("size"), ending(size).alias("gram"), ending(size - 1).alias("shorter")) for size in range(2, ORDER + 1)])
    kinds = level.select(F.explode(endings).alias("_e")).select("_e.*").distinct()
    lower = kinds.groupBy("size", F.col("shorter").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return level.select(F.lit(ORDER).alias("size"), "gram", "n").union(lower)


@dataclass(frozen=True)
class LanguageModel:
    """Per order, from 1 up: sorted n-grams with their log-probability, and sorted contexts with the log of what they leave to shorter ones.

    ``whole`` says that these are all n-grams; otherwise they are the commonest.
    """

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]
    whole: bool

    def log_probability(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Natural log of the probability of each n-gram's last byte after the others, by a ``whole`` model."""
        result = np.zeros(len(grams))
        open_, rest = np.arange(len(grams)), grams
        for at in range(size - 1, -1, -1):
            found, place = _found(self.grams[at], rest)
            result[open_[found]] += self.logs[at][place[found]]
            open_, rest = open_[~found], rest[~found]
            known, place = _found(self.contexts[at], rest >> 8)
            result[open_[known]] += self.left[at][place[known]]
            rest = rest & ((1 << 8 * at) - 1)
        result[open_] -= np.log(256)
        return result

    def told(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Per text of a group: how many n-grams it has, the sum of their log-probabilities, and those left out of it, which the model lacks."""
        grams, texts = packed_grams(data, offsets)
        rows = len(offsets) - 1
        if self.whole:
            logs, lacking = self.log_probability(grams), np.zeros(len(grams), bool)
        else:
            found, place = _found(self.grams[-1], grams)
            logs, lacking = np.zeros(len(grams)), ~found
            logs[found] = self.logs[-1][place[found]]
        ends = np.append(0, np.cumsum(np.bincount(texts[lacking], minlength=rows)))
        return np.bincount(texts, minlength=rows), np.bincount(texts, logs, minlength=rows), pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(grams[lacking]))


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(sorted_keys) == 0:
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[place] == keys, place


def probabilities(counts: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every n-gram seen, a table ``(gram, n, p)`` for each order, and ``(size, context, top, left)``, from ``gram_counts``.

    An n-gram seen in ``n`` of its context's ``N`` places has the probability
    ``(n - D) / N`` plus what the context leaves, times the probability after a
    context shorter by a byte.  ``D`` depends on ``n`` and follows from how
    many n-grams were seen one to four times.  N-grams seen once are left to
    the shorter context too, so that a text can't vouch for itself.  ``top`` is
    the ``n`` of a context's commonest n-gram.
    """
    seen = lambda k: F.count_if(F.col("n") == k).alias(f"n{k}")
    facts = counts.groupBy("size").agg(*map(seen, range(1, 5)))
    y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
    usual = [k - (k + 1) * y * F.try_divide(f"n{k + 1}", f"n{k}") for k in (1, 2, 3)]
    discount = [F.when(d.isNull(), small).when(d > 0, d).otherwise(0.0).alias(f"d{k}") for k, (d, small) in enumerate(zip(usual, SMALL_CORPUS), 1)]
    taken = F.when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    # One row per order.
    weighed = counts.join(F.broadcast(facts.select("size", *discount)), "size").select(
        "size", "gram", "n", F.shiftright("gram", 8).alias("context"), F.when(F.col("n") > 1, F.col("n") - taken).otherwise(0.0).alias("part"))
    # A context whose places are all kept undiscounted leaves next to nothing.
    contexts = materialise(weighed.groupBy("size", "context").agg(F.sum("n").alias("places"), F.sum("part").alias("kept"), F.max("n").alias("top")).select(
        "size", "context", "places", "top", F.greatest(1 - F.col("kept") / F.col("places"), F.lit(1e-9)).alias("left")))
    levels = []
    for size in range(1, ORDER + 1):
        own = weighed.where(F.col("size") == size).join(contexts.where(F.col("size") == size).drop("size"), "context")
        after = F.lit(1 / 256)
        if levels:
            own = own.withColumn("_end", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1))
            own, after = own.join(levels[-1].select(F.col("gram").alias("_end"), F.col("p").alias("_after")), "_end"), F.col("_after")
        levels.append(materialise(own.select("gram", "n", (F.col("part") / F.col("places") + F.col("left") * after).alias("p"))))
    return levels, contexts.drop("places")


def train_with_rest(df: DataFrame, text_col: str) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts of ``df``, and ``(gram, log)`` of the longest n-grams seen in them that it has no room for.

    Each order keeps its commonest n-grams, ``MOST`` at most.  Without texts
    every byte is equally likely.
    """
    counts = materialise(gram_counts(df, text_col))
    levels, contexts = probabilities(counts)
    # How many n-grams have a count of so many binary digits: a few rows for each order.
    digits = F.length(F.bin("n"))
    held = counts.where("n > 1").groupBy("size", digits.alias("digits")).count().orderBy(F.desc("digits")).collect()
    model, whole = LanguageModel([], [], [], [], False), True
    for size, level in enumerate(levels, 1):
        room, least = MOST, 2
        for row in held:
            if row["size"] == size:
                room -= row["count"]
                if room < 0:
                    least, whole = 1 << row["digits"], False
                    break
        # At most MOST rows in each.
        gram, log = (c.to_numpy() for c in level.where(F.col("n") >= least).select("gram", F.log("p")).toArrow().columns)
        context, left = (c.to_numpy() for c in contexts.where((F.col("size") == size) & (F.col("top") >= least)).select("context", F.log("left")).toArrow().columns)
        for values, keys, into, under in ((log, gram, model.logs, model.grams), (left, context, model.left, model.contexts)):
            order = np.argsort(keys)
            into.append(values[order])
            under.append(keys[order])
    return replace(model, whole=whole), levels[-1].where(F.col("n") < least).select("gram", F.log("p").alias("log"))


def train(df: DataFrame, text_col: str) -> LanguageModel:
    """The model of ``train_with_rest`` alone."""
    return train_with_rest(df, text_col)[0]
