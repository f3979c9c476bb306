"""Co-occurrence: which context words a word is seen with, and how often.

Three notions of context are supported:

* head pairs - a document's first token paired with each later token that
  differs from it, weight 1 each;
* document pairs - every two different words of a document, weighted by the
  product of their term frequencies;
* sentence weights - each occurrence spreads one unit over the other words
  of its sentence.

The last two are sparse matrix products over a group (document or
sentence).  The product is cut into blocks of rows.  A group goes to the tasks
that hold its words' rows, and these add up its pairs in memory: what is
shuffled follows the texts, not the far more numerous pairs in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.text import explode_words

# Words of the first block of rows.  Later blocks have longer rows and fewer words, so that none holds more than this squared.
WORDS_PER_BLOCK = 4096
# Words of groups, and pairs, that a task handles at once.
WORDS_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 1 << 21


def head_pair_stream(tokens: DataFrame, keys: Sequence[str] = (), token_col: str = "tokens") -> DataFrame:
    """Raw head pairs ``(*keys, word, context)``, one row per later token."""
    return (
        tokens.select(*keys, F.get(F.col(token_col), 0).alias("word"),
                      F.posexplode_outer(token_col).alias("_pos", "context"))
        .where((F.col("_pos") > 0) & (F.col("context") != F.col("word")))
        .drop("_pos")
    )


def pair_counts(pairs: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Total weight per directed pair: ``(*keys, word, context, weight)``."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return pairs.groupBy(*keys, "word", "context").agg(w.cast("double").alias("weight"))


def pair_totals(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row sums ``s(w)``: ``(*keys, word, total)``."""
    return cells.groupBy(*keys, "word").agg(F.sum("weight").alias("total"))


def drop_stopword_pairs(pairs: DataFrame, stop: Sequence[str]) -> DataFrame:
    """Drop pairs with either side in ``stop`` (an inlined InSet test)."""
    if not stop:
        return pairs
    return pairs.where(~F.col("word").isin(list(stop)) & ~F.col("context").isin(list(stop)))


def _numbered(vocabulary: DataFrame) -> DataFrame:
    """``(word, wid)``: the vocabulary's words from 0, the commonest first if it has their counts ``n``."""
    from lexifield.operators.ranking import rank_by_number, rank_by_string

    if "n" not in vocabulary.columns:
        return rank_by_string(vocabulary.select("word").distinct(), "word", "wid", base=0)
    words = vocabulary.groupBy("word").agg(F.max("n").alias("n"))
    return rank_by_number(words, F.col("n"), ["word"], "wid", base=0).select("word", "wid")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _dealing(cells: int, tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal groups ``(at, words)`` to the blocks of their words: ``(block, part, size, words)``.

    A word's row pairs it with commoner words only, so a block gets a group's
    words up to its own last one.  The first blocks, which most groups meet,
    are shared by several parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.list_value_length(batch.column(1)).to_numpy())
            first = 0
            while first < len(ends):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, side="right")))
                yield deal(batch.slice(first, last - first))
                first = last

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = pa.compute.list_value_length(batch.column(1)).to_numpy().astype(np.int64)
        words = batch.column(1).flatten().to_numpy().astype(np.int64)
        group = np.repeat(np.arange(len(sizes)), sizes)
        words = np.sort(group << 32 | words) & 0xFFFFFFFF
        block = words * words // cells
        ends = np.flatnonzero((np.diff(block, append=-1) != 0) | (np.diff(group, append=-1) != 0)) + 1
        of = group[ends - 1]
        starts = (np.cumsum(sizes) - sizes)[of]
        # One word, however often, has no pair.
        some = words[starts] != words[ends - 1]
        ends, of, starts = ends[some], of[some], starts[some]
        block = block[ends - 1]
        part = batch.column(0).to_numpy()[of] % np.maximum(tasks // (block + 1), 1)
        held = pa.ListArray.from_arrays(np.append(0, np.cumsum(ends - starts)).astype(np.int32), pa.array(words[_ranges(starts, ends - starts)].astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(sizes[of]), held], names=["block", "part", "size", "words"])

    return run


class _Block:
    """The sums of one block's cells: words from ``first`` on, each with all commoner words."""

    def __init__(self, block: int, cells: int, known: int, shares: bool):
        ids = lambda k: int(np.ceil(np.sqrt(k * cells)))
        self.first, self.width = ids(block), min(ids(block + 1), known)
        self.sums = [np.zeros((self.width - self.first) * self.width) for _ in range(1 + shares)]

    def add(self, sizes: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> None:
        group = np.repeat(np.arange(len(lengths)), lengths)
        at = np.flatnonzero((np.diff(words, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
        times = np.diff(at, append=len(words)).astype(float)
        word, group = words[at].astype(np.int64), group[at]
        begins = np.searchsorted(group, np.arange(len(lengths)))
        share = times / (sizes[group] - times) if len(self.sums) > 1 else times
        mine = np.flatnonzero(word >= self.first)
        starts = begins[group[mine]]
        earlier = mine - starts
        upto = np.cumsum(earlier)
        first = 0
        while first < len(mine):
            last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + PAIRS_AT_ONCE, side="right")))
            here, n = mine[first:last], earlier[first:last]
            other = _ranges(starts[first:last], n)
            cell = np.repeat((word[here] - self.first) * self.width, n) + word[other]
            np.add.at(self.sums[0], cell, np.repeat(share[here], n) * times[other])
            if len(self.sums) > 1:
                np.add.at(self.sums[1], cell, np.repeat(times[here], n) * share[other])
            first = last

    def rows(self) -> Iterator[pa.RecordBatch]:
        step = max(1, PAIRS_AT_ONCE // max(self.width, 1))
        for low in range(0, self.width - self.first, step):
            part = [s[low * self.width:(low + step) * self.width] for s in self.sums]
            full = np.flatnonzero(part[0])
            word, context = np.divmod(full, self.width)
            held, counts = np.unique(word, return_counts=True)
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (context.astype(np.int32), part[0][full], part[-1][full])]
            yield pa.RecordBatch.from_arrays([pa.array((held + low + self.first).astype(np.int32)), *lists], names=["word", "contexts", "there", "back"])


def _summing(cells: int, known: int, shares: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum the pairs of dealt groups, which come sorted by block: ``(word, contexts, there, back)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block = -1, None
        for batch in batches:
            of = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
            for first, last in zip(cuts[:-1], cuts[1:]):
                if of[first] != now:
                    if block:
                        yield from block.rows()
                    now = of[first]
                    block = _Block(int(now), cells, known, shares)
                some = batch.slice(first, last - first)
                words = some.column(2)
                block.add(some.column(1).to_numpy(), pa.compute.list_value_length(words).to_numpy(), words.flatten().to_numpy())
        if block:
            yield from block.rows()

    return run


def _merged(rows: pa.Table) -> pa.Table:
    """The cells of one word, added up over the tasks that found some."""
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
    contexts = flat("contexts")
    there, back = (np.bincount(contexts, flat(name)) for name in ("there", "back"))
    full = np.flatnonzero(there)
    word = np.full(len(full), rows["word"][0].as_py(), np.int32)
    return pa.table({"word": word, "context": full.astype(np.int32), "there": there[full], "back": back[full]})


def group_pairs(tokens: DataFrame, group: Sequence[str], vocabulary: DataFrame, shares: bool) -> DataFrame:
    """Every ordered pair of different vocabulary words that share a group: ``(word, context, weight)``.

    The weight is the sum over groups of ``tf(word) * tf(context)``; with
    ``shares``, each product is divided by the group's other vocabulary tokens,
    ``L - tf(word)``.  Each unordered pair is summed once, by the task that
    holds the rarer word's row, in an array of bounded size.
    """
    from lexifield.operators.divergence import materialise

    ids = materialise(_numbered(vocabulary))
    cells, tasks = WORDS_PER_BLOCK**2, tokens.sparkSession.sparkContext.defaultParallelism
    # Dealt out before they are collected: a group is then put together once, in the task that keeps it.
    found = explode_words(tokens, group, F.col("tokens")).join(ids, "word").select(*group, "wid").repartition(*group)
    packed = found.groupBy(*group).agg(F.collect_list("wid").alias("words")).select(F.xxhash64(*group).alias("at"), "words")
    dealt = packed.mapInArrow(_dealing(cells, tasks), "block int, part int, size bigint, words array<int>")
    # A given number of partitions: their bytes say little about their pairs, so they must not be merged by size.
    partitions = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(partitions, "block", "part").sortWithinPartitions("block").select("block", "size", "words")
    summed = dealt.mapInArrow(_summing(cells, ids.count(), shares), "word int, contexts array<int>, there array<double>, back array<double>")
    upper = summed.groupBy("word").applyInArrow(_merged, "word int, context int, there double, back double")
    w = ids.select(F.col("wid").alias("word"), F.col("word").alias("_w"))
    c = ids.select(F.col("wid").alias("context"), F.col("word").alias("_c"))
    return upper.join(w, "word").join(c, "context").select(F.explode(F.array(
        F.struct(F.col("_w").alias("word"), F.col("_c").alias("context"), F.col("there").alias("weight")),
        F.struct(F.col("_c").alias("word"), F.col("_w").alias("context"), F.col("back").alias("weight")),
    )).alias("_d")).select("_d.*")


def document_pairs(tokens: DataFrame, doc_key: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Symmetric document co-occurrence ``(word, context, weight)``.

    ``weight = sum over documents of tf(word) * tf(context)`` for different
    vocabulary words.
    """
    return group_pairs(tokens, doc_key, vocabulary, shares=False)


def sentence_cells(tokens: DataFrame, sentence_key: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """The cells of ``sentence_weights``."""
    return group_pairs(tokens, sentence_key, vocabulary, shares=True)


def sentence_weights(tokens: DataFrame, sentence_key: Sequence[str], vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sentence contexts: each occurrence spreads one unit over the other words.

    Tokens outside ``vocabulary`` are removed first.  In a sentence of ``L``
    remaining tokens, each of the ``tf(w)`` occurrences of ``w`` gives every
    position holding another word ``v`` weight ``1 / (L - tf(w))``, so the
    cell gets ``tf(w) * tf(v) / (L - tf(w))`` from that sentence.

    Returns ``(cells, mass)``: cells ``(word, context, weight)`` summed over
    sentences, and ``(word, mass)`` counting the occurrences that had some
    other word in their sentence.  Each such occurrence spreads exactly one
    unit, so the mass is the row sum of the cells (rounded against float
    error) and needs no second pass over the tokens.
    """
    cells = sentence_cells(tokens, sentence_key, vocabulary)
    return cells, sentence_mass(cells)


def sentence_mass(cells: DataFrame) -> DataFrame:
    """``(word, mass)``: how many occurrences of a word spread a unit over ``cells``."""
    return cells.groupBy("word").agg(F.round(F.sum("weight")).cast("bigint").alias("mass"))
