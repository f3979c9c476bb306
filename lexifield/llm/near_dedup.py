"""Near-duplicate texts by HyperMinHash sketches, confirmed on full shingle sets.

A text's sketch has a register per bucket of the hash space.  It keeps the
smallest shingle hash of the bucket in 16 bits: how many zeros lead it, and
the bits after the first one.  Texts that agree on a whole band of registers
are candidates; the share of equal registers estimates their similarity, and
pairs that may reach the threshold are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.llm.text_arrays import mixed, text_groups, word_hashes
from lexifield.operators.divergence import materialise

SHINGLE = 5
REGISTERS = 256
# Registers of the widest band, which fill two 64-bit numbers, and the most pairs at the threshold that may share no band.
WIDEST, MISSED = 8, 1e-4
MANTISSA = 10
EMPTY = 0xFFFF
# Standard errors below the threshold at which an estimate rules a pair out: about two true pairs in 100 million at a threshold of 0.85.
ERRORS = 6
# Parts into which the texts compared with one popular text are split.
SALTS = 64
# Members of one band that a task compares with each other.
BLOCK = 1000

_MULTIPLIERS = mixed(np.arange(11, 11 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted distinct 64-bit hashes.

    A shingle is ``SHINGLE`` words in a row; a shorter text is one shingle,
    and a text without words has none.
    """
    for _, data, offsets in text_groups(texts):
        words, begins = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for i, factor in enumerate(_MULTIPLIERS):
            runs += words[i:i + len(runs)] * factor
        runs = mixed(runs)
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if end - begin >= SHINGLE:
                yield np.unique(runs[begin:end - SHINGLE + 1])
            elif end > begin:
                short = (words[begin:end] * _MULTIPLIERS[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
                yield mixed(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of one set of sorted hashes."""
    registers = np.full(REGISTERS, EMPTY, np.uint16)
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # 52 bits of the bucket's smallest hash, which a float holds exactly.
    low = (shingles[first] << np.uint64(8)) >> np.uint64(12)
    length = np.frexp(low.astype(np.float64))[1]
    mantissa = (low << (53 - length).astype(np.uint64) & np.uint64((1 << 52) - 1)) >> np.uint64(52 - MANTISSA)
    registers[bucket[first]] = (52 - length << MANTISSA) + mantissa.astype(np.int64)
    return registers


def band_width(threshold: float) -> int:
    """Registers a band may have so that a pair at ``threshold`` shares none with a chance of ``MISSED`` at most."""
    return max((w for w in range(1, WIDEST + 1) if (1 - threshold**w) ** (REGISTERS // w) <= MISSED), default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """A hash of each band of ``width`` registers that holds a value; the last band may be shorter."""
    count = -(-REGISTERS // width)
    bands = np.full((count, WIDEST), EMPTY, np.uint16)
    bands[:, :width] = np.pad(registers, (0, count * width - REGISTERS), constant_values=EMPTY).reshape(count, width)
    parts = bands.view(np.uint64)
    key = np.arange(1, count + 1, dtype=np.uint64)
    for column in parts.T:
        key = mixed(key + column)
    return key[(bands != EMPTY).any(axis=1)].view(np.int64)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether pairs of sketches (one pair per row) may have a similarity of ``threshold``.

    Different hashes share a register by chance: for minima of ``n`` and ``m``
    shingles, with probability ``n m / (n + m)^2 / (2 ln 2) / 2^MANTISSA``.
    The estimate is corrected for that.
    """
    used = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & used).sum(axis=1)
    count = np.maximum(1, used.sum(axis=1))
    chance = size_a * size_b / (size_a + size_b) ** 2 / (2 * math.log(2)) / 2**MANTISSA
    estimate = (equal / count - chance) / (1 - chance)
    return estimate >= threshold - ERRORS * np.sqrt(threshold * (1 - threshold) / count)


def sketches(df: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, registers, bands)`` of each text; ``set_a, set_b`` is a 128-bit digest of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                counts, one, two, registers, bands = [], [], [], [], []
                for shingles in shingle_sets(some.column(1)):
                    counts.append(len(shingles))
                    one.append(shingles.sum(dtype=np.uint64))
                    two.append(mixed(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                    held = sketch(shingles)
                    registers.append(held.tobytes())
                    bands.append(band_keys(held, width))
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(counts, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ], names=["id", "n_shingles", "set_a", "set_b", "registers", "bands"])

    return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bands array<bigint>"
    )


def plausible(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches may reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                of = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                size = lambda c: batch.column(c).to_numpy().astype(float)
                keep = may_reach(of("registers_a"), of("registers_b"), size("n_a"), size("n_b"), threshold)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))

    side = lambda x: sketched.select(F.col("id").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    sized = F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(sized).mapInArrow(run, "a bigint, b bigint")


def links_within(bands: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The links ``(a, b)`` between members ``(band, id, component)`` of one band that lie in different components.

    The texts of a band are compared inside a task, by sketch and then in full,
    and the task hands on only links that join two groups, which are fewer than
    its members.  A popular band is cut into blocks
    of about ``BLOCK`` members, and every two blocks are a task's work of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            ids, groups, blocks = (rows[c].to_numpy() for c in ("id", "component", "block"))
            groups = groups.copy()
            found, sets = [], list(shingle_sets(rows["text"]))
            sizes = np.array([len(x) for x in sets], float)
            held = np.stack([sketch(x) for x in sets])
            for i in range(len(ids) - 1):
                # Rows are sorted by block: within one block all later rows count, between two the other block's.
                others = np.arange(i + 1, len(ids)) if blocks[0] == blocks[-1] else np.flatnonzero(blocks > blocks[i])
                small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
                others = others[(groups[others] != groups[i]) & (100 * small >= percent * large)]
                if len(others):
                    others = others[may_reach(held[i], held[others], sizes[i], sizes[others], percent / 100)]
                if len(others):
                    joined = np.concatenate([sets[j] for j in others])
                    at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
                    ends = np.cumsum(sizes[others]).astype(int)
                    shared = np.diff(np.concatenate([[0], np.cumsum(sets[i][at] == joined)[ends - 1]]))
                    others = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
                    # One link for each group that joins; its other members then count as linked.
                    joining, one = np.unique(groups[others], return_index=True)
                    found += [{"a": min(ids[i], b), "b": max(ids[i], b)} for b in ids[others[one]]]
                    groups[np.isin(groups, joining)] = groups[i]
            return pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

        waiting, key = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("band", "low", "high")])
            cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1 if batch.num_rows else np.zeros(0, int)
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if end > start:
                    if waiting and key != tuple(keys[:, start]):
                        yield pairs(pa.Table.from_batches(waiting))
                        waiting = []
                    key = tuple(keys[:, start])
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    blocks = bands.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    cut = bands.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "component")
    rows = dealt.join(texts, "id")
    return rows.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "block").mapInArrow(run, "a bigint, b bigint")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * intersection >= percent * union``.

    The texts paired with one ``a`` follow its own text, so its set is made
    once; a popular ``a`` is split into parts that each get its text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, own = None, None
        for batch in batches:
            links = []
            for a, b, shingles in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingle_sets(batch.column("text"))):
                if b is None:
                    head, own = a, shingles
                    continue
                if a != head:
                    raise ValueError(f"text {a} is missing")
                shared = len(own) + len(shingles) - len(np.union1d(own, shingles))
                if 100 * shared >= percent * (len(own) + len(shingles) - shared):
                    links.append({"a": a, "b": b})
            if links:
                yield pa.RecordBatch.from_pylist(links)

    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    heads = salted.select("a", "salt").distinct().select("a", F.lit(None).cast("bigint").alias("b"), "salt", F.col("a").alias("id"))
    wanted = heads.unionByName(salted.select("a", "b", "salt", F.col("b").alias("id")))
    rows = wanted.join(texts, "id").repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
    return rows.select("a", "b", "text").mapInArrow(run, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)``: for every linked vertex, the smallest one it is connected with.

    Each round takes the smallest label among neighbours and then the label's
    own label, so chains shorten by half or more; labels are written between
    rounds, never gathered.
    """
    edges = materialise(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialise(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        new = materialise(lower.join(jump, "via", "left").select("id", "old", F.least("via", "beyond").alias("component")))
        labels = new.select("id", "component")
        if new.where("old != component").isEmpty():
            return labels


def near_duplicates(df: DataFrame, id_col: str, text_col: str, percent: int = 85) -> DataFrame:
    """Link texts whose shingle sets overlap by ``percent`` and find connected groups.

    Returns ``(id, n_shingles, component_id, kept)`` per row: the size of its
    shingle set, the smallest identifier reachable over links, and whether
    that is its own.  Texts without words are linked with nothing.  Texts of
    one set count as one from the start, so thousands of copies cost one
    sketch.  Each text is first compared with one other, the smallest of its
    bands' first members, which joins most groups; then with the first members
    that are still in other groups.  Bands that this leaves with several groups
    are compared within, so that no link that could join two groups is missed,
    while pairs already connected are not spelled out.  Identifiers must be
    distinct.
    """
    threshold = percent / 100
    sketched = materialise(sketches(df, id_col, text_col, band_width(threshold)))
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first"))
    members = materialise(sketched.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first")
    ))
    distinct = sketched.join(members.where("id = first AND n_shingles > 0").select("id"), "id", "left_semi")

    banded = distinct.select("id", F.explode("bands").alias("band"))
    # The others are compared first with the smallest identifier, most often the text that they are copies of.
    leads = banded.groupBy("band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = materialise(banded.join(leads.drop("held"), "band"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    compared = lambda pairs: materialise(confirmed(plausible(materialise(pairs.select(*pair("id", "lead")).distinct()), distinct, threshold), texts, percent))
    texts = materialise(df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).join(
        shared.select("id").distinct(), "id", "left_semi"))
    others = shared.where("id != lead").select("id", "lead").distinct()
    first = others.groupBy("id").agg(F.min("lead").alias("lead"))
    links = compared(first)
    groups = components(links)
    of = lambda x: groups.select(F.col("id").alias(x), F.col("component").alias(f"with_{x}"))
    apart = others.join(first.withColumnRenamed("lead", "tried"), "id").where("lead != tried").join(of("id"), "id", "left").join(of("lead"), "lead", "left")
    links = links.union(compared(apart.where(F.coalesce("with_id", "id") != F.coalesce("with_lead", "lead"))))

    # What is left: pairs of one band in different groups, neither of them the first member.
    groups = components(links)
    placed = materialise(shared.where("id != lead").join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    more = materialise(links_within(placed.join(split, "band", "left_semi"), texts, percent).distinct())
    groups = components(links.union(more))

    found = members.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    component = F.coalesce("component", "first")
    return found.select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
