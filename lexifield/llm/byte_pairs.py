"""Byte-level BPE: texts to token ids and back, from a table of ranked byte strings.

Documents are taken in batches.  The distinct words of a batch are encoded
together: every step joins the neighbours of lowest rank in all words at once.
The words' ids are then put back in the order of the documents.  Nothing is
shuffled.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts split into words in the vocabularies this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text in one batch: more make fewer repeats of a word, and need more memory.
BATCH_BYTES = 4_000_000
# Longer words are encoded one by one, with a heap of their pairs.
SHORT_BYTES = 500
# Bytes of words that are encoded at once.
BYTES_AT_ONCE = 1 << 18
# The key of neighbours that don't join.
NEVER = 1 << 62


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``base64 rank``; its size is that of a vocabulary, whatever the corpus."""
    lines = spark.read.text(path).where(F.length("value") > 0).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that join to a token, as ``(shift, table)``.

    The pair ``(a, b)`` is looked up at ``table[shift[a] + b]``, which holds
    ``a * 2**32 + rank`` if they join.  Rows of the sparse matrix are slid over
    each other until no two of their entries meet.  The last ``shift`` is that
    of a filler, which joins nothing.
    """
    rows = defaultdict(dict)
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                rows[a][b] = rank
    size = max(ranks.values()) + 1
    shifts = 8 * size
    table, shift = np.full(shifts + size + 1, -1), np.zeros(size + 1, np.int64)
    taken = np.zeros(shifts + size, bool)
    for a, row in sorted(rows.items(), key=lambda r: (-len(r[1]), r[0])):
        # All shifts are tried at once: one is free if none of the row's places is taken.
        blocked = taken[(first := next(iter(row))):first + shifts].copy()
        for b in row:
            blocked |= taken[b:b + shifts]
        shift[a] = int(np.argmin(blocked))
        if blocked[shift[a]]:
            raise ValueError("the vocabulary has too many joining pairs for its table")
        places = shift[a] + np.fromiter(row, np.int64)
        taken[places] = True
        table[places] = [(a << 32) + rank for rank in row.values()]
    return shift, table[:shift.max() + size + 1].copy()


def _join_columns(ids: np.ndarray, shift: np.ndarray, table: np.ndarray) -> None:
    """Join the ids of words, one word per column, until no neighbours join; freed places get the filler.

    The last row must hold the filler.
    """
    length, words = ids.shape
    filler = len(shift) - 1

    def keys_of(a, b, place):
        # Ordered by rank, then by place.
        found = table[shift[a] + b]
        return np.where(found >> 32 == a, (found & 0xFFFFFFFF) * length + place, NEVER)

    place = np.arange(length)[:, None]
    # The first id follows place -1, which is the last row.
    after, before = np.repeat(place + 1, words, axis=1), np.repeat(place - 1, words, axis=1)
    keys = np.full(ids.shape, NEVER)
    keys[:-1] = keys_of(ids[:-1], ids[1:], place[:-1])
    open_ = np.arange(words)
    while len(open_):
        low = keys[:, open_].min(axis=0)
        open_, low = open_[low < NEVER], low[low < NEVER]
        rank, at = np.divmod(low, length)
        right, prior = after[at, open_], before[at, open_]
        beyond = after[right, open_]
        ids[at, open_], ids[right, open_] = rank, filler
        after[at, open_], before[beyond, open_] = beyond, at
        keys[right, open_] = NEVER
        keys[at, open_] = keys_of(rank, ids[beyond, open_], at)
        keys[prior, open_] = keys_of(ids[prior, open_], rank, prior)


def _join_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one long word, in time that hardly grows faster than its length."""
    size = len(word)
    after, before = list(range(1, size + 2)), list(range(-1, size))
    rank_at = [ranks.get(word[i:i + 2]) for i in range(size - 1)] + [None]
    heap = [(rank, i) for i, rank in enumerate(rank_at) if rank is not None]
    heapify(heap)
    while heap:
        rank, at = heappop(heap)
        if rank_at[at] != rank:
            continue
        right = after[at]
        after[at], before[after[right]], rank_at[right] = after[right], at, None
        for i in (before[at], at):
            if i >= 0:
                rank_at[i] = ranks.get(word[i:after[after[i]]]) if after[i] < size else None
                if rank_at[i] is not None:
                    heappush(heap, (rank_at[i], i))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


def encode_words(words: list[bytes], ranks: dict[bytes, int], merges: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, begins, sizes)``: the ids of word ``i`` are the ``sizes[i]`` ids from ``begins[i]`` on."""
    shift, table = merges
    filler = len(shift) - 1
    of_byte = np.array([ranks[bytes([b])] for b in range(256)])
    # A word that is a token needs no joining.
    whole = np.array([ranks.get(w, -1) for w in words], np.int64)
    begins, sizes, parts, held = np.arange(len(words)), np.ones(len(words), np.int64), [whole], len(words)
    lengths = np.array([len(w) for w in words], np.int64)
    rest = np.flatnonzero(whole < 0)
    rest = rest[np.argsort(lengths[rest], kind="stable")]
    first = 0
    while first < len(rest):
        # Words of about the same length, the shortest first.
        shortest = int(lengths[rest[first]])
        if shortest > SHORT_BYTES:
            some = rest[first:first + 1]
            found = np.array(_join_long(words[some[0]], ranks), np.int64)
            counts = np.array([len(found)])
        else:
            last = int(np.searchsorted(lengths[rest], min(shortest + shortest // 8, SHORT_BYTES), side="right"))
            some = rest[first:min(last, first + BYTES_AT_ONCE // shortest)]
            width = int(lengths[some[-1]]) + 1
            data = np.frombuffer(b"".join(words[i].ljust(width) for i in some.tolist()), np.uint8).reshape(-1, width).T
            ids = np.where(np.arange(width)[:, None] < lengths[some], of_byte[data], filler)
            _join_columns(ids, shift, table)
            used = ids.T != filler
            found, counts = ids.T[used], used.sum(axis=1)
        begins[some], sizes[some] = held + np.cumsum(counts) - counts, counts
        parts.append(found)
        held += len(found)
        first += len(some)
    return np.concatenate(parts).astype(np.int32), begins, sizes


def _encoding(ranks: dict[bytes, int], merges: tuple[np.ndarray, np.ndarray]):
    """Encode documents ``(id, text)`` as ``(id, ids)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(PATTERN).findall
        docs, lengths, places, gathered = [], [], [], 0
        known = defaultdict(count().__next__)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    words = split(text or "")
                    docs.append(doc)
                    lengths.append(len(words))
                    places.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                    gathered += len(text or "")
                    if gathered >= BATCH_BYTES:
                        yield from documents(docs, lengths, places, known)
                        docs, lengths, places, gathered = [], [], [], 0
                        known = defaultdict(count().__next__)
        if docs:
            yield from documents(docs, lengths, places, known)

    def documents(docs, lengths, places, known) -> Iterator[pa.RecordBatch]:
        """Put the ids of each word in its places."""
        ids, begins, sizes = encode_words([w.encode() for w in known], ranks, merges)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        for first in range(0, len(docs), 1000):
            bound = ends[first:first + 1001]
            some = np.concatenate(places[first:first + 1000])
            upto = np.concatenate([[0], np.cumsum(sizes[some])])
            at = np.arange(upto[-1]) + np.repeat(begins[some] - upto[:-1], sizes[some])
            yield pa.RecordBatch.from_arrays([
                pa.array(docs[first:first + 1000], pa.int64()), pa.ListArray.from_arrays(pa.array(upto[bound - bound[0]], pa.int32()), pa.array(ids[at]))
            ], names=["id", "ids"])

    return run


def encode(df: DataFrame, id_col: str, text_col: str, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: ``(id, ids)``, one row per input row; null and empty texts have no ids."""
    texts = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encoding(ranks, merge_table(ranks)), "id bigint, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for: their pieces in a row."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
