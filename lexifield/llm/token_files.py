"""Token ids of whole corpora in compact files: frequent ids take one byte.

A file holds blocks of consecutive documents.  Each block ranks its own ids by
frequency and stores the ranks in 1 to 4 bytes each, with the lengths apart in
control bytes of 2 bits per id, so that a block is decoded by table lookup and
a few passes of numpy rather than id by id.

Block layout, little-endian: ``TOKB``; documents, ids, ranked ids and data
bytes as 64-bit numbers; document ids (8 bytes each); ids per document (8);
the ranked ids, most frequent first (4); control bytes (one per 4 ids); data.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise
from lexifield.sources.tables import work_dir

# Stands for a missing document id in a file.
NO_ID = -(1 << 63)
MAGIC = b"TOKB"
# Ids gathered before a block is written; bounds a task's memory, save for a longer single document.
BLOCK_IDS = 4_000_000
# Words whose ids a Python worker remembers; when full it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Lengths in bytes of the four ids that a control byte describes.
_LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)


def encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents, ``lengths`` ids each."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    used = np.flatnonzero(counts)
    ranked = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8)
    extra += ranks > 0xFFFF
    extra += ranks > 0xFFFFFF
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    at = np.cumsum(extra.astype(np.int64) + 1) - extra - 1
    data = np.zeros(len(ids) + int(extra.sum(dtype=np.int64)), np.uint8)
    data[at] = ranks & 0xFF
    for more in (1, 2, 3):
        longer = np.flatnonzero(extra >= more)
        data[at[longer] + more] = ranks[longer] >> 8 * more & 0xFF
    sizes = np.array([len(doc_ids), len(ids), len(ranked), len(data)], "<i8")
    parts = [sizes, np.asarray(doc_ids, "<i8"), np.asarray(lengths, "<i8"), ranked, control, data]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, ids per document, and all ids of one block."""
    if block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    docs, count, ranked, size = np.frombuffer(block, "<i8", 4, 4).tolist()
    at = 36
    doc_ids = np.frombuffer(block, "<i8", docs, at)
    lengths = np.frombuffer(block, "<i8", docs, at := at + 8 * docs)
    table = np.frombuffer(block, "<u4", ranked, at := at + 8 * docs)
    control = np.frombuffer(block, np.uint8, -(-count // 4), at := at + 4 * ranked)
    data = np.frombuffer(block, np.uint8, size, at + len(control))
    width = _LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(width, dtype=np.int64) - width
    ranks = data[starts].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(width > more)
        ranks[longer] |= data[starts[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return doc_ids, lengths, table[ranks]


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that treats words between blanks separately, remembering words.

    Such a tokenizer drops white space and splits letters from punctuation, so
    the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {m: array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ("", ".", ",")}

    @staticmethod
    def _plain(word: str) -> tuple[str, str]:
        """``word`` without a final mark after an ASCII letter, in lower case if all ASCII letters; and the mark.

        Lower-casing can leave a combining mark behind another letter, which then joins the final one.
        """
        mark = word[-1] if word[-1] in ".," and word[-2:-1].isascii() and word[-2:-1].isalpha() else ""
        base = word[:-1] if mark else word
        return (base.lower() if base.isascii() and base.isalpha() else base), mark

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {"": b""}
            new = list(set().union(*words) - {""})
        # Most new words are known ones with a capital or a full stop or comma after the last letter, which is a token of its own.
        plain = {w: self._plain(w) for w in new}
        bare = list({p for p, _ in plain.values()}.difference(self.known))
        for found, word in zip(self.tokenizer.encode_batch_fast(bare, add_special_tokens=False), bare):
            self.known[word] = array("I", found.ids).tobytes()
        for word, (base, mark) in plain.items():
            self.known[word] = self.known[base] + self.marks[mark]
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)


def write_token_files(df: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write files of blocks in ascending order of ``id_col``.

    Returns the index, a row per block: ``(file, offset, length, part, block,
    ids)``.  Only files in the index count: a task that is run again writes
    under another name.  Null is the empty text.  Rows of one identifier stay
    together, ordered by text; those without one come first.  The index is stored, so the files are written
    once; no rows give no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        store, folder = fs.FileSystem.from_uri(path)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids"
        index, docs, texts, gathered, offset, out = [], [], [], 0, 0, None

        def flush():
            nonlocal docs, texts, gathered, offset, out
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(f"{folder}/{name}")
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            block = encode_block(np.array([NO_ID if d is None else d for d in docs], np.int64), lengths, np.frombuffer(b"".join(texts), "<u4"))
            out.write(block)
            index.append({"file": f"{path}/{name}", "offset": offset, "length": len(block), "part": part, "block": len(index), "ids": gathered})
            docs, texts, gathered, offset = [], [], 0, offset + len(block)

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                ids = [t + end for t in encoder.encode(some.column(1).to_pylist())]
                for doc, text in zip(some.column(0).to_pylist(), ids):
                    docs.append(doc)
                    texts.append(text)
                    gathered += len(text) // 4
                    if gathered >= BLOCK_IDS:
                        flush()
        if docs:
            flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(index)

    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialise(ordered.mapInArrow(write, "file string, offset bigint, length bigint, part bigint, block bigint, ids bigint"))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, at = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(at) as source:
                doc_ids, lengths, ids = decode_block(source.read_at(row["length"], row["offset"]))
            ends = np.cumsum(lengths)
            data = ids.astype("<u4").tobytes()
            for first in range(0, len(doc_ids), 1000):
                some = slice(first, first + 1000)
                begins = ends[some] - lengths[some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[some], mask=doc_ids[some] == NO_ID), pa.array(begins + row["start"]), pa.array(lengths[some]),
                    pa.array([data[4 * b:4 * e] for b, e in zip(begins.tolist(), ends[some].tolist())], pa.binary()),
                ], names=["id", "start", "n_tokens", "ids"])


def read_token_files(index: DataFrame) -> DataFrame:
    """Documents read back from their files: ``(id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit numbers, for ``numpy.frombuffer``.  The running total is taken over
    the index, one short row per block of millions of ids.
    """
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    # The index is tiny beside the files it names, so the number of tasks is set by blocks, not by its size.
    tasks = index.count() // 8 + 1
    return placed.repartition(tasks, "file", "block").mapInArrow(_read_blocks, "id bigint, start bigint, n_tokens bigint, ids binary")


def tokenised(spark: SparkSession, df: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files in the shared work folder and return their index."""
    path = work_dir(spark, "tokens")
    return write_token_files(df, id_col, text_col, tokenizer, end_id, path if ":" in path else f"file://{path}")
