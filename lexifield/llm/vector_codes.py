"""Vectors compressed to a few bytes: each part of a vector is named by its nearest codebook entry.

Components are rounded down to integers, of which a dimension has few
different ones.  A dictionary of a dimension's values is enough to tabulate
their squared differences to all entries; the distance of a part is then
gathered from its dimensions' tables and added up, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors a task handles together, which bounds its tables and distances.
BATCH = 4096
# Integers beyond this could make a distance too large for 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """``entries[i]`` holds the i-th entry of every part in a row; a component ``x`` is the integer ``floor(scale * x)``."""

    entries: np.ndarray
    parts: int
    scale: int

    def split(self) -> list[slice]:
        """The dimensions of each part."""
        size = self.entries.shape[1] // self.parts
        return [slice(i * size, (i + 1) * size) for i in range(self.parts)]

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """The vectors of an Arrow list array as rows of integers."""
        values = np.floor(np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1) * self.scale)
        if len(values) and np.abs(values).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST / self.scale:g} are too large to compare exactly")
        return values.astype(np.int64)

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and part, the entry of least squared distance (the first of several) and that distance."""
        codes, errors = (np.empty((len(values), self.parts), np.int64) for _ in range(2))
        for part, dimensions in enumerate(self.split()):
            distance = np.zeros((len(values), len(self.entries)), np.int64)
            for column, entry in zip(values[:, dimensions].T, self.entries[:, dimensions].T):
                dictionary, place = np.unique(column, return_inverse=True)
                distance += ((dictionary[:, None] - entry) ** 2)[place]
            codes[:, part] = distance.argmin(axis=1)
            errors[:, part] = np.take_along_axis(distance, codes[:, part, None], 1)[:, 0]
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and place within the part, as decimals joined by commas."""
        numbers = np.concatenate([self.entries[:, d].ravel() for d in self.split()]) if self.entries.size else []
        return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def sound_vectors(df: DataFrame, vector_col: str) -> Column:
    """Whether a row's vector is there and all its components are finite numbers."""
    vector = F.col(vector_col).cast("array<double>")
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH):
            yield batch.column(0).slice(first, BATCH)


def train(df: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks fitted to all vectors of ``df``.

    They start as the vectors of the ``entries`` smallest identifiers.  Each
    round assigns every part of every vector to its nearest entry and moves
    the entry to the mean of its parts, rounded down; an entry without parts
    stays.  Tasks hand on nothing but sums and counts per entry.

    Null vectors and those with null or non-finite components take no part,
    nor do vectors of another length than the first one's.  Repeated
    rows count each time.  Without vectors the codebooks are empty.
    """
    vectors = df.where(sound_vectors(df, vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = vectors.where("id IS NOT NULL").orderBy("id", "vector").first()
    if first is None:
        return Codebooks(np.zeros((0, 0), np.int64), parts, scale)
    size = len(first.vector)
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == size)
    start = vectors.where("id IS NOT NULL").orderBy("id", "vector").limit(entries).collect()
    books = Codebooks(np.zeros((0, size), np.int64), parts, scale)
    books = Codebooks(books.integers(pa.array([r.vector for r in start], pa.list_(pa.float64()))), parts, scale)
    for _ in range(rounds):
        books = _moved(vectors.select("vector"), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round."""
    held, size = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((held, size), np.int64), np.zeros((held, books.parts), np.int64)
        for chunk in _chunks(batches):
            values = books.integers(chunk)
            codes, _ = books.nearest(values)
            for part, dimensions in enumerate(books.split()):
                np.add.at(sums[:, dimensions], codes[:, part], values[:, dimensions])
                counts[:, part] += np.bincount(codes[:, part], minlength=held)
        total = np.concatenate([sums, counts], axis=1).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    # One row for each number of the codebooks, whatever the number of vectors.
    totals = np.zeros(held * (size + books.parts), np.int64)
    for row in vectors.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row.place] = row.total
    sums, counts = np.split(totals.reshape(held, -1), [size], axis=1)
    counts = np.repeat(counts, size // books.parts, axis=1)
    return Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), books.entries), books.parts, books.scale)


def compressed(df: DataFrame, vector_col: str, books: Codebooks) -> DataFrame:
    """The rows of ``df`` that have a vector for these codebooks, plus ``code`` and ``error``.

    ``code`` names the nearest entry of each part by two hexadecimal digits;
    ``error`` is the sum of their squared distances.  Input columns of these
    names are replaced.
    """
    @F.arrow_udf("code string, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, errors = [], []
            for first in range(0, len(batch), BATCH):
                found, error = books.nearest(books.integers(batch.slice(first, BATCH)))
                codes += [row.tobytes().hex() for row in found.astype(np.uint8)]
                errors.append(error.sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))], names=["code", "error"])

    vector = F.col(vector_col).cast("array<double>")
    fitting = df.where(sound_vectors(df, vector_col) & (F.size(vector) == books.entries.shape[1]) & F.lit(len(books.entries) > 0))
    coded = fitting.withColumn("_coded", encode(vector))
    return coded.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")
