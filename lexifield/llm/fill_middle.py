"""Fill-in-the-middle training texts: a document's lines cut in three and put in another order.

Lines are found eight bytes at a time.  The UTF-8 bytes of many texts are seen
as 64-bit words; arithmetic marks the bytes that end a line, and counting the
marks of each word makes a table of running counts.  The place where a text's
k-th line ends is then a binary search for the word and a step inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexifield.llm.text_arrays import text_groups

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_BREAKS = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a line break, in 64-bit words."""
    x = words ^ _BREAKS
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def inner_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that continues a UTF-8 character: its top bits are 10."""
    return words & ~(words << _ONE) & _HIGH


@dataclass(frozen=True)
class MarkedBytes:
    """Marked bytes of a buffer, with the number of marks before each 64-bit word."""

    marks: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, marks: np.ndarray) -> MarkedBytes:
        return cls(marks, np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)]))

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes come before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = self.marks[word] & ((_ONE << (byte << np.uint64(3))) - _ONE)
        return self.before[word] + np.bitwise_count(below)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The place of the marked byte with each number, counted from 0."""
        word = np.searchsorted(self.before, numbers, side="right") - 1
        left, skip = self.marks[word], numbers - self.before[word]
        for step in range(7):
            # Clearing the lowest mark moves on to the next; a word holds eight at most.
            left = np.where(skip > step, left & (left - _ONE), left)
        return word * 8 + (np.bitwise_count((left & (~left + _ONE)) - _ONE) >> 3)


def cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text of a group: its number of lines, the places of its two cuts, and the characters before each place and the start.

    ``draws`` holds two numbers a text; modulo one more than the number of
    lines, the smaller gives the lines before the first cut, the larger
    those before the second.
    """
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view(np.uint64)
    breaks, inner = MarkedBytes.of(line_ends(words)), MarkedBytes.of(inner_bytes(words))
    starts, ends = offsets[:-1], offsets[1:]
    first = breaks.rank(starts)
    whole = breaks.rank(ends) - first
    # A last line without a break counts too.
    lines = whole + ((ends > starts) & (padded[np.maximum(ends - 1, 0)] != 10))
    taken = np.sort(draws % (lines + 1), axis=0)
    places = np.where(taken == 0, starts, ends)
    inside = (taken > 0) & (taken <= whole)
    places[inside] = breaks.select((first + taken - 1)[inside]) + 1
    bounds = np.stack([starts, *places])
    return lines, places, bounds - inner.rank(bounds)


def rearranged(df: DataFrame, id_col: str, text_col: str, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every text with its middle moved to the end: ``(id, lines, form, prefix_chars, middle_chars, output)``.

    The SHA-256 of the seed and the identifier decides the two cuts, whether a
    text is rearranged (``percent`` of them are) and whether its suffix comes
    before its prefix (``suffix_first`` percent: form ``spm``, otherwise
    ``psm``).  Empty texts, texts that hold one of the markers, and those not
    chosen stay as they are: form ``plain``, with no lengths.  Null is the empty
    text, a null identifier is hashed as an empty string, and rows that share
    an identifier are cut by the same numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column("text")):
                some = batch.slice(first, len(offsets) - 1)
                draws = np.stack([some.column(c).to_numpy() for c in ("cut_a", "cut_b")])
                lines, places, chars = cuts(data, offsets, draws)
                forms = some.column("form").to_pylist()
                raw, outputs = data.tobytes(), []
                for form, start, a, b, end in zip(forms, offsets[:-1].tolist(), *places.tolist(), offsets[1:].tolist()):
                    prefix, middle, suffix = (PREFIX.encode(), raw[start:a]), (MIDDLE.encode(), raw[a:b]), (SUFFIX.encode(), raw[b:end])
                    order = {"psm": (*prefix, *suffix, *middle), "spm": (*suffix, *prefix, *middle), "plain": (raw[start:end],)}[form]
                    outputs.append(b"".join(order))
                plain = np.array([form == "plain" for form in forms], bool)
                lengths = [pa.array(np.diff(chars, axis=0)[i], pa.int64(), mask=plain) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([
                    some.column("id"), pa.array(lines, pa.int64()), some.column("form"), *lengths, pa.array(outputs, pa.binary()).cast(pa.string()),
                ], names=["id", "lines", "form", "prefix_chars", "middle_chars", "output"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    number = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (number(2) % 100 >= percent)
    rows = df.withColumn("digest", digest).select(
        F.col(id_col).cast("bigint").alias("id"), text.alias("text"), number(0).alias("cut_a"), number(1).alias("cut_b"),
        F.when(plain, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )
    return rows.mapInArrow(run, "id bigint, lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``rearranged`` was made from."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)
