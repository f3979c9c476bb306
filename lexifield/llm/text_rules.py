"""Quality rules for documents: repetition and length, then the perplexity of a language model.

A model of the whole corpus says how surprising each text is.  What is usual
depends on the language, and short texts vary more than long ones, so each
language and length has its own band; texts above it are noise, texts below
it are monotonous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.llm.language_model import train_with_rest
from lexifield.llm.text_arrays import SPACES, piece_hashes, text_groups, word_hashes, mixed
from lexifield.operators.divergence import materialise

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED = 30
# How far beyond the middle half of its language a text may lie, in widths of that half or in the spread that chance gives its length.
FENCE = 3.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _apart(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a group apart."""
    return mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated_words(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per text: how many words lie in a window of ``WINDOW`` words that the text holds twice or more."""
    count = max(0, len(words) - WINDOW + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        runs = mixed(runs + words[i:i + count])
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:count]
    inside = np.arange(count) + WINDOW <= begins[1:][text]
    at = np.flatnonzero(inside)
    _, which, times = np.unique(_apart(runs[at], text[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return np.diff(covered[begins])


def repeated_lines(data: np.ndarray, offsets: np.ndarray, spoken: np.ndarray) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line; ``spoken`` counts the word bytes before each place."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    # A text's start opens a line and its end closes one, as line breaks do between: sorted, they pair up.
    starts, ends = np.sort(starts), np.sort(ends)
    text = np.searchsorted(offsets, starts, side="right") - 1
    filled = spoken[ends] > spoken[starts]
    starts, ends, text = starts[filled], ends[filled], text[filled]
    _, first = np.unique(_apart(piece_hashes(data, starts, ends), text), return_index=True)
    rows = len(offsets) - 1
    return np.bincount(text, minlength=rows) - np.bincount(text[first], minlength=rows)


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The values of ``COUNTS`` for each text of a group."""
    words, begins = word_hashes(data, offsets, fold_case=False)
    upto = lambda marked: np.concatenate([[0], np.cumsum(marked)])
    of_word = ~np.isin(data, np.frombuffer(SPACES, np.uint8))
    spoken = upto(of_word)
    chars = upto(of_word & (data & 0xC0 != 0x80))
    symbols = upto(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    return [np.diff(begins), np.diff(chars[offsets]), np.diff(symbols[offsets]), repeated_lines(data, offsets, spoken), repeated_words(words, begins)]


def measured(df: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``(id, lang, *COUNTS, surprise)`` of every whole text; ``surprise`` is the log of its perplexity, null for a few bytes."""
    model, rest = train_with_rest(df, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(3)):
                rows = len(offsets) - 1
                found = [pa.array(c, pa.int64()) for c in text_counts(data, offsets)]
                held, total, lacking = model.told(data, offsets)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, rows) for c in (0, 1, 2)), *found, pa.array(held), pa.array(total), lacking],
                                                 names=["row", "id", "lang", *COUNTS, "held", "total", "lacking"])

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    told = materialise(rows.mapInArrow(run, f"row bigint, id bigint, lang string, {', '.join(f'{c} bigint' for c in COUNTS)}, held bigint, total double, lacking array<bigint>"))
    total = F.col("total")
    if not model.whole:
        # None of these n-grams is common, so no task gets many rows of one.
        more = told.select("row", F.explode("lacking").alias("gram")).join(rest, "gram").groupBy("row").agg(F.sum("log").alias("more"))
        told, total = told.drop("lacking").join(more, "row", "left"), total + F.coalesce("more", F.lit(0.0))
    surprise = F.when(F.col("held") > 0, -total / F.col("held"))
    found = told.select("id", "lang", *COUNTS, surprise.alias("surprise"))
    return found if model.whole else materialise(found)


def judged(df: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Apply the rules to every text: ``(id, lang, *COUNTS, surprise, base_failed, kept)``, one row per input row.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or more
    than ``MOST_REPEATED`` percent of them in repeated windows.  Of the others,
    those inside their language's band stay: it reaches ``FENCE`` times the
    width of its middle half beyond that half, or as many times what chance
    allows a text of ``n`` characters, about ``1 / sqrt(n)``.  Null is the empty
    text, which fails; texts without a language have a band of their own;
    repeated rows are judged alike.
    """
    short = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = measured(df, id_col, text_col, lang_col).withColumn("base_failed", short)
    quarter = lambda q: F.percentile_approx("surprise", F.lit(q), F.lit(1000))
    bands = found.where("NOT base_failed").groupBy(F.col("lang").alias("of")).agg(quarter(0.25).alias("low"), quarter(0.75).alias("high"))
    width = FENCE * F.greatest(F.col("high") - F.col("low"), 1 / F.sqrt(F.greatest("word_chars", F.lit(1))))
    inside = F.col("surprise").between(F.col("low") - width, F.col("high") + width)
    return found.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "id", "lang", *COUNTS, "surprise", "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
