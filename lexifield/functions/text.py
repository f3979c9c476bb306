"""Text expressions: trimming and tokenising, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020 at either end: the set Java's String.trim removes.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Unicode White_Space at either end, tab and carriage return included.
_WHITESPACE_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Token patterns: runs of ASCII letters, and runs of ASCII letters and the apostrophe U+0027.
LETTERS = "[a-zA-Z]+"
LETTERS_AND_APOSTROPHES = "[a-zA-Z']+"


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (space, tab, CR, ...)."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode White_Space."""
    return F.regexp_replace(col, _WHITESPACE_EDGES, "")


def explode_words(df, keep, tokens, alias: str = "word"):
    """One row per token with the ``keep`` columns.

    ``explode_outer`` plus a null test on the generated column: a plain
    ``explode`` makes the optimizer infer a ``size(tokens) > 0`` filter and
    push it below any repartition, which would tokenise every text twice,
    before the work is spread.
    """
    return df.select(*keep, F.explode_outer(tokens).alias(alias)).where(F.col(alias).isNotNull())


def tokenize(col: Column, pattern: str = LETTERS) -> Column:
    """Maximal runs of ``pattern`` in order with repeats, lower-cased.

    Matching happens before lower-casing so that characters such as the
    Kelvin sign never turn into ASCII letters.  A null text gives an empty
    array.
    """
    found = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(pattern), 0)
    return F.transform(found, F.lower)
