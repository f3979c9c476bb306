"""Pre-counted ``count<TAB>word<TAB>context`` lines.

One trailing carriage return is dropped and the line splits on TAB.  A line
is valid when it has exactly three fields and its trimmed first field is a
decimal number (``12``, ``12.0``, ``-3``) that a double can hold; anything else
is quarantined.
Word and context are trimmed of characters up to U+0020, case kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.text import trim_control

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _fields(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.col("value"), "\\r\\z", "")
    return lines.select("line_no", "value", F.split(body, "\t", -1).alias("_f"))


def _is_valid():
    count = trim_control(F.get(F.col("_f"), 0))
    # A number of hundreds of digits would be read as infinity.
    return (F.size("_f") == 3) & count.rlike(_DECIMAL) & F.coalesce(F.abs(count.try_cast("double")) < float("inf"), F.lit(False))


def parse_triples(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(line_no, count, word, context)``."""
    return _fields(lines).where(_is_valid()).select(
        "line_no",
        trim_control(F.get(F.col("_f"), 0)).cast("double").alias("count"),
        trim_control(F.get(F.col("_f"), 1)).alias("word"),
        trim_control(F.get(F.col("_f"), 2)).alias("context"),
    )


def malformed_triples(lines: DataFrame) -> DataFrame:
    """Quarantined lines ``(line_no, value, reason)``."""
    reason = F.when(F.size("_f") != 3, F.lit("field_count")).otherwise(F.lit("bad_count"))
    return _fields(lines).where(~_is_valid()).select("line_no", "value", reason.alias("reason"))


def triple_cells(lines: DataFrame) -> DataFrame:
    """Summed positive counts per pair: ``(word, context, weight, lines)``; repeats all count."""
    return (
        parse_triples(lines)
        .where(F.col("count") > 0)
        .groupBy("word", "context")
        .agg(F.sum("count").alias("weight"), F.count(F.lit(1)).alias("lines"))
    )
