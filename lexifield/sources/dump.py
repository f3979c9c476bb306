"""The raw review dump: ``key: value`` lines grouped into records.

A dump is a table of lines ``(file_name, line_no, value)``.  The text jobs
read it line by line and keep the ``review/text`` lines; the record reader in
``lexifield.operators.records`` groups lines into whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.functions.text import trim_control
from lexifield.sources.tables import spread

TEXT_KEY = "review/text"


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump files (plain or gzipped) as numbered lines ``(file_name, line_no, value)``.

    Line numbers follow file order, however many pieces a file is read in.
    """
    from lexifield.streaming.ingest import number_lines

    return number_lines(spark.read.text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Dump files as records ``(file_name, first_line_no, fields)``; see ``operators.records``."""
    from lexifield.operators.records import assemble_records

    return assemble_records(read_dump_lines(spark, path))


def review_docs(lines: DataFrame, key: str = TEXT_KEY, truncate_at_colon: bool = True) -> DataFrame:
    """One document per line whose first colon-separated piece is ``key``.

    The first piece is trimmed of characters up to U+0020 and must equal
    ``key`` exactly.  With ``truncate_at_colon`` the text is the second piece
    (the part between the first and second colon), as the text jobs read
    it; otherwise it is everything after the first colon.  Either way it is
    trimmed, and a line with no text gives ''.

    Returns ``(file_name, line_no, text)``, spread over the cluster.
    """
    pieces = F.split(F.col("value"), ":", -1 if truncate_at_colon else 2)
    # The substring test is cheap and implied by the exact one, so most lines skip the split.
    docs = lines.where(F.col("value").contains(key) & (trim_control(F.get(pieces, 0)) == key)).select(
        "file_name",
        "line_no",
        F.coalesce(trim_control(F.get(pieces, 1)), F.lit("")).alias("text"),
    )
    return spread(docs, "file_name", "line_no")
