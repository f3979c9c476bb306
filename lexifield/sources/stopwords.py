"""Stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A stop list is configuration, not data; refuse anything larger than this.
MAX_STOP_WORDS = 100_000


def stop_list(stop_words: DataFrame, list_name: str) -> list[str]:
    """The distinct words of one list of a ``(list_name, word)`` table.

    The list is small by nature and is inlined into the plan as an ``InSet``
    filter, so it is read with a size check rather than broadcast blindly.
    """
    rows = (
        stop_words.where(F.col("list_name") == list_name)
        .select("word")
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list {list_name!r} has more than {MAX_STOP_WORDS} words")
    return sorted(r.word for r in rows)
