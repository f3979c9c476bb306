"""A prefix scan that scales: the last marker row before each row.

Within each group (a file), rows are ordered by a position (a line
number).  For every row we want the position of the last earlier row that
is a marker.  A window over a whole file would put the file in one task, so
positions are cut into fixed-size blocks: each block is scanned on its own,
and what it inherits from earlier blocks comes from a small table with one
row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def previous_marker(df: DataFrame, group: Sequence[str], position: str, is_marker: Column, out: str,
                    block: int = BLOCK) -> DataFrame:
    """Add ``out``: the largest ``position`` of a marker row strictly before each row (null if none)."""
    tagged = df.withColumn("_blk", F.floor(F.col(position) / F.lit(block))).withColumn("_mk", is_marker)
    marker_pos = F.when(F.col("_mk"), F.col(position))
    per_block = tagged.groupBy(*group, "_blk").agg(F.max(marker_pos).alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_blk", F.max("_last").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*group, "_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(carry, [*group, "_blk"])
        .withColumn(out, F.coalesce(F.max(marker_pos).over(inside), F.col("_carry")))
        .drop("_blk", "_carry")
    )
