"""Global row numbering without funnelling a table through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task, and one over a group moves the whole group.  Here sampled splitters
deal the rows into ordered ranges, each range is sorted, and a row's number
is its place in the range plus the rows of its group in earlier ranges.  The
ranges follow the whole sort key, tie-breakers included, so neither a large
group nor a popular key ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` holds the partition above this many bits and the row's place below them.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], out: str, base: int = 1, keys: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each ``keys`` group (of the whole table without keys) in ``order``, from ``base``."""
    from lexifield.operators.divergence import materialise

    by = [*[F.col(k).asc() for k in keys], *order]
    ranges = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    # The range sizes and the numbering must see the same places: write them once.
    placed = materialise(ranges).withColumn("_range", F.shiftright("_at", PLACE_BITS))
    sizes = placed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_of"),
        (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
    )
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    # Without keys there is one row per shuffle partition; with keys one more per group, which Spark measures.
    numbered = placed.join(offsets if keys else F.broadcast(offsets), same)
    return numbered.select(*df.columns, (F.col("_at") + F.col("_offset") + base).cast("int").alias(out))


def rank_by_number(
    df: DataFrame,
    key: Column,
    tie_breakers: Sequence[str | Column],
    out: str = "rank",
    descending: bool = True,
    base: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Number rows by a numeric ``key`` (descending by default), then ties, within each ``keys`` group."""
    keyed = df.withColumn("_key", (-key if descending else key).cast("double"))
    ties = [F.col(t) if isinstance(t, str) else t for t in tie_breakers]
    return number_rows(keyed, [F.col("_key").asc(), *[t.asc() for t in ties]], out, base, keys).drop("_key")


def rank_by_string(df: DataFrame, key: str, out: str = "idx", base: int = 0) -> DataFrame:
    """Number rows by a string column in binary (code point) order, as dense dictionaries need."""
    return number_rows(df, [F.col(key).asc()], out, base)
