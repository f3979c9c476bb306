"""Seeded uniform sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise

SAMPLE_BUCKETS = 1 << 16


def sample_rows(df: DataFrame, key: Sequence[str], n: int = 20_000, seed: int = 1000) -> DataFrame:
    """``min(n, rows)`` rows, each equally likely, the same for the same seed and input.

    Rows are ranked by the md5 of the seed and their unique key, so the pick
    does not depend on partitioning.  The hash space is cut into buckets;
    counting rows per bucket (a table of at most ``SAMPLE_BUCKETS`` rows)
    gives the last bucket needed to reach ``n``, so only about ``n`` keys
    take part in the final top-``n`` step.  The chosen keys (at most ``n``:
    a bounded broadcast) then select whole rows with a semi-join.
    """
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))
    bucket = F.conv(F.substring(h, 1, 4), 16, 10).cast("int")
    # One narrow row per input row, read by the bucket count and the candidate step: written once.
    keys = materialise(df.select(*key, h.alias("_h"), bucket.alias("_bucket")))
    sizes = keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    # Running sizes over at most SAMPLE_BUCKETS rows; the cut is the first bucket reaching n.
    cut = (
        sizes.withColumn("_running", F.sum("_size").over(upto))
        .agg(F.coalesce(F.min(F.when(F.col("_running") >= n, F.col("_bucket"))), F.max("_bucket")).alias("_cut"))
    )
    candidates = keys.crossJoin(F.broadcast(cut)).where(F.col("_bucket") <= F.col("_cut"))
    chosen = candidates.orderBy("_h", *key).limit(n).select(*key)
    return df.join(F.broadcast(chosen), list(key), "left_semi")
