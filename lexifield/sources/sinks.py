"""Writers for results: rankings, similarity models, reports and totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_ranking(ranked: DataFrame, path: str, rank_col: str = "rank", fmt: str = "parquet") -> None:
    """Write a ranking in rank order (a range-partitioned sort, so files follow the order)."""
    ordered = ranked.orderBy(rank_col)
    if fmt == "text":
        line = F.concat_ws("\t", *[F.col(c).cast("string") for c in ranked.columns])
        ordered.select(line.alias("value")).write.mode("overwrite").text(path)
    elif fmt == "csv":
        ordered.write.mode("overwrite").option("header", True).csv(path)
    else:
        ordered.write.mode("overwrite").parquet(path)


def export_similarity_model(divergences: DataFrame, vectors: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Three datasets under one folder: divergences, vectors with their mass, dictionary by index."""
    divergences.write.mode("overwrite").parquet(os.path.join(path, "divergences"))
    vectors.write.mode("overwrite").parquet(os.path.join(path, "vectors"))
    dictionary.orderBy("idx").write.mode("overwrite").parquet(os.path.join(path, "dictionary"))


def write_cluster_report(report: DataFrame, path: str) -> None:
    """Text report: for each cluster its header line, then its member line."""
    lines = report.select(
        "center", F.explode(F.array(
            F.struct(F.lit(0).alias("k"), F.col("header").alias("value")),
            F.struct(F.lit(1).alias("k"), F.col("member_list").alias("value")),
        )).alias("_l")
    ).select("center", "_l.k", "_l.value")
    lines.orderBy("center", "k").select("value").write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
