"""Exact deduplication of texts by sorting their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise

# Characters that decide the range a text is sorted into; the splitters that Spark samples stay this short.
PREFIX = 48
# Ways the texts of a popular prefix, or the rows of a popular text, are split over tasks.
SALTS = 512
# Texts of at least so many rows are split; a sketch of TRACKED texts finds all that hold more than about one row in TRACKED.
POPULAR, MOST_POPULAR, TRACKED = 1000, 5000, 16384


def sorted_runs(df: DataFrame, id_col: str, text: Column, keep: str = "min") -> DataFrame:
    """Sort all texts and find runs of equal ones: ``(id, salt, text_sha256, popular, run_id, run_size, place)``.

    Sampled splitters deal the texts into ranges by their first characters and
    a salt, each range is sorted externally, and each row is compared in full
    with its neighbours: a run of equal texts names one ``keep`` identifier.
    The salt is a hash of the text, so equal texts are neighbours.  Only a
    ``popular`` text takes it from the identifier, and has a run for each salt.
    """
    best = F.max if keep == "max" else F.min
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    found = rows.agg(F.expr(f"approx_top_k(hash, {MOST_POPULAR}, {TRACKED})").alias("top"))
    # At most MOST_POPULAR rows.
    popular = found.select(F.explode("top").alias("t")).where(F.col("t.count") >= POPULAR).select(F.col("t.item").alias("hash"), F.lit(True).alias("popular"))
    salted = rows.join(F.broadcast(popular), "hash", "left").select(
        "id", "text", F.substring("text", 1, PREFIX).alias("prefix"), F.coalesce("popular", F.lit(False)).alias("popular"),
        F.pmod(F.when(F.col("popular"), F.xxhash64("id")).otherwise(F.col("hash")), F.lit(SALTS)).alias("salt"))
    run = Window.partitionBy("prefix", "salt", "text")
    # The windows need each run together, which the ranges already give: no further exchange.
    return salted.repartitionByRange("prefix", "salt").select(
        "id", "salt", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "popular",
        best("id").over(run).alias("run_id"), F.count(F.lit(1)).over(run).alias("run_size"), F.row_number().over(run.orderBy("id")).alias("place"))


def duplicate_classes(df: DataFrame, id_col: str, text: Column, keep: str = "min") -> DataFrame:
    """Group rows of equal text: ``(id, keep_id, group_size, kept, text_sha256)``, one row per input row.

    A run of sorted texts is a group, and ``keep`` ("min" or "max") says which
    identifier stays.  Only the runs of popular texts, each a single short
    row, are merged by their SHA-256.  A text held by a third of all rows is
    thus spread over many tasks.

    Null counts as the empty text.  Rows sharing the kept identifier are all
    marked kept; null identifiers are never preferred.  No rows give no rows.
    """
    best = F.max if keep == "max" else F.min
    runs = materialise(sorted_runs(df, id_col, text, keep))
    heads = runs.where("popular AND place = 1")
    groups = heads.groupBy("text_sha256").agg(best("run_id").alias("keep_id"), F.sum("run_size").alias("group_size"))
    # Results go to run heads first and from them to rows, so that a popular text is joined in as many parts as it has runs.
    named = heads.select("text_sha256", "salt").join(groups, "text_sha256")
    merged = runs.where("popular").join(named, ["text_sha256", "salt"]).select("id", "keep_id", "group_size", "text_sha256")
    whole = runs.where("NOT popular").select("id", F.col("run_id").alias("keep_id"), F.col("run_size").alias("group_size"), "text_sha256")
    return whole.unionByName(merged).select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(df: DataFrame, id_col: str, text: Column | str, keep: str = "min") -> DataFrame:
    """``df`` with one row of each group of equal texts, all columns as they were.

    The row of the ``keep`` identifier stays, one of them if several share it;
    a row without an identifier stays only where no other has the text.  Texts
    given by their column's name are stored once, others beside the columns.
    """
    named = isinstance(text, str)
    rows = materialise((df if named else df.withColumn("_text", text)).withColumn("_row", F.monotonically_increasing_id()))
    # Ordered by identifier, and a number of its own for every row.
    filled = F.col(id_col).isNotNull() if keep == "max" else F.col(id_col).isNull()
    keyed = rows.select(F.struct(filled.alias("filled"), F.col(id_col).alias("given"), "_row").alias("_id"), F.col(text if named else "_text").alias("_text"))
    kept = duplicate_classes(keyed, "_id", F.col("_text"), keep).where("kept").select(F.col("id._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(df.columns)
