"""Reading compressed multi-line review dumps straight from files.

Lines are numbered in file order, whether a file is read whole, as gzip
files are, or in several pieces; the record operator groups them into
records.  A gzip file can't be read in pieces, so a large dump had better come
in parts that end where a record ends.  The stream records its progress in a checkpoint and each
micro-batch overwrites its own output folder, so a stopped job restarts
without losing or repeating a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifield.operators.records import assemble_records


# The folder of a part of a dump names the number of lines that come before it: ``lines_before=1000/part.gz``.
LINES_BEFORE = "lines_before"


def number_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` from text lines as they are read, numbered from 1 in each file.

    A part of a larger dump goes on from the number in its folder's name, see ``LINES_BEFORE``.

    A compressed file is read in one piece, a large plain one in several, by
    different tasks.  Within a piece rows get consecutive ids in file order;
    the pieces' sizes, a row for each, say how many lines come before it.
    """
    placed = raw.select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_piece"), F.monotonically_increasing_id().alias("_pos"), "value")
    pieces = placed.groupBy("file_name", "_piece").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("file_name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("file_name", "_piece", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_add"))
    before = F.regexp_extract("file_name", f"/{LINES_BEFORE}=([0-9]+)/[^/]*$", 1).try_cast("bigint")
    starts = starts.withColumn("_add", F.col("_add") + F.coalesce(before, F.lit(0)))
    return placed.join(starts, ["file_name", "_piece"]).select("file_name", (F.col("_pos") + F.col("_add")).alias("line_no"), "value")


def run_dump_ingest(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                    files_per_trigger: int | None = None, available_now: bool = True):
    """Stream dump files under ``folder`` into records under ``out_dir/batch=<id>``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        records = assemble_records(number_lines(batch))
        records.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.load(folder)
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch")
