"""Jobs that maintain stored results as dump files arrive."""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.plans.profiles import PlainProfile
from lexifield.sources.tables import read_table, work_dir
from lexifield.streaming.incremental import WordCountStore
from lexifield.streaming.ingest import read_ingested, run_dump_ingest


def fold_dump_files(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge the unprocessed files of ``lines`` into the store at ``store_dir``; return the counts (none yet: no rows)."""
    store = WordCountStore(spark, store_dir)
    store.fold(lines)
    counts = store.read()
    return spark.createDataFrame([], "word string, n bigint, files bigint") if counts is None else counts


def dump_incremental_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts folded in from every dump file, with the number of files holding each word.

    The delivery is folded twice: the second pass finds every file already
    processed and leaves the store as it is.
    """
    store_dir = work_dir(spark, "word-count-store")
    lines = read_table(spark, tables_dir, "review_lines")
    fold_dump_files(spark, lines, store_dir)
    return fold_dump_files(spark, lines, store_dir)


def ingest_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the compressed dump files under ``folder``, read by a restartable stream."""
    out = work_dir(spark, "dump-ingest")
    run_dump_ingest(spark, folder, os.path.join(out, "records"), os.path.join(out, "_checkpoint"))
    return read_ingested(spark, os.path.join(out, "records"))


# Sketches of 2**16 registers estimate distinct words with a standard error of about 0.4%.
SKETCH_BITS = 16


def write_file_summaries(lines: DataFrame, out_dir: str) -> None:
    """One small row per dump file under ``out_dir``: ``(file_name, docs, tokens, words)``, ``words`` a mergeable sketch of its distinct words."""
    tokens = PlainProfile(lines).tokens
    # A text without words keeps one row, so that it counts as a document.
    words = tokens.select("file_name", F.posexplode_outer("tokens").alias("_at", "word"))
    words.groupBy("file_name").agg(
        F.count_if(F.coalesce("_at", F.lit(0)) == 0).alias("docs"), F.count("word").alias("tokens"),
        F.hll_sketch_agg("word", SKETCH_BITS).alias("words"),
    ).write.parquet(out_dir)


def summary_of_files(summaries: DataFrame, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Totals of each set of files: ``(files, docs, tokens, distinct_est)``, from the stored summaries alone.

    ``sets`` lists file names in any order; without it, every two different
    files are a set.  A file without documents adds nothing.
    """
    spark = summaries.sparkSession
    if sets is None:
        roster = summaries.agg(F.array_sort(F.collect_set("file_name")).alias("_all")).select("_all", F.posexplode("_all").alias("_i", "_a"))
        wanted = roster.select("_a", F.explode(F.slice("_all", F.col("_i") + 2, F.size("_all"))).alias("_b")).select(F.array("_a", "_b").alias("files"))
    else:
        wanted = spark.createDataFrame([(sorted(set(names)),) for names in sets], "files array<string>").distinct()
    found = wanted.select("files", F.explode("files").alias("file_name")).join(summaries, "file_name", "left")
    return found.groupBy("files").agg(
        F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("words")), F.lit(0)).alias("distinct_est"))


def chosen_files_summary(spark: SparkSession, tables_dir: str, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Documents, tokens and distinct words of any sets of dump files, by default of every two files."""
    out = work_dir(spark, "file-summaries")
    write_file_summaries(read_table(spark, tables_dir, "review_lines"), out)
    return summary_of_files(spark.read.parquet(out), sets)
