"""Folding newly delivered dump files into stored word counts.

The store is one Parquet table of counts by file, to which each fold adds
those of files that it doesn't hold yet, in one write.  Counts over all files
are merged on reading.  Rerunning a fold, or delivering a file twice, changes
nothing, and a fold that fails before its write ends leaves no trace.  Folds
into one store run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexifield.operators.divergence import materialise
from lexifield.plans.profiles import PlainProfile


class WordCountStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> DataFrame | None:
        """``(file_name, word, n)``, and for each file a row without a word, which records that it was processed."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def read(self) -> DataFrame | None:
        """``(word, n, files)`` over all files so far; None before the first fold."""
        rows = self._rows()
        return None if rows is None else rows.where(F.col("word").isNotNull()).groupBy("word").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))

    def fold(self, lines: DataFrame) -> int:
        """Add the files of ``lines`` not yet processed; returns how many files were new."""
        rows = self._rows()
        names = lines.select("file_name").distinct()
        if rows is not None:
            names = names.join(rows.where(F.col("word").isNull()), "file_name", "left_anti")
        new_files = materialise(names)
        added = new_files.count()
        if added:
            counts = PlainProfile(lines.join(new_files, "file_name", "left_semi"), keys=("file_name",)).counts
            marks = new_files.select("file_name", F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("n"))
            counts.unionByName(marks).write.mode("append").parquet(self.path)
        return added
