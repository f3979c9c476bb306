"""Approximate jobs: estimates with stated error bounds, in one pass or without all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.functions.text import explode_words
from lexifield.operators.approx import approx_distinct, approx_nearest, heavy_hitters
from lexifield.plans.profiles import PlainProfile
from lexifield.plans.triples import cells_of, dist_of
from lexifield.sources.tables import read_table


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = PlainProfile(read_table(spark, tables_dir, "review_lines")).tokens
    return explode_words(tokens, ["file_name"], F.col("tokens"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per dump file (within 2%), 0 for a file without words: ``(file_name, distinct_est)``."""
    tokens = PlainProfile(read_table(spark, tables_dir, "review_lines")).tokens
    return approx_distinct(tokens.select("file_name", F.explode_outer("tokens").alias("word")), ["file_name"])


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least 0.1% of all tokens, estimated within 0.01%: ``(word, n_est)``."""
    return heavy_hitters(_words(spark, tables_dir), support=0.001, error=0.0001)


def approx_triple_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near neighbours of every noun from candidates that drew the same context."""
    return approx_nearest(dist_of(cells_of(spark, tables_dir)))
