"""Stored sentences with an index of their three-letter pieces, to search them without reading them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences per stored file: few enough that a rare term leaves most files unread.
SENTENCES_PER_FILE = 100_000


def write_sentence_index(sentences: DataFrame, path: str, per_file: int = SENTENCES_PER_FILE) -> None:
    """Store ``sentences`` under ``path/sentences`` and which file holds which pieces under ``path/pieces``.

    The pieces are all runs of three characters of the lower-cased
    ``sentence``.  They are sorted, so that a search reads only those parts
    of the index that hold its own.
    """
    sentences.write.option("maxRecordsPerFile", per_file).parquet(f"{path}/sentences")
    stored = sentences.sparkSession.read.parquet(f"{path}/sentences")
    # The pattern looks ahead without moving on, so pieces overlap.
    pieces = F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit("(?s)(?=(...))"), 1))
    found = stored.select(F.col("_metadata.file_name").alias("file"), F.explode(pieces).alias("piece")).distinct()
    found.orderBy("piece", "file").write.parquet(f"{path}/pieces")


def files_with_terms(spark: SparkSession, path: str, terms: Sequence[str]) -> list[str]:
    """The stored files that may hold a sentence with all ``terms``: those with every piece of every term.

    A term of fewer than three characters has no pieces and rules no file out;
    if all terms are so short, the answer is the folder of all files.
    """
    wanted = sorted({t.lower()[i:i + 3] for t in terms for i in range(len(t.lower()) - 2)})
    if not wanted:
        return [f"{path}/sentences"]
    held = spark.read.parquet(f"{path}/pieces").where(F.col("piece").isin(wanted))
    # One name per file of the table, as when Spark lists a folder.
    names = held.groupBy("file").count().where(F.col("count") == len(wanted)).select("file").collect()
    return sorted(f"{path}/sentences/{r.file}" for r in names)


def sentences_with_terms(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """The stored sentences of the files that may hold all ``terms``."""
    files = files_with_terms(spark, path, terms)
    stored = spark.read.parquet(f"{path}/sentences")
    return spark.read.schema(stored.schema).parquet(*files) if files else stored.where(F.lit(False))
