"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the one before kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.llm import byte_pairs, content_dedup, mixing, near_dedup, quality, queries
from lexifield.operators.divergence import materialise
from lexifield.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.with_scores(docs, "text", model, "_score").where(F.col("_score") >= queries.GOOD).drop("_score")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, that of the largest doc_id; repeated rows become one."""
    return content_dedup.drop_duplicates(docs, "doc_id", "text", keep="max")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts linked by a similarity of 0.8 or more, the first in the table.

    Rows are told apart by their place, so missing and repeated ids do no harm.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = near_dedup.near_duplicates(rows, "_row", "text", percent=80)
    return rows.join(found.where("kept").select(F.col("id").alias("_row")), "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them."""
    sized = materialise(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    plan = mixing.mix_plan(sized, "doc_id", "source", F.col("size"), queries.SOURCE_WEIGHTS)
    # The documents travel as one column, so that theirs keep their values whatever their names.
    mixed = mixing.with_repeats(docs.select("doc_id", "source", F.struct("*").alias("_doc")), "doc_id", "source", plan).where("repeats > 0")
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("_doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = byte_pairs.read_ranks(spark, f"file://{queries.tokenizer_file('byte_bpe_multi_50k.tiktoken')}")
    encoded = byte_pairs.encode(docs, "doc_id", "text", ranks)
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again as the next one's input."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
