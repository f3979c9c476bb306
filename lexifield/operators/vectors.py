"""Dense dictionaries and sparse vectors over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.operators.ranking import rank_by_string


def build_dictionary(terms: DataFrame, column: str = "term") -> DataFrame:
    """Distinct terms numbered densely from 0 in binary order: ``(idx, term)``."""
    distinct = terms.select(F.col(column).alias("term")).distinct()
    return rank_by_string(distinct, "term", "idx", base=0).select("idx", "term")


def sparse_vectors(dist: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pack each word's distribution: ``(word, size, indices, values)``.

    ``size`` is the dictionary's length; indices ascend and values follow
    them.  The pack is one grouped ``collect_list`` per word.
    """
    size = dictionary.agg(F.count(F.lit(1)).cast("int").alias("size"))
    entries = dist.join(dictionary.select(F.col("term").alias("context"), "idx"), "context")
    packed = entries.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("idx", "p"))).alias("_e"))
    return packed.crossJoin(F.broadcast(size)).select(
        "word",
        "size",
        F.transform("_e", lambda e: e["idx"]).alias("indices"),
        F.transform("_e", lambda e: e["p"]).alias("values"),
    )
