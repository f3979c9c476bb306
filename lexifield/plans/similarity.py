"""Similarity jobs over review text: signature words, their divergences and clusters.

These use the filtered profile (``lexifield.plans.profiles``): stop list
``a`` for the similarity model and list ``b`` for the clustering job.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifield.operators.clustering import canopies, cluster_report as render_report, cluster_summary
from lexifield.operators.divergence import js_to_named, materialise, nearest_center, pairwise_js_of_few
from lexifield.operators.vectors import build_dictionary, sparse_vectors
from lexifield.plans.profiles import SCORE_DECIMALS, FilteredProfile
from lexifield.sources.sinks import export_similarity_model, write_cluster_report
from lexifield.sources.stopwords import stop_list
from lexifield.sources.tables import read_table, work_dir

SIGNATURES = 30
MIN_SCORE = 400_000.0
CANOPY_T1 = 0.25
CANOPY_T2 = 0.25
CANOPY_SEED = 1000


def profile(spark: SparkSession, tables_dir: str, list_name: str = "a") -> FilteredProfile:
    """The filtered text profile with one stop list."""
    lines = read_table(spark, tables_dir, "review_lines")
    return FilteredProfile(lines, stop_list(read_table(spark, tables_dir, "stop_words"), list_name))


def review_filtered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head pairs without stop-word pairs, both sides frequent: ``(word, context, weight)``."""
    return profile(spark, tables_dir).cells


def filtered_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, kl, score)`` of the filtered profile."""
    return profile(spark, tables_dir).scores


def signature_words_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose score reaches 400,000: ``(word, score)``."""
    return profile(spark, tables_dir).signatures_at_least(MIN_SCORE)


def category_signature_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each dump file's ``k`` highest-scoring signature words: ``(file_name, rank, word, score)``.

    Every file (one product category) is scored as a corpus of its own under
    the filtered profile with stop list ``a``; scores are ordered rounded to
    3 decimals, then by word.  The rank filter lets Spark keep only the top
    ``k`` per file in each task before the per-file window.
    """
    lines = read_table(spark, tables_dir, "review_lines")
    stop = stop_list(read_table(spark, tables_dir, "stop_words"), "a")
    scores = FilteredProfile(lines, stop, keys=("file_name",)).scores
    order = Window.partitionBy("file_name").orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("word"))
    return (
        scores.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("file_name", "rank", "word", "score")
    )


def signature_words_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 best-scoring words: ``(rank, word, score)``."""
    return profile(spark, tables_dir).top_signatures(SIGNATURES)


def term_dictionary(p: FilteredProfile) -> DataFrame:
    terms = p.cells.select(F.col("word").alias("term")).unionByName(p.cells.select(F.col("context").alias("term")))
    return build_dictionary(terms)


def review_term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term of the kept pairs, numbered densely from 0: ``(idx, term)``."""
    return term_dictionary(profile(spark, tables_dir))


def vectors_of(p: FilteredProfile, dist: DataFrame, dictionary: DataFrame) -> DataFrame:
    vec = sparse_vectors(dist, dictionary)
    return vec.join(p.counts, "word").select("word", "size", "indices", "values", "n")


def signature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each signature word's distribution as a sparse vector with its count n."""
    p = profile(spark, tables_dir)
    return vectors_of(p, p.signature_dist(SIGNATURES), term_dictionary(p))


def signature_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JS divergence of every pair of the 30 signature words: ``(word_a, word_b, js)``.

    The whole model is written to a fresh work folder: divergences, vectors and dictionary.
    """
    out = work_dir(spark, "signature-similarity")
    write_review_model(profile(spark, tables_dir), out)
    return spark.read.parquet(os.path.join(out, "divergences"))


def write_review_model(p: FilteredProfile, out_dir: str) -> None:
    """Write the divergences, vectors with mass and dictionary of a profile's signature words under ``out_dir``."""
    dist, dictionary = materialise(p.signature_dist(SIGNATURES)), materialise(term_dictionary(p))
    export_similarity_model(pairwise_js_of_few(dist), vectors_of(p, dist, dictionary), dictionary, out_dir)


def named_word_similarity(spark: SparkSession, tables_dir: str, words: Sequence[str] = ("doubt", "science", "good", "quality")) -> DataFrame:
    """JS divergence of each of ``words`` to every other word of the similarity profile: ``(word, other, js)``."""
    return js_to_named(materialise(profile(spark, tables_dir).dist), [w.lower() for w in words])


def similarity_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the review similarity model to a fresh work folder; one row: vectors, terms, signatures, divergences."""
    return export_review_model(spark, tables_dir, work_dir(spark, "similarity-model"))


def export_review_model(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write divergences, vectors with mass and dictionary under ``out_dir``; return the counts."""
    p = profile(spark, tables_dir)
    write_review_model(p, out_dir)
    read = spark.read.parquet
    return (
        read(os.path.join(out_dir, "vectors")).agg(F.count(F.lit(1)).alias("vectors"))
        .crossJoin(read(os.path.join(out_dir, "dictionary")).agg(F.count(F.lit(1)).alias("terms")))
        .crossJoin(p.top_signatures(SIGNATURES).agg(F.count(F.lit(1)).alias("signatures")))
        .crossJoin(read(os.path.join(out_dir, "divergences")).agg(F.count(F.lit(1)).alias("divergences")))
    )


# ---- clustering (stop list b) -------------------------------------------------------------------


def assignments_of(p: FilteredProfile, k: int = SIGNATURES) -> DataFrame:
    return nearest_center(p.dist, p.top_signatures(k).select("word"))


def signature_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with a distribution and its nearest signature word: ``(word, center, js)``."""
    return assignments_of(profile(spark, tables_dir, "b"))


def signature_word_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters around the signature words: ``(center, members, size, mean_js)``; a text report goes to a fresh work folder."""
    return write_cluster_text(spark, tables_dir, work_dir(spark, "signature-clusters"))


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters as text: ``(center, header, member_list)``; also written as a text report."""
    return render_report(signature_word_clusters(spark, tables_dir))


def write_cluster_text(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the clusters' text report to ``out_dir``; return the clusters."""
    clusters = materialise(cluster_summary(assignments_of(profile(spark, tables_dir, "b"))))
    write_cluster_report(render_report(clusters), out_dir)
    return clusters


def canopy_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canopies of the signature words at ``t1 = t2 = 0.25``: ``(word, center, js)``."""
    p = profile(spark, tables_dir)
    sig = p.signature_dist(SIGNATURES)
    edges = materialise(pairwise_js_of_few(sig).where(F.col("js") <= CANOPY_T1))
    return canopies(sig.select("word").distinct(), edges, CANOPY_T1, CANOPY_T2, CANOPY_SEED)
