"""Jobs over pre-counted noun/verb triples: the distributional similarity model and its geometry.

Each job reads ``count_lines`` from the tables folder.  A noun's
distribution is over the verbs it was counted with; its mass is its total
count ``s(w)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifield.operators import geometry
from lexifield.operators.clustering import canopies, divergence_clusters
from lexifield.operators.divergence import (
    all_pairs,
    context_distribution,
    js_for_pairs,
    materialise,
    nearest_center,
    nearest_neighbours,
    pairwise_js,
    shared_js,
)
from lexifield.operators.scaling import word_map
from lexifield.operators.vectors import build_dictionary, sparse_vectors
from lexifield.sources.sinks import export_similarity_model, write_table
from lexifield.sources.tables import read_table, work_dir
from lexifield.sources.triples import malformed_triples, triple_cells

HEAVIEST = 20
CANOPY_T1 = 0.25
CANOPY_T2 = 0.25
CANOPY_SEED = 1000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines")


def cells_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed positive counts per ``(word, context)`` of the valid triple lines.

    Written once: the distributions, masses and dictionary of one job all
    read them, and the cells are bounded by noun and verb vocabularies
    while the file grows with every count delivered.
    """
    return materialise(triple_cells(_lines(spark, tables_dir)))


def dist_of(cells: DataFrame) -> DataFrame:
    return context_distribution(cells.select("word", "context", "weight"))


def mass_of(cells: DataFrame) -> DataFrame:
    return cells.groupBy("word").agg(F.sum("weight").alias("mass"))


def heaviest_pairs(cells: DataFrame, k: int = HEAVIEST) -> DataFrame:
    """All pairs ``a < b`` among the ``k`` words of largest mass (ties by word)."""
    top = mass_of(cells).orderBy(F.col("mass").desc(), F.col("word")).limit(k).select("word")
    return all_pairs(top)


def triple_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed counts of valid positive lines: ``(word, context, weight, lines)``; malformed ones are written to a fresh work folder."""
    write_table(malformed_triples(_lines(spark, tables_dir)), f"{work_dir(spark, 'triples')}/quarantine")
    return triple_cells(_lines(spark, tables_dir))


def triple_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines ``(line_no, value, reason)``."""
    return malformed_triples(_lines(spark, tables_dir))


def context_dictionary(cells: DataFrame) -> DataFrame:
    return build_dictionary(cells.select(F.col("context").alias("term")))


def triple_context_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contexts numbered densely from 0 in binary order: ``(idx, term)``."""
    return context_dictionary(cells_of(spark, tables_dir))


def vectors_of(cells: DataFrame) -> DataFrame:
    vec = sparse_vectors(dist_of(cells), context_dictionary(cells))
    return vec.join(mass_of(cells), "word").select("word", "size", "indices", "values", "mass")


def triple_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each noun's verb distribution as a sparse vector with its mass."""
    return vectors_of(cells_of(spark, tables_dir))


def triple_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JS divergence of every pair of nouns: ``(word_a, word_b, js)``.

    The whole model is written to a fresh work folder, with the malformed lines.
    """
    out = work_dir(spark, "triple-similarity")
    export_triple_model(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/divergences")


def triple_js_for_pairs(spark: SparkSession, tables_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """JS for named pairs only; by default all pairs of the 20 heaviest nouns."""
    cells = cells_of(spark, tables_dir)
    return js_for_pairs(dist_of(cells), heaviest_pairs(cells) if wanted is None else wanted)


def export_triple_model(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the triple model: quarantined lines, divergences, vectors with mass, context dictionary."""
    cells = cells_of(spark, tables_dir)
    write_table(malformed_triples(_lines(spark, tables_dir)), f"{out_dir}/quarantine")
    export_similarity_model(pairwise_js(dist_of(cells)), vectors_of(cells), context_dictionary(cells), out_dir)


def triple_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: vectors, terms, divergences (``k(k-1)/2``) and malformed lines."""
    cells = cells_of(spark, tables_dir)
    words = mass_of(cells).agg(F.count(F.lit(1)).alias("vectors"))
    terms = context_dictionary(cells).agg(F.count(F.lit(1)).alias("terms"))
    bad = malformed_triples(_lines(spark, tables_dir)).agg(F.count(F.lit(1)).alias("malformed_lines"))
    divergences = (F.col("vectors") * (F.col("vectors") - 1) / 2).cast("bigint").alias("divergences")
    return words.crossJoin(terms).crossJoin(bad).select("vectors", "terms", divergences, "malformed_lines")


def triple_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each noun's closest other noun: ``(word, neighbour, js)``."""
    return nearest_neighbours(dist_of(cells_of(spark, tables_dir)))


def shared_divergences(dist: DataFrame) -> DataFrame:
    """JS of the pairs that share a context (the only pairs below ``ln 2``)."""
    return shared_js(materialise(dist))


def triple_canopy_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canopies of the nouns at ``t1 = t2 = 0.25``: ``(word, center, js)``."""
    dist = dist_of(cells_of(spark, tables_dir))
    # Pairs sharing nothing are at ln 2 > t1, so the shared pairs hold every edge.
    edges = materialise(shared_divergences(dist).where(F.col("js") <= CANOPY_T1))
    return canopies(dist.select("word").distinct(), edges, CANOPY_T1, CANOPY_T2, CANOPY_SEED)


def triple_word_clusters(spark: SparkSession, tables_dir: str, clusters: int = 30) -> DataFrame:
    """Nouns grouped by the verbs they are used with, in groups that have settled: ``(word, center, kl)``.

    The groups start around the ``clusters`` heaviest nouns, each other noun
    with the one of least JS.  Then each noun joins the group whose pooled verb
    distribution describes its own best, until that gains next to nothing.
    """
    cells = cells_of(spark, tables_dir)
    order = (F.col("mass").desc(), F.col("word"))
    top = mass_of(cells).orderBy(*order).limit(clusters)
    # At most ``clusters`` rows.
    numbered = materialise(top.select("word", (F.row_number().over(Window.orderBy(*order)) - 1).alias("cluster")))
    joined = nearest_center(dist_of(cells), numbered.select("word"))
    start = joined.join(F.broadcast(numbered.withColumnRenamed("word", "center")), "center").select("word", "cluster")
    return divergence_clusters(cells, start, clusters)


def noun_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nouns on a flat map, for plotting, those used with similar verbs close together: ``(word, mass, x, y)``."""
    cells = cells_of(spark, tables_dir)
    return word_map(dist_of(cells), mass_of(cells))


# ---- geometry -----------------------------------------------------------------------------------


def mixture_distribution(spark: SparkSession, tables_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """Count-weighted mixture of the wanted pairs: ``(word_a, word_b, context, q)``."""
    cells = cells_of(spark, tables_dir).select("word", "context", "weight")
    return geometry.mixture_distribution(cells, heaviest_pairs(cells) if wanted is None else wanted)


def _pair_kl(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = cells_of(spark, tables_dir)
    return geometry.weighted_pair_kl(dist_of(cells), mass_of(cells))


def weighted_js(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-weighted JS score of every pair and ``exp(-score)``."""
    return geometry.weighted_js(_pair_kl(spark, tables_dir))


def cross_weighted_js(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair score with the count weights swapped."""
    return geometry.cross_weighted_js(_pair_kl(spark, tables_dir))


def triple_weighted_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each noun's most likely same-source partner: least count-weighted JS score.

    The weighted score is the write-up's test of whether two words' counts
    came from one distribution; the partner of least score is the noun
    whose counts are most compatible with a common source.
    ``(word, neighbour, score)``.
    """
    cells = cells_of(spark, tables_dir)
    return geometry.weighted_nearest(dist_of(cells), mass_of(cells))


def js_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sqrt(js)`` of every pair of nouns."""
    return geometry.js_distance(pairwise_js(dist_of(cells_of(spark, tables_dir))))


def balls_of(cells: DataFrame) -> DataFrame:
    return geometry.ball_mass(shared_divergences(dist_of(cells)), mass_of(cells))


def ball_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass within radii 0.4..0.9 of every noun: ``(word, radius, mass)``."""
    return balls_of(cells_of(spark, tables_dir))


def distance_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(radius, cdf)``: chance that two frequency-drawn nouns lie within the radius."""
    cells = cells_of(spark, tables_dir)
    return geometry.distance_cdf(balls_of(cells), mass_of(cells))


def pointwise_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local fractal dimension per noun and its mass-weighted mean."""
    cells = cells_of(spark, tables_dir)
    return geometry.pointwise_dimension(balls_of(cells), mass_of(cells))


def triple_canopy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each triple canopy with its sorted members, size and mean JS to the center."""
    from lexifield.operators.clustering import cluster_summary

    return cluster_summary(triple_canopy_clusters(spark, tables_dir))
