"""Physical plans: no row-at-a-time Python, filters and columns pushed to the scan."""

import os
import re

from lexifield.operators.cooccurrence import document_pairs, sentence_weights
from lexifield.operators.divergence import nearest_center, nearest_neighbours
from lexifield.plans import reviews, similarity, triples


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_jobs(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    for job in [reviews.review_score_ranking, similarity.signature_similarity, triples.triple_similarity,
                reviews.review_document_pairs]:
        text = plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    text = plan(triples.triple_counts(spark, folder))
    assert "ReadSchema: struct<line_no:bigint,value:string>" in text or "ReadSchema: struct<value:string>" in text


def shuffled_by(df):
    """The columns of every hash shuffle."""
    found = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan(df))
    return [tuple(re.sub(r"#\d+L?", "", keys).split(", ")) for keys in found]


def test_pairs_in_a_group_are_summed_before_any_shuffle(spark):
    tokens = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["b", "c"])], "doc long, tokens array<string>")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    for cells in (document_pairs(tokens, ["doc"], words), sentence_weights(tokens, ["doc"], words)[0]):
        assert ("word", "context") not in shuffled_by(cells)


def test_nearest_neighbours_shuffle_no_pair_of_words(spark):
    dist = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 0.5), ("b", "y", 0.5), ("c", "z", 1.0)], "word string, context string, p double")
    found = nearest_neighbours(dist)
    assert ("word_a", "word_b") not in shuffled_by(found) and ("word",) not in shuffled_by(found)
    assert {r.word: r.neighbour for r in found.collect()} == {"a": "b", "b": "a", "c": "a"}


def test_all_centers_meet_a_cell_at_once(spark):
    dist = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 0.5), ("b", "y", 0.5), ("c", "z", 1.0)], "word string, context string, p double")
    found = nearest_center(dist, dist.select("word").where("word != 'b'"))
    # No sum per word and center, so no row for each of them.
    assert ("word_a", "word_b") not in shuffled_by(found)
    assert {r.word: r.center for r in found.collect()} == {"a": "a", "b": "a", "c": "c"}


def test_head_pairs_are_counted_where_they_are_made(spark, tables_root):
    found = shuffled_by(reviews.review_head_pairs(spark, os.path.join(tables_root, "sf0.001")))
    assert set(found) == {("file_name", "line_no")}
