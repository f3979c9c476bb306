"""Sinks and file sources: results written and read back."""

import os

from lexifield.plans import reviews, similarity, triples
from lexifield.sources.dump import read_records
from lexifield.sources.sinks import export_ranking


def test_ranking_written_in_order(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    reviews.write_score_ranking(spark, folder, scratch, fmt="text")
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "ranking")).collect()]
    ranks = [int(line.split("\t")[-1]) for line in lines]
    assert ranks == sorted(ranks) and ranks[0] == 1
    totals = spark.read.parquet(os.path.join(scratch, "totals")).first()
    assert totals.scored_words == len(lines)


def test_ranking_text_round_trip(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    back = sorted(tuple(r) for r in reviews.review_word_ranking_export(spark, folder).collect())
    direct = sorted(tuple(r) for r in reviews.review_word_ranking(spark, folder).collect())
    assert back and back == direct


def test_models_and_report(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    counts = similarity.export_review_model(spark, folder, os.path.join(scratch, "model")).first()
    assert counts.divergences == counts.signatures * (counts.signatures - 1) // 2
    triples.export_triple_model(spark, folder, os.path.join(scratch, "triples"))
    dictionary = spark.read.parquet(os.path.join(scratch, "triples", "dictionary")).collect()
    assert [r.idx for r in dictionary] == list(range(len(dictionary)))
    similarity.write_cluster_text(spark, folder, os.path.join(scratch, "report"))
    text = [r.value for r in spark.read.text(os.path.join(scratch, "report")).collect()]
    assert len(text) % 2 == 0 and text[0].endswith(")")


def test_gzip_dump_round_trip(spark, scratch):
    # Made-up dump lines written as a gzip file, read back as records.
    rows = [("a", 1, "item/id: P1"), ("a", 2, "review/text: fine"), ("a", 3, ""), ("a", 4, "item/id: P2")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    df.orderBy("line_no").select("value").coalesce(1).write.option("compression", "gzip").text(os.path.join(scratch, "gz"))
    recs = read_records(spark, os.path.join(scratch, "gz")).orderBy("first_line_no").collect()
    assert [r.fields for r in recs] == [{"item/id": "P1", "review/text": "fine"}, {"item/id": "P2"}]
    assert [r.first_line_no for r in recs] == [1, 4]
    export_ranking(spark.createDataFrame([(2, "b"), (1, "a")], "rank int, word string"), os.path.join(scratch, "r"), fmt="csv")
    assert [r.word for r in spark.read.option("header", True).csv(os.path.join(scratch, "r")).collect()] == ["a", "b"]
