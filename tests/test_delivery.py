"""Tables and deliveries of more than one file, and text that ends in line separators."""

import pyspark.sql.functions as F

from lexifield.functions.text import trim_control
from lexifield.plans import dumps, feeds
from lexifield.plans.reviews import split_sentences
from lexifield.sources.triples import malformed_triples, parse_triples
from lexifield.streaming import feed


def test_feed_table_of_several_files(spark, tables_root, scratch):
    events = spark.read.parquet(f"{tables_root}/sf0.001/review_feed.parquet")
    events.repartition(3).write.parquet(f"{scratch}/review_feed.parquet")
    for query in (feeds.feed_distinct_events, feeds.feed_current_reviews, feeds.feed_live_word_counts):
        one, many = query(spark, f"{tables_root}/sf0.001"), query(spark, scratch)
        assert many.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_late_event_in_a_second_delivery(spark, tables_root, scratch):
    events = spark.read.parquet(f"{tables_root}/sf0.001/review_feed.parquet")
    late = feed.late_events(events).select("event_id").distinct()
    first = events.join(late, "event_id", "left_anti")
    first.write.parquet(f"{scratch}/in/a")
    run = lambda: feed.run_daily_product_stats(spark, f"{scratch}/in/*", "*.parquet", f"{scratch}/out", f"{scratch}/state")
    run()
    assert spark.read.parquet(f"{scratch}/out/late").isEmpty()
    events.join(late, "event_id", "left_semi").write.parquet(f"{scratch}/in/b")
    run()
    found = spark.read.parquet(f"{scratch}/out/late")
    assert late.count() > 0
    assert sorted(r.event_id for r in found.select("event_id").collect()) == sorted(r.event_id for r in late.collect())


def test_final_line_separators_are_text(spark):
    one = spark.createDataFrame([("good \u2028", "Good.\u2028")], "a string, b string")
    assert one.select(trim_control(F.col("a"))).first()[0] == "good \u2028"
    docs = spark.createDataFrame([("f", 1, "Good.\u2028")], "file_name string, line_no bigint, text string")
    assert [r.sentence for r in split_sentences(docs).orderBy("sentence_no").collect()] == ["Good", "\u2028"]


def test_count_with_line_separator_is_quarantined(spark):
    lines = spark.createDataFrame([(1, "12\u2028\tcat\trun"), (2, "12\u0085\tcat\trun"), (3, "12\tcat\trun")], "line_no bigint, value string")
    assert [r.line_no for r in parse_triples(lines).collect()] == [3]
    assert sorted(r.line_no for r in malformed_triples(lines).collect()) == [1, 2]


def test_folding_no_lines_and_overlapping_deliveries(spark, tables_root, scratch):
    lines = spark.read.parquet(f"{tables_root}/sf0.001/review_lines.parquet")
    assert dumps.fold_dump_files(spark, lines.limit(0), f"{scratch}/store").isEmpty()
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    dumps.fold_dump_files(spark, lines.where(F.col("file_name").isin(names[:12])), f"{scratch}/store")
    twice = dumps.fold_dump_files(spark, lines.where(F.col("file_name").isin(names[6:])), f"{scratch}/store")
    once = dumps.fold_dump_files(spark, lines, f"{scratch}/other")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
