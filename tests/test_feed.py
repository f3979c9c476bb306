"""Feed jobs on small made-up events: redelivery, restarts, out-of-order merges, windows."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from lexifield.streaming import feed

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def event(eid, action, review, minutes, text="good camera", score=5.0, late_hours=0.0, review_minutes=None):
    written = T0 + dt.timedelta(minutes=review_minutes if review_minutes is not None else minutes)
    arrived = T0 + dt.timedelta(minutes=minutes, hours=late_hours) + dt.timedelta(seconds=1)
    return (eid, action, review, "P1", "U1", "name", score, 1, 2, written, arrived, "sum", text)


def write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}"))


def test_landing_survives_restart_and_redelivery(spark, scratch):
    src = os.path.join(scratch, "src")
    # Made-up events; event 2 is delivered twice, once in a later file.
    write_files(spark, src, [[event(1, "new", "r1", 0), event(2, "new", "r2", 1)]])
    table, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    feed.run_distinct_events(spark, src, "*.parquet", table, ckpt)
    spark.createDataFrame([event(2, "new", "r2", 1), event(3, "edit", "r1", 5)], feed.FEED_SCHEMA).coalesce(1) \
        .write.parquet(os.path.join(src, "part1"))
    feed.run_distinct_events(spark, src, "*.parquet", table, ckpt)
    feed.run_distinct_events(spark, src, "*.parquet", table, ckpt)
    ids = sorted(r.event_id for r in feed.read_landed_events(spark, table).collect())
    assert ids == [1, 2, 3]


def test_review_state_is_order_independent(spark, scratch):
    # Made-up history: r1 is edited then removed, but the removal is delivered first.
    e_new = event(1, "new", "r1", 0, text="one two")
    e_edit = event(2, "edit", "r1", 10, text="three", review_minutes=0)
    e_remove = event(3, "remove", "r1", 20, text=None, score=None, review_minutes=0)
    e_other = event(4, "new", "r2", 5, text="two two")
    src = os.path.join(scratch, "src")
    write_files(spark, src, [[e_new, e_other], [e_remove], [e_edit]])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(3):
        feed.run_review_state(spark, src, "*.parquet", out, ckpt, word_counts=True, kl_ranking=True, available_now=True)
    current = {r.review_id: r.text for r in feed.read_current_reviews(spark, out).collect()}
    assert current == {"r2": "two two"}
    counts = {r.word: (r.n, r.reviews) for r in feed.read_live_word_counts(spark, out).collect()}
    assert counts == {"two": (2, 1)}


def test_live_counts_retract_edits(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, [[event(1, "new", "r1", 0, text="a b b")], [event(2, "edit", "r1", 3, text="b c", review_minutes=0)]])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    reader_files = 1
    q = feed.read_feed_stream(spark, src, "*.parquet", files_per_trigger=reader_files)
    assert q.isStreaming
    feed.run_review_state(spark, src, "*.parquet", out, ckpt, word_counts=True)
    counts = {r.word: (r.n, r.reviews) for r in feed.read_live_word_counts(spark, out).collect()}
    assert counts == {"b": (1, 1), "c": (1, 1)}


def test_a_batch_writes_only_what_it_changed(spark, scratch):
    # Made-up reviews: 30 arrive, then one of them is edited and an older edit of another comes too late to count.
    first = [event(i, "new", f"r{i}", i, text="old good camera good") for i in range(30)]
    first.append(event(99, "edit", "r2", 90, text="old lens", review_minutes=2))
    src, out, ckpt = (os.path.join(scratch, name) for name in ("src", "out", "ckpt"))
    run = lambda: feed.run_review_state(spark, src, "*.parquet", out, ckpt, word_counts=True, kl_ranking=True)
    write_files(spark, src, [first])
    run()
    late = [event(100, "edit", "r1", 95, text="new words", review_minutes=1), event(101, "edit", "r2", 50, text="never live", review_minutes=2)]
    spark.createDataFrame(late, feed.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "second"))
    run()
    assert spark.read.parquet(f"{out}/reviews").where("batch > 0").count() == 2
    changed = {r.word: r.n for r in spark.read.parquet(f"{out}/word_counts").where("batch > 0 AND n <> 0").collect()}
    assert changed == {"old": -1, "good": -2, "camera": -1, "new": 1, "words": 1}
    counts = {r.word: (r.n, r.reviews) for r in feed.read_live_word_counts(spark, out).collect()}
    assert counts == {"old": (29, 29), "good": (56, 28), "camera": (28, 28), "lens": (1, 1), "new": (1, 1), "words": (1, 1)}
    # Only "old" opens a text and occurs ten times; its contexts are good, camera and lens.
    total, contexts = 116, {"good": 56, "camera": 28, "lens": 1}
    kl = sum(n / 85 * math.log((n / 85) / (n / total)) for n in contexts.values())
    (only,) = feed.read_kl_ranking(spark, out).collect()
    assert (only.word, only.rank) == ("old", 1) and math.isclose(only.kl, kl)


def test_validation_rules(spark):
    rows = [event(1, "new", "r", 0, score=4.5), event(2, "edit", "r", 1, text=" \t　"),
            event(3, "remove", "r", 2, text=None, score=None), event(4, "new", "s", 0), event(5, "new", "t", 0, score=None)]
    got = {r.event_id: (r.valid, r.reason) for r in feed.validate_events(spark.createDataFrame(rows, feed.FEED_SCHEMA)).collect()}
    assert got == {1: (False, "bad_score"), 2: (False, "blank_text"), 3: (True, None), 4: (True, None), 5: (False, "bad_score")}


def test_daily_windows_and_late_events(spark, scratch):
    rows = [event(1, "new", "a", 0, score=4.0), event(2, "new", "b", 30, score=0.0),
            event(3, "new", "c", 60, late_hours=30), event(4, "edit", "a", 90, late_hours=25, review_minutes=0)]
    df = spark.createDataFrame(rows, feed.FEED_SCHEMA)
    stats = feed.daily_product_stats(df).collect()
    assert [(r.day, r.reviews, r.mean_score) for r in stats] == [(dt.date(2026, 3, 1), 2, 4.0)]
    late = {r.event_id: r.delay_seconds for r in feed.late_events(df).collect()}
    assert late == {3: 30 * 3600 + 1, 4: 25 * 3600 + 90 * 60 + 1}


def test_windowed_stream_matches_batch_for_closed_days(spark, scratch):
    src = os.path.join(scratch, "src")
    day1 = [event(i, "new", f"r{i}", i * 60) for i in range(1, 4)]
    day4 = [event(10, "new", "later", 3 * 24 * 60 + 60)]
    write_files(spark, src, [day1, day4])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed.run_daily_product_stats(spark, src, "*.parquet", out, ckpt)
    feed.run_daily_product_stats(spark, src, "*.parquet", out, ckpt)
    streamed = spark.read.parquet(os.path.join(out, "daily")).collect()
    batch = feed.daily_product_stats(spark.createDataFrame(day1 + day4, feed.FEED_SCHEMA)).where(
        F.col("day") == dt.date(2026, 3, 1)).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))


def test_empty_feed_gives_empty_tables(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed.run_review_state(spark, src, "*.parquet", out, ckpt, word_counts=True)
    assert feed.read_current_reviews(spark, out).count() == 0
    assert feed.read_live_word_counts(spark, out).columns == ["word", "n", "reviews"]
    feed.run_distinct_events(spark, src, "*.parquet", os.path.join(scratch, "ev"), os.path.join(scratch, "c2"))
    assert feed.read_landed_events(spark, os.path.join(scratch, "ev")).count() == 0
