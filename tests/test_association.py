"""Keywords, phrases, rising words and spelling candidates on small made-up rows."""

import datetime as dt
import math
import random
from itertools import product

from pyspark.sql import functions as F

from lexifield.operators.association import group_keywords, phrases, rising_words
from lexifield.operators.spelling import spelling_candidates
from lexifield.streaming import feed


def excess(n, total, q):
    p = n / total
    return total * (p * math.log(p / q) + ((1 - p) * math.log((1 - p) / (1 - q)) if n < total else 0))


def test_keywords_of_groups(spark):
    rows = [("a", ["lens"] * 8 + ["good"] * 2), ("b", ["strap"] * 9 + ["good"] * 12), ("b", ["lens"] * 2), ("c", []), (None, ["good"])]
    found = group_keywords(spark.createDataFrame(rows, "g string, tokens array<string>").where("g IS NOT NULL"), "g").collect()
    # "strap" is too rare; "good" makes up more of b than of everything, "lens" more of a.
    assert [(r.g, r["rank"], r.word, r.n) for r in sorted(found)] == [("a", 1, "lens", 8), ("b", 1, "good", 12)]
    assert all(math.isclose(r.score, e) for r, e in zip(sorted(found), [excess(8, 10, 10 / 33), excess(12, 23, 14 / 33)]))


def test_a_single_group_has_no_keywords(spark):
    texts = spark.createDataFrame([("a", ["x"] * 20 + ["y"] * 11)], "g string, tokens array<string>")
    assert group_keywords(texts, "g").isEmpty()


def test_phrases_end_at_full_stops(spark):
    texts = [("Battery life. Life battery",)] * 12 + [("the BATTERY, life",), (None,), ("",), ("alone",), ("..",)]
    found = phrases(spark.createDataFrame(texts, "text string"), ["the"]).collect()
    assert {(r.first, r.second, r.n) for r in found} == {("battery", "life", 13), ("life", "battery", 12)}
    scores = {r.first: r.score for r in found}
    assert math.isclose(scores["battery"], excess(13, 13, 13 / 26)) and math.isclose(scores["life"], excess(12, 12, 13 / 26))


def test_rising_words_look_back_a_week(spark):
    day = lambda n: dt.date(2026, 2, 27) + dt.timedelta(n)
    rows = [(day(0), "old", 50), (day(0), "new", 1), (day(3), "old", 40), (day(3), "new", 20), (day(11), "old", 5), (day(11), "new", 5)]
    found = rising_words(spark.createDataFrame(rows, "day date, word string, n bigint")).collect()
    # The first day has nothing before it, and nor has the last, whose week is empty.
    assert [(r.day, r["rank"], r.word, r.n, r.n_before) for r in found] == [(day(3), 1, "new", 20, 1)]
    assert math.isclose(found[0].score, excess(20, 60, 21 / 111))


def one_edit(a, b):
    """Whether adding, removing, changing or swapping letters of ``a`` once gives ``b``."""
    letters = "abc"
    made = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i, c in product(range(len(a) + 1), letters)}
    made |= {a[:i] + c + a[i + 1:] for i, c in product(range(len(a)), letters)}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in made


def test_spelling_matches_all_single_edits(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(250)}
    counts = {w: rng.choice([1, 2, 9, 10, 10, 30]) for w in sorted(words)} | {"a" * 100_000: 1}
    found = spelling_candidates(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    expected = {}
    for word in words:
        near = [(-counts[f], f) for f in words if counts[word] < 10 <= counts[f] and one_edit(word, f)]
        if near:
            expected[word] = (counts[word], min(near)[1], -min(near)[0])
    assert expected and {r.word: (r.n, r.suggestion, r.suggestion_n) for r in found} == expected


def test_rising_words_of_closed_days_are_written_once(spark, tables_root, scratch):
    events = spark.read.parquet(f"{tables_root}/sf0.001/review_feed.parquet")
    middle = F.lit("2026-03-25").cast("timestamp")
    run = lambda: feed.run_rising_words(spark, f"{scratch}/in/*", "*.parquet", f"{scratch}/out", f"{scratch}/state")
    # The second delivery repeats some events of the first.
    events.where(F.col("arrival_time") < middle).write.parquet(f"{scratch}/in/a")
    run()
    events.where(F.col("arrival_time") >= middle - F.expr("INTERVAL 3 DAYS")).write.parquet(f"{scratch}/in/b")
    run()
    found = feed.read_rising_words(spark, f"{scratch}/out")
    assert found.exceptAll(rising_words(feed.daily_word_counts(feed.distinct_events(events)))).isEmpty()
    closed = spark.read.parquet(f"{scratch}/out/closed")
    assert closed.select("batch").distinct().count() == 2
    last = events.agg(F.max("arrival_time")).first()[0].date() - dt.timedelta(2)
    due = found.where(F.col("day") <= F.lit(last)).select("day", "rank", "word", "n", "n_before")
    written = closed.select(due.columns)
    assert due.count() > 0 and due.exceptAll(written).isEmpty() and written.exceptAll(due).isEmpty()
