"""Seeded sampling and global ranking."""

import random

from pyspark.sql import functions as F

from lexifield.operators.ranking import rank_by_number, rank_by_string
from lexifield.operators.sampling import sample_rows


def test_sample_order_and_size(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 8)], "doc_id long, text string")
    assert sorted(r.doc_id for r in sample_rows(df, ["doc_id"], 3, 1000).collect()) == [1, 2, 3]
    assert sample_rows(df, ["doc_id"], 20000, 1000).count() == 7
    again = sample_rows(df.repartition(3), ["doc_id"], 3, 1000)
    assert sorted(r.doc_id for r in again.collect()) == [1, 2, 3]


def test_rank_matches_a_single_sort(spark):
    rng = random.Random(7)
    rows = [(f"w{i:04d}", float(rng.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, score double")
    got = {r.word: r.rank for r in rank_by_number(df, F.col("score"), ["word"]).collect()}
    expected = {w: i + 1 for i, (w, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_numbering_spreads_equal_keys_and_groups(spark):
    # One shared prefix, one key for all rows, and one group with most of them.
    words = [f"same{i:05d}" for i in range(4000)]
    rows = [(w, 1.0, None if i % 100 == 0 else "big") for i, w in enumerate(words)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "word string, score double, kind string")
    place = {w: i for i, w in enumerate(words)}
    assert {r.word: r.idx for r in rank_by_string(df, "word").collect()} == place
    assert {r.word: r["rank"] for r in rank_by_number(df, F.col("score"), ["word"]).collect()} == {w: i + 1 for w, i in place.items()}
    grouped = rank_by_number(df, F.col("score"), ["word"], keys=["kind"]).collect()
    for kind in (None, "big"):
        ordered = sorted(w for w, _, k in rows if k == kind)
        assert {r.word: r["rank"] for r in grouped if r.kind == kind} == {w: i + 1 for i, w in enumerate(ordered)}
    assert rank_by_number(df.limit(0), F.col("score"), ["word"]).count() == 0
