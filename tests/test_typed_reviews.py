"""Typed reviews, rating scores, file summaries and numbered plain files against plain Python."""

import gzip
import math
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from lexifield.operators.records import write_typed_reviews
from lexifield.plans.dumps import chosen_files_summary, summary_of_files
from lexifield.plans.records import score_by_rating, typed_reviews
from lexifield.plans.reviews import review_docs
from lexifield.operators.records import assemble_records
from lexifield.sources.dump import read_dump_lines

# Made up for the test: one readable review, and others with a value that can't be read.
DUMP = [
    "product/productId: B1", "product/price: 12.50", "review/userId: A", "review/helpfulness: 3/2", "review/score: 4.0",
    "review/time: 1182816000", "review/text: fine: yes", "",
    "product/price: unknown", "review/helpfulness: 1/x", "review/score: .5", "review/time: 253402300800", "",
    "product/price: " + "9" * 400, "review/helpfulness: 1/" + "9" * 30, "review/score: 5", "review/time: -1", "",
    "product/price: 1.", "review/helpfulness: 7", "review/score: 4,0", "review/time: ١", "",
    "product/title: only this", "",
]


def lines_df(spark, values, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def test_typed_reviews(spark, scratch):
    lines_df(spark, DUMP).write.parquet(f"{scratch}/review_lines.parquet")
    rows = typed_reviews(spark, scratch).orderBy("first_line_no").collect()
    assert [r.first_line_no for r in rows] == [1, 9, 14, 19, 24]
    first = rows[0]
    assert (first.product_id, first.price, first.user_id, first.helpful_votes, first.total_votes, first.score, first.text) == ("B1", 12.5, "A", 3, 2, 4.0, "fine: yes")
    assert first.review_time.astimezone(timezone.utc) == datetime(2007, 6, 26, tzinfo=timezone.utc)
    assert first.title is None and rows[4].title == "only this"
    for r in rows[1:]:
        assert (r.price, r.helpful_votes, r.total_votes, r.review_time) == (None,) * 4
    assert [r.score for r in rows[1:]] == [None, 5.0, None, None]


@pytest.mark.parametrize("values,unreadable", [(DUMP, [3, 3, 2, 3]), ([], [0, 0, 0, 0])])
def test_unreadable_values_are_counted(spark, scratch, values, unreadable):
    write_typed_reviews(assemble_records(lines_df(spark, values)), scratch)
    counts = {r.field: r.unreadable for r in spark.read.parquet(f"{scratch}/unreadable").collect()}
    assert counts == dict(zip(["product/price", "review/helpfulness", "review/score", "review/time"], unreadable))


def test_words_by_rating(spark):
    texts = [(1, "bad bad Broken it"), (5, "good it it"), (5, "good fine it"), (3, "it"), (2, None), (4, "")] * 4
    found = {r.word: r for r in score_by_rating(spark.createDataFrame(texts, "rating int, text string"), min_count=8).collect()}
    words = Counter((w.lower(), r) for r, t in texts for w in re.findall("[a-zA-Z]+", t or ""))
    n, rated = Counter(), Counter()
    for (w, r), c in words.items():
        n[w] += c
        rated[r] += c
    total = sum(n.values())
    assert found.keys() == {w for w in n if n[w] >= 8}
    for w, row in found.items():
        share = {r: words[w, r] / n[w] for r in range(1, 6) if words[w, r]}
        kl = sum(p * math.log(p / (rated[r] / total)) for r, p in share.items())
        assert (row.n, round(row.kl, 9), round(row.score, 9)) == (n[w], round(kl, 9), round(n[w] * kl, 9))
        assert math.isclose(row.mean_rating, sum(r * p for r, p in share.items()))
    order = sorted(found.values(), key=lambda r: (-round(r.score, 3), r.word))
    assert [r.rank for r in order] == list(range(1, len(order) + 1))


def test_summaries_of_chosen_files(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    docs, tokens, words = Counter(), Counter(), {}
    for r in review_docs(spark, folder).collect():
        found = [w.lower() for w in re.findall("[a-zA-Z]+", r.text)]
        docs[r.file_name] += 1
        tokens[r.file_name] += len(found)
        words.setdefault(r.file_name, set()).update(found)
    pairs = chosen_files_summary(spark, folder).collect()
    assert len(pairs) == len(docs) * (len(docs) - 1) // 2
    some = sorted(docs)[:3]
    chosen = chosen_files_summary(spark, folder, [some[::-1], some, [some[0], "absent.txt"], ["absent.txt"]]).collect()
    assert len(chosen) == 3
    for r in pairs + chosen:
        assert r.files == sorted(r.files)
        assert (r.docs, r.tokens) == (sum(docs[f] for f in r.files), sum(tokens[f] for f in r.files))
        distinct = len(set().union(*(words.get(f, set()) for f in r.files)))
        assert abs(r.distinct_est - distinct) <= 0.02 * distinct


def test_plain_files_read_in_pieces_are_numbered(spark, scratch):
    said = {"long.txt": [f"line {i} " + "x" * (i % 90) for i in range(3000)], "short.txt": ["a", "", "b"]}
    for name, lines in said.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    with gzip.open(f"{scratch}/packed.txt.gz", "wt") as out:
        out.write("\n".join(said["long.txt"]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = read_dump_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        found = {}
        for r in lines.collect():
            found.setdefault(r.file_name.rsplit("/", 1)[1], {})[r.line_no] = r.value
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, lines in {**said, "packed.txt.gz": said["long.txt"]}.items():
        assert found[name] == {i + 1: line for i, line in enumerate(lines)}
