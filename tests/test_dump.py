"""Dump lines, records, documents and tokenisers on small hand-made rows."""

from pyspark.sql import functions as F

from lexifield.functions.text import LETTERS, LETTERS_AND_APOSTROPHES, tokenize
from lexifield.operators.records import assemble_records, duplicate_records, empty_record_ends, field_preview
from lexifield.plans.profiles import without
from lexifield.plans.reviews import search_sentences, split_sentences
from lexifield.sources.dump import review_docs

DUMP = [
    "item/id: P1",
    "review/text: Good camera. Good lens!",
    "",
    "item/id: P2",
    "item/stars: 1",
    "item/stars: 2",
    "review/text: Verdict: don't buy",
    "",
    "",
    "item/id:P3",
    "stray line",
    "review/text: Orphan text",
]


def lines_df(spark, values, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def test_records(spark):
    recs = assemble_records(lines_df(spark, DUMP)).orderBy("first_line_no").collect()
    assert [r.fields for r in recs] == [
        {"item/id": "P1", "review/text": "Good camera. Good lens!"},
        {"item/id": "P2", "item/stars": "2", "review/text": "Verdict: don't buy"},
        {"item/id": "3"},
        {"review/text": "Orphan text"},
    ]
    assert [r.first_line_no for r in recs] == [1, 4, 10, 12]
    assert empty_record_ends(lines_df(spark, DUMP)).first().empty_ends == 1


def test_records_across_scan_blocks(spark):
    # Many records in one file, numbered with gaps so they straddle scan blocks.
    values, rows = [], []
    for i in range(3000):
        rows += [("g.txt", i * 100 + 1, f"k: v{i}"), ("g.txt", i * 100 + 2, f"j: w{i}"), ("g.txt", i * 100 + 50, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    from lexifield.operators import records as R
    from lexifield.operators import scan

    old = scan.BLOCK
    try:
        scan.BLOCK = 128
        got = R.assemble_records(df).collect()
    finally:
        scan.BLOCK = old
    assert len(got) == 3000
    assert all(r.fields == {"k": f"v{(r.first_line_no - 1) // 100}", "j": f"w{(r.first_line_no - 1) // 100}"} for r in got)


def test_copies_and_preview(spark):
    dump = DUMP + ["", "item/id: P1", "review/text: Good camera. Good lens!"]
    recs = assemble_records(lines_df(spark, dump))
    dup = duplicate_records(recs).collect()
    assert [(d.first_line_no, d.copies) for d in dup] == [(1, 2)]
    preview = field_preview(recs, "review/text", 2).collect()
    assert [p.text for p in preview] == ["Good camera. Good lens!", "Verdict: don't buy"]


def test_extract_field(spark):
    docs = review_docs(lines_df(spark, DUMP)).orderBy("line_no").collect()
    assert [d.text for d in docs] == ["Good camera. Good lens!", "Verdict", "Orphan text"]
    full = review_docs(lines_df(spark, DUMP), truncate_at_colon=False).orderBy("line_no").collect()
    assert full[1].text == "Verdict: don't buy"


def test_bare_and_odd_keys(spark):
    docs = review_docs(lines_df(spark, ["review/text:", "\treview/text : x", "Review/Text: y", "review/text"]))
    assert sorted(d.text for d in docs.collect()) == ["", "", "x"]


def test_tokenisers_and_stop_words(spark):
    df = spark.createDataFrame([("Don't buy 2 cafés",)], "text string")
    row = df.select(
        tokenize(F.col("text"), LETTERS).alias("a"),
        tokenize(F.col("text"), LETTERS_AND_APOSTROPHES).alias("b"),
    ).first()
    assert row.a == ["don", "t", "buy", "caf", "s"]
    assert row.b == ["don't", "buy", "caf", "s"]
    list_a = ["s", "don", "don"]
    list_b = ["don't", "s"]
    out = df.select(
        without(tokenize(F.col("text"), LETTERS_AND_APOSTROPHES), list_a).alias("a"),
        without(tokenize(F.col("text"), LETTERS_AND_APOSTROPHES), list_b).alias("b"),
    ).first()
    assert out.a == ["don't", "buy", "caf"]
    assert out.b == ["buy", "caf"]


def test_sentences(spark):
    docs = spark.createDataFrame(
        [("f", 1, "A. b..c!d?."), ("f", 2, "..."), ("f", 3, ""), ("f", 4, "First, well said. Wellness first")],
        "file_name string, line_no long, text string",
    )
    rows = split_sentences(docs).orderBy("line_no", "sentence_no").collect()
    assert [(r.line_no, r.sentence) for r in rows] == [(1, "A"), (1, " b"), (1, ""), (1, "c!d?"),
                                                        (4, "First, well said"), (4, " Wellness first")]
    found = search_sentences(split_sentences(docs), ["first", "well"]).collect()
    assert sorted(r.sentence for r in found) == [" wellness first", "first, well said"]
