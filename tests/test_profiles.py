"""Word counts, pairs and KL on the seven small documents of the test fixtures."""

import math

import pytest
from pyspark.sql import functions as F

from lexifield.functions.text import tokenize
from lexifield.operators.cooccurrence import document_pairs, sentence_weights
from lexifield.operators.counting import frequent_words
from lexifield.operators.divergence import kl_scores
from lexifield.plans.profiles import PlainProfile
from lexifield.plans.reviews import split_sentences

DOCS = [
    (1, "Good camera good lens. Sharp lens."),
    (2, "Bad camera. Bad battery."),
    (3, "Good battery"),
    (4, "Sharp lens good camera"),
    (5, "Solo"),
    (6, ""),
    (7, None),
]


@pytest.fixture()
def profile(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    return PlainProfile(docs=docs, doc_key=("doc_id",), min_count=1)


def test_counts(profile):
    counts = {r.word: r.n for r in profile.counts.collect()}
    assert counts == {"good": 4, "camera": 3, "lens": 3, "bad": 2, "battery": 2, "sharp": 2, "solo": 1}


def test_head_pairs(profile):
    cells = {(r.word, r.context): r.weight for r in profile.cells.collect()}
    assert cells == {
        ("bad", "battery"): 1, ("bad", "camera"): 1,
        ("good", "battery"): 1, ("good", "camera"): 1, ("good", "lens"): 2, ("good", "sharp"): 1,
        ("sharp", "camera"): 1, ("sharp", "good"): 1, ("sharp", "lens"): 1,
    }


def test_head_pairs_only_from_first_token(spark):
    docs = spark.createDataFrame([(1, "a b a c")], "doc_id long, text string")
    p = PlainProfile(docs=docs, doc_key=("doc_id",), min_count=1)
    assert sorted((r.word, r.context) for r in p.cells.collect()) == [("a", "b"), ("a", "c")]


def test_head_kl_and_scores(profile):
    kl = {r.word: (r.kl, r.n * r.kl) for r in profile.kl.collect()}
    expected = {"bad": (1.244186, 2.488373), "good": (0.564608, 2.258432), "sharp": (0.540095, 1.080189)}
    assert set(kl) == set(expected)
    for w, (k, s) in expected.items():
        assert kl[w][0] == pytest.approx(k, abs=1e-6)
        assert kl[w][1] == pytest.approx(s, abs=1e-6)


def test_min_count_is_inclusive(spark):
    docs = spark.createDataFrame([(1, "x " * 9 + "y " * 10 + "z")], "doc_id long, text string")
    kept = frequent_words(PlainProfile(docs=docs, doc_key=("doc_id",)).counts, 10).collect()
    assert [r.word for r in kept] == ["y"]


def test_document_pairs_and_kl(spark, profile):
    vocab = profile.counts.select("word")
    cells = document_pairs(profile.tokens, ["doc_id"], vocab)
    got = {(r.word, r.context): r.weight for r in cells.collect()}
    half = {("bad", "battery"): 2, ("bad", "camera"): 2, ("battery", "camera"): 1, ("battery", "good"): 1,
            ("camera", "good"): 3, ("camera", "lens"): 3, ("camera", "sharp"): 2, ("good", "lens"): 5,
            ("good", "sharp"): 3, ("lens", "sharp"): 3}
    assert got == {**half, **{(b, a): w for (a, b), w in half.items()}}
    kl = {r.word: r.kl for r in kl_scores(cells, profile.counts, (), 1).collect()}
    expected = {"bad": 1.244186, "battery": 0.825692, "camera": 0.293846, "good": 0.604755,
                "lens": 0.647328, "sharp": 0.544525}
    assert kl == pytest.approx(expected, abs=1e-6)


def test_document_pairs_split_long_groups(spark, monkeypatch):
    # Splitting a long document into word blocks must not change any weight.
    from lexifield.operators import cooccurrence

    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words + words[:10])), (2, " ".join(words[5:25]))], "doc_id long, text string")
    p = PlainProfile(docs=docs, doc_key=("doc_id",), min_count=1)
    whole = {(r.word, r.context): r.weight for r in document_pairs(p.tokens, ["doc_id"], p.counts).collect()}
    monkeypatch.setattr(cooccurrence, "WORDS_PER_BLOCK", 4)
    split = {(r.word, r.context): r.weight for r in document_pairs(p.tokens, ["doc_id"], p.counts).collect()}
    assert split == whole and len(whole) == 40 * 39


def test_sentence_weights_mix_short_and_long_groups(spark, monkeypatch):
    # Short groups make pairs inside the row, long ones through the block join; the sum must not care.
    from lexifield.operators import cooccurrence

    words = [f"v{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(12)]
    rows = [(1, 0, words + words[:3]), (1, 1, words[:3]), (2, 0, words[2:4] * 2), (3, 0, ["va"])]
    tokens = spark.createDataFrame(rows, "line_no long, sentence_no int, tokens array<string>")
    vocab = spark.createDataFrame([(w,) for w in words], "word string")
    key = ["line_no", "sentence_no"]

    def weights():
        cells, mass = cooccurrence.sentence_weights(tokens, key, vocab)
        return ({(r.word, r.context): r.weight for r in cells.collect()}, {r.word: r.mass for r in mass.collect()})

    one_block = weights()
    monkeypatch.setattr(cooccurrence, "WORDS_PER_BLOCK", 4)
    mixed = weights()
    assert one_block[1] == mixed[1]
    assert one_block[0].keys() == mixed[0].keys() and len(one_block[0]) == 12 * 11
    for k, w in one_block[0].items():
        assert mixed[0][k] == pytest.approx(w, rel=1e-12)
    # Sentence (1, 0): 15 tokens, vaa and vab twice each, giving 2 * 2 / (15 - 2);
    # sentence (1, 1): three words once each, giving 1 / 2.
    assert one_block[0][("vaa", "vab")] == pytest.approx(4 / 13 + 1 / 2)


def test_sentence_distribution(spark, profile):
    docs = profile.docs.withColumnRenamed("doc_id", "line_no").withColumn("file_name", F.lit("f"))
    sentences = split_sentences(docs.select("file_name", "line_no", F.coalesce("text", F.lit("")).alias("text")))
    tokens = sentences.select("file_name", "line_no", "sentence_no", tokenize(F.col("sentence")).alias("tokens"))
    cells, mass = sentence_weights(tokens, ["file_name", "line_no", "sentence_no"], profile.counts.select("word"))
    m = {r.word: r.mass for r in mass.collect()}
    dist = {(r.word, r.context): r.weight / m[r.word] for r in cells.collect()}
    good = {c: p for (w, c), p in dist.items() if w == "good"}
    assert good == pytest.approx({"camera": 1 / 3, "lens": 1 / 3, "battery": 1 / 4, "sharp": 1 / 12})
    assert "solo" not in m
    total = sum(m.values())
    q = {}
    for (w, c), p in dist.items():
        q[c] = q.get(c, 0) + m[w] * p / total
    assert q == pytest.approx({"camera": 5 / 24, "good": 5 / 24, "lens": 5 / 24,
                               "bad": 1 / 8, "battery": 1 / 8, "sharp": 1 / 8})
    kl = {w: sum(p * math.log(p / q[c]) for (ww, c), p in dist.items() if ww == w) for w in m}
    assert kl == pytest.approx({"bad": 1.130882, "battery": 1.130882, "camera": 0.484866, "good": 0.452834,
                                "lens": 0.734793, "sharp": 0.701053}, abs=1e-6)
