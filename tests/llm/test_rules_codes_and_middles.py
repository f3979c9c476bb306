"""Quality rules, vector codes and fill-in-the-middle texts against plain versions, on rows made up for each test."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexifield.llm import fill_middle, language_model, queries, text_rules, vector_codes

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, form string, id string, n_words int, size int"
WORDS = ["the", "sea", "of", "é", "Tea", "tea", "#a|b", "x" * 40, "日本", " ", "a b"]


def made_up_texts(seed, rows):
    """Random words with repeated lines and passages, and texts that are empty, blank or very long."""
    rng = random.Random(seed)
    texts = [None, "", "\n", " \t\n\n", "one", "a\n\na\n", "word " * 30000, "line\n" * 9000, "<P>x\ny", "e<P\n>\nz", "ends<\nS>", "é" * 9 + "\n" + "日本\n" * 5]
    while len(texts) < rows:
        lines = [" ".join(rng.choices(WORDS, k=rng.randrange(12))) for _ in range(rng.randrange(1, 9))]
        text = "".join(line + rng.choice(["\n", "\n", " \n", "\r\n", " "]) for line in rng.choices(lines, k=rng.randrange(14)))
        texts.append(text)
    return texts


def documents(spark, texts, lang=lambda i: ["en", "de", None][i % 3], doc_id=lambda i: i):
    return spark.createDataFrame([(doc_id(i), t, lang(i), "s", None, "f", "i", -1, -2) for i, t in enumerate(texts)], DOCUMENTS)


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    again = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]


def test_text_counts(spark):
    texts = made_up_texts(1, 300)
    found = text_rules.judged(documents(spark, texts), "doc_id", "text", "lang").collect()
    assert len(found) == len(texts)
    for r in found:
        expected = counts_of(texts[r.id])
        assert [r[c] for c in text_rules.COUNTS] == expected, texts[r.id]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def kneser_ney(texts, order=language_model.ORDER):
    """Probability of a byte after others by modified Kneser-Ney smoothing, from dictionaries."""
    plain = [re.sub(rb"[\x09-\x0D]", b" ", t.encode()) for t in texts]
    counts = {order: Counter(g for t in plain for g in {t[i:i + order] for i in range(len(t) - order + 1)})}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    discounts, places = {}, {}
    for size, held in counts.items():
        n = Counter(held.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + 2 * n[2] else None
        discounts[size] = [max(0, k - (k + 1) * y * n[k + 1] / n[k]) if y is not None and n[k] else small
                           for k, small in enumerate(language_model.SMALL_CORPUS, 1)]
        places[size] = Counter()
        for g, c in held.items():
            places[size][g[:-1]] += c

    def probability(gram):
        size = len(gram)
        if size == 0:
            return 1 / 256
        total = places[size][gram[:-1]]
        if total == 0:
            return probability(gram[1:])
        taken = lambda c: discounts[size][min(c, 3) - 1]
        own = counts[size][gram]
        # N-grams seen once are left to the shorter context.
        left = 1 - sum(c - taken(c) for g, c in counts[size].items() if g[:-1] == gram[:-1] and c > 1) / total
        return (own - taken(own) if own > 1 else 0) / total + left * probability(gram[1:])

    return probability


def test_language_model_is_modified_kneser_ney(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["sea", "season", "tea", "été", "team"], k=12)) + rng.choice("!?\n") for _ in range(40)]
    model = language_model.train(documents(spark, texts), "text")
    expected = kneser_ney(texts)
    for gram in [b"seaso", b"a tea", b"eason", b"team!", b"zzzzz", b"sea z", b"zzsea"]:
        found = model.log_probability(np.array([int.from_bytes(gram, "big")]))[0]
        assert math.isclose(math.exp(found), expected(gram), rel_tol=1e-6), gram
    after = np.array([int.from_bytes(b"seas" + bytes([b]), "big") for b in range(256)])
    assert math.isclose(np.exp(model.log_probability(after)).sum(), 1, rel_tol=1e-6)


def test_rare_ngrams_count_however_few_fit_in_memory(spark, monkeypatch):
    rng = random.Random(4)
    texts = made_up_texts(4, 60) + [" ".join(rng.choices(["sea", "season", "tea", "été", "team"], k=30)) for _ in range(40)]
    texts += texts[-3:]
    judge = lambda: {r.id: r for r in text_rules.judged(documents(spark, texts), "doc_id", "text", "lang").collect()}
    whole = judge()
    monkeypatch.setattr(language_model, "MOST", 40)
    cut = judge()
    assert len(cut) == len(whole) == len(texts)
    for i, row in whole.items():
        assert cut[i].kept == row.kept
        assert (cut[i].surprise is None) == (row.surprise is None)
        assert row.surprise is None or math.isclose(cut[i].surprise, row.surprise, rel_tol=1e-9)


def test_rules_reject_noise_and_keep_prose(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices(["th", "er", "an", "o", "ing", "st", "e"], k=rng.randrange(1, 4))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randrange(40, 200))) for _ in range(300)]
    noise = [" ".join("".join(rng.choices("qxzjkvwpQXZ0189", k=6)) for _ in range(80)) for _ in range(6)]
    copies = ["the " + " ".join(words[:90])] * 200
    found = text_rules.judged(documents(spark, prose + noise + copies, lang=lambda i: "en"), "doc_id", "text", "lang").collect()
    kept = {r.id for r in found if r.kept}
    assert not kept & set(range(300, 306))
    assert len(kept) == 500


def test_rules_on_no_rows(spark):
    assert text_rules.judged(documents(spark, []), "doc_id", "text", "lang").count() == 0


# ---- vector codes -------------------------------------------------------------------------------


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by direct comparison; ``vectors`` is a list of (id, vector)."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v: [v[p * size:(p + 1) * size] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    near = lambda p, piece: min((sum((a - b) ** 2 for a, b in zip(piece, e)), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in kept:
                members.setdefault(near(p, cut(v)[p])[1], []).append(cut(v)[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(books[p])]
    codes = [(i, [near(p, piece) for p, piece in enumerate(cut(v))]) for i, v in kept]
    numbers = ",".join(str(x) for book in books for e in book for x in e)
    return sorted((i, "".join(f"{c:02x}" for _, c in code), sum(d for d, _ in code)) for i, code in codes), hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("rows", [3, 400])
def test_vector_codes(spark, rows):
    rng = random.Random(rows)
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    vectors = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(rows)]
    # Copies and ties: vectors that repeat, and vectors of one value.
    vectors += [vectors[0]] * 5 + [[0.5] * 8, [0.0] * 8, [-0.001] * 8] + odd
    table = [(1000 - 3 * i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(i, v, "mine", -1) for i, v in table], "vec_id bigint, embedding array<double>, code string, place int")
    books = vector_codes.train(df, "vec_id", "embedding", parts=4, entries=16)
    found = vector_codes.compressed(df, "embedding", books)
    assert found.columns == ["vec_id", "embedding", "code", "place", "error"]
    expected, digest = plain_codes(table, 4, 16, 2)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == expected
    assert books.digest() == digest


def test_vector_codes_of_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert vector_codes.compressed(df, "embedding", vector_codes.train(df, "vec_id", "embedding")).count() == 0


def test_compressed_embeddings_sum_errors_by_label(spark, scratch):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(32)], [None, 1, 2][i % 3]) for i in range(90)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.compressed_embeddings(spark, scratch).collect()
    assert len(found) == 90
    total = Counter()
    for r in found:
        total[r.vec_id % 3] += r.error
    assert all(r.label_error == total[r.vec_id % 3] for r in found)


# ---- fill in the middle -------------------------------------------------------------------------


def plain_middle(doc_id, text):
    """The whole result for one document, by string functions."""
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark):
    texts = made_up_texts(7, 500)
    done = fill_middle.rearranged(documents(spark, texts, doc_id=lambda i: i - 20), "doc_id", "text")
    found = done.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.id + 20]
        assert (r.lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.id, text)
        assert r.back == (text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_middles_of_null_and_repeated_ids(spark):
    rows = documents(spark, ["a\nb\nc\n"] * 4, doc_id=lambda i: [None, None, 5, 5][i])
    found = fill_middle.rearranged(rows, "doc_id", "text").groupBy("id", "output").count().collect()
    assert sorted(r["count"] for r in found) == [2, 2]
    assert fill_middle.rearranged(rows.limit(0), "doc_id", "text").count() == 0


def test_marks_of_every_byte():
    every = np.arange(256, dtype=np.uint8)
    marked = lambda marks: np.flatnonzero(marks.view(np.uint8)).tolist()
    assert marked(fill_middle.line_ends(every.view(np.uint64))) == [10]
    assert marked(fill_middle.inner_bytes(every.view(np.uint64))) == list(range(128, 192))
