"""The corpus operators against brute force and round trips, on rows made up for each test."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from lexifield.llm import byte_pairs, chat, content_dedup, mixing, near_dedup, neighbours, quality, sharding, token_files, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, prefix string, shard int"
# Null, empty and blank texts, a very long one, copies, and columns named like the operators' own.
ODD = [None, "", " \n", "a" * 5000, "one two three", "One two  three", "one two three", "word " * 3000, "é  <|end|> </s>"]


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, None, source(i), None, "r", None, -5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("rows", [0, 1, 997])
def test_shards_are_exact_and_gapless(spark, rows):
    dealt = sharding.shard_rows(documents(spark, ["x"] * rows), 7).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(rows))
    places = {}
    for r in dealt:
        places.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    sizes = [len(places.get(i, [])) for i in range(7)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("good,bad,sample", [(50, 70, 40), (3000, 9000, 500), (0, 5, 3), (7, 0, 4)])
def test_hypergeometric_law(spark, good, bad, sample):
    args = [F.lit(n).cast("bigint") for n in (good, bad, sample)]
    drawn = np.array([r[0] for r in spark.range(8000).select(sharding.hypergeometric(*args, F.col("id"))).collect()])
    share = good / (good + bad)
    spread = np.sqrt(sample * share * (1 - share) * (good + bad - sample) / (good + bad - 1))
    assert abs(drawn.mean() - sample * share) <= 0.06 * spread and abs(drawn.std() - spread) <= 0.06 * spread


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_duplicates(spark, keep):
    texts = ODD + ["copy"] * 300
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    found = content_dedup.duplicate_classes(documents(spark, texts), "doc_id", F.col("text"), keep).collect()
    assert len(found) == len(texts)
    for r in found:
        same = groups[texts[r.id] or ""]
        best = max(same) if keep == "max" else min(same)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(same), r.id == best)
        assert r.text_sha256 == hashlib.sha256((texts[r.id] or "").encode()).hexdigest()
    assert content_dedup.duplicate_classes(documents(spark, []), "doc_id", F.col("text")).isEmpty()


def test_mix_meets_targets(spark):
    texts = ["w " * (1 + i % 9) for i in range(3000)] + [None, ""]
    docs = documents(spark, texts, lambda i: None if i % 10 == 0 else "big" if i % 3 else "small").withColumn("size", mixing.word_count(F.col("text")))
    plan = mixing.mix_plan(docs, "doc_id", "source", F.col("size"), [5, 2, 1])
    mixed = mixing.with_repeats(docs, "doc_id", "source", plan).collect()
    assert len(mixed) == len(texts) and {r.repeats for r in mixed} <= {0, 1, 2, 3}
    total = sum(r["size"] for r in mixed)
    for source in ("big", "small", None):
        rows = [r for r in mixed if r.source == source]
        assert abs(sum(r["size"] * r.repeats for r in rows) - rows[0].target) <= 9
        assert rows[0].target <= 3 * rows[0].source_size
    assert abs(sum({r.source: r.target for r in mixed}.values()) - total) < 1e-6
    assert mixing.mix_plan(docs.limit(0), "doc_id", "source", F.col("size"), [1]).isEmpty()


def test_full_sources_share_their_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), ("d", 0)], "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, [5, 2, 1]).collect()}
    assert targets == {"a": 30.0, "b": 300.0, "c": 670.0, "d": 0.0}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD[:8])
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 300]))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 150):
                changed[rng.randrange(len(words))] = "new"
            texts.append(" ".join(changed))
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = {r.id: r for r in near_dedup.near_duplicates(documents(spark, texts), "doc_id", "text").collect()}
    assert {i: (found[i].n_shingles, found[i].component_id) for i in found} == {i: (len(sets[i]), root(i)) for i in range(len(texts))}
    assert near_dedup.near_duplicates(documents(spark, []), "doc_id", "text").isEmpty()


def test_pairs_at_the_threshold_share_a_band():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        hashes = rng.integers(0, 2**64, 1000, np.uint64)
        # 800 of 1000 hashes in common.
        a, b = (near_dedup.band_keys(near_dedup.sketch(np.sort(x)), near_dedup.band_width(0.8)) for x in (hashes[:900], hashes[100:]))
        assert np.intersect1d(a, b).size


def test_estimate_well_below_the_threshold_is_still_compared():
    a = np.arange(256, dtype=np.uint16)[None]
    # 190 of 256 registers agree: five standard errors below 0.85.
    b = np.where(np.arange(256) < 190, a, a + 1000).astype(np.uint16)
    size = np.array([1000.0])
    assert near_dedup.may_reach(a, b, size, size, 0.85).all()


def test_a_band_of_near_copies_gives_fewer_links_than_members(spark):
    words = [f"w{i}" for i in range(300)]
    texts = spark.createDataFrame([(i, " ".join([*words, f"x{i}"])) for i in range(40)], "id bigint, text string")
    bands = texts.select(F.lit(7).cast("bigint").alias("band"), "id", F.col("id").alias("component"))
    links = near_dedup.links_within(bands, texts, 85)
    assert links.count() == 39
    assert {r.component for r in near_dedup.components(links).collect()} == {0}


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(300)]
    # 245 and 296 shingles, 245 in common: a similarity of 0.83.
    docs = documents(spark, [" ".join(words), " ".join(words[:249]), "another text"])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_byte_pairs_match_the_library(spark, folder):
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(spark, f"file://{path}")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["ab" * 400, "日本語 😀", "can't 'S \x1c\x85", "\x00\x01"]
    encoded = byte_pairs.encode(documents(spark, texts), "doc_id", "text", ranks)
    found = encoded.select("id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("bytes")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert list(r.ids) == library.encode_ordinary(texts[r.id] or "") and bytes(r.bytes) == (texts[r.id] or "").encode()


def test_a_word_that_is_a_token_is_kept_whole():
    # No two neighbours of "abc" join, so merging alone would leave it as three ids.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"xy": 257}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = ["abc", "abcd", "xyx", "xy" * 300]
    ids, begins, sizes = byte_pairs.encode_words([w.encode() for w in words], ranks, byte_pairs.merge_table(ranks))
    assert [ids[b:b + n].tolist() for b, n in zip(begins, sizes)] == [library.encode_ordinary(w) for w in words]


def test_token_blocks_round_trip():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, np.uint32), rng.integers(0, 70_000, 200_001).astype(np.uint32), np.full(5, 9, np.uint32)):
        docs, lengths, back = token_files.decode_block(token_files.encode_block(np.array([4, 9]), np.array([1, len(ids) - 1]), ids))
        assert docs.tolist() == [4, 9] and lengths.tolist() == [1, len(ids) - 1] and np.array_equal(back, ids)


def test_token_files_match_the_library(spark, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ODD + ["The END. the, cats... x., <|endoftext|>. É.", "Σας ΣΑΣ."]
    index = token_files.tokenised(spark, documents(spark, texts), "doc_id", "text", path, end_id=1)
    found = sorted(token_files.read_token_files(index).collect())
    start = 0
    for r, text in zip(found, texts, strict=True):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_conversations_read_back(spark, folder):
    # Made-up turns that hold control strings, escaped ones included.
    told = [("user", "hi <|end|> <\\|end|>"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "  two "), (None, None), ("assistant", "")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(told)]
    df = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string")
    one = chat.format_conversations(df, os.path.join(folder, "byte_bpe_50k.json")).first()
    assert chat.parse(one.text) == [(r or "", t or "") for r, t in told]
    assert [chat.unescape(one.text[a:b]) for a, b in one.loss_spans] == ["</s>[INST] ok [/INST]", "  two "]
    assert len(one.ids) == len(one.loss) and any(one.loss)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 12)) * rng.uniform(0.2, 1, (900, 1))
    vectors[5] = vectors[40]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [None] + [1.0] * 11), (2003, [float("nan")] * 12)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id bigint, v array<double>")
    found = {}
    for r in neighbours.nearest(df, "id", "v", F.col("id") % 20 == 0, 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert all(abs(s - scores[i]) < 1e-9 for i, s in near) and [s for _, s in near] == sorted((s for _, s in near), reverse=True)
        hits += len({i for i, _ in near} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_archives_read_back(spark):
    pages = [(1, "http://a/ b", "x" * 2000), (2, None, "x" * 2000), (3, "u\r\nWARC-Type: x", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é\r\n\r\n" * 400)]
    index = warc.archived(spark, spark.createDataFrame(pages, "id bigint, url string, html string"), "id", "url", "html")
    found = {r.id: r for r in warc.read_records(index).collect()}
    assert len(found) == 6 and (found[1].record_type, found[1].refers_to, found[1].payload) == ("revisit", 2, None)
    for i, _, html in pages:
        body = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert i == 1 or bytes(found[i].payload) == body
    assert [r.id for r in warc.read_records(index.where("id = 4")).collect()] == [4]


def test_classifier_learns_and_scores_odd_texts(spark):
    rng = random.Random(0)
    good = [" ".join(rng.choice(["tree", "river", "stone", "cloud"]) for _ in range(40)) for _ in range(60)]
    bad = [t.upper() + "!!" for t in good]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert model.score(pa.array(good[40:])).min() > 0.7 and model.score(pa.array(bad[40:])).max() < 0.7
    scored = quality.with_scores(documents(spark, ODD), "text", model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)


def test_quality_model_is_fitted_on_labelled_rows_alone(spark):
    texts = ["a clear account of how rivers shape the land they cross"] * 30 + ["buy buy now now cheap cheap deal deal"] * 30 + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 30) if i % 2 else None) for i in range(62)], "doc_id bigint, quality int")
    model = quality.train(docs, labels, "doc_id", "text", "quality")
    scores = model.score(pa.array(texts))
    assert scores[:30].min() > 0.5 > scores[30:60].max()
    empty = quality.train(docs, labels.limit(0), "doc_id", "text", "quality")
    assert set(empty.score(pa.array(texts))) == {0.5}
