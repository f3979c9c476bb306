"""Odd rows and damaged files: missing and repeated identifiers, clashing columns, cut archives, letters that change when lower-cased."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexifield.llm import content_dedup, token_files, warc

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, target string, repeats int, source_size string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1, "mine", 7, "own") for i, t in rows], DOCUMENTS)


def test_ordinary_copies_share_a_run(spark, monkeypatch):
    monkeypatch.setattr(content_dedup, "POPULAR", 50)
    # Texts that begin alike, most of them held by three rows, one by ninety.
    texts = [f"{'the same opening ' * 5}{i // 3}" for i in range(600)] + ["popular"] * 90
    rows = documents(spark, enumerate(texts))
    runs = content_dedup.sorted_runs(rows, "doc_id", F.col("text")).where("place = 1").groupBy("popular", "run_size").count().collect()
    assert [(r.run_size, r["count"]) for r in runs if not r.popular] == [(3, 200)]
    assert sum(r["count"] for r in runs if r.popular) > 1
    assert {(r.group_size, r.keep_id) for r in content_dedup.duplicate_classes(rows, "doc_id", F.col("text")).collect() if r.id >= 600} == {(90, 600)}


def test_stages_with_missing_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(None, "alone"), (None, long), (4, long), (4, long), (9, long + " more"), (7, None), (None, "")])
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in once.collect()) == sorted([("alone", 0), (long, 4), (long + " more", 9), ("", 7)])
    near = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(len((r.text or "").split()) for r in near)[:3] == [0, 0, 1] and len(near) == 4
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {(r.target, r.repeats, r.source_size) for r in mixed.collect()} == {("mine", 7, "own")}


@pytest.mark.parametrize("cut", [1, 30, 700])
def test_cut_archives_are_refused(cut, scratch):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:3>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:x\r\nContent-Length: 600\r\n\r\n" + b"y" * 600 + warc.RECORD_END.encode()
    def index(data):
        with open(f"{scratch}/a.warc", "wb") as out:
            out.write(data)
        return [r for b in warc._index_files([pa.RecordBatch.from_pydict({"path": [f"file://{scratch}/a.warc"]})]) for r in b.to_pylist()]

    assert [(r["offset"], r["length"]) for r in index(record * 3)] == [(i * len(record), len(record)) for i in range(3)]
    with pytest.raises(ValueError, match="ends inside a record"):
        index((record * 3)[:-cut])


def test_records_longer_than_a_read(scratch, monkeypatch):
    monkeypatch.setattr(warc, "READ", 64)
    sizes = [0, 5, 1000, 63, 64, 65, 1]
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:x\r\nContent-Length: %d\r\n\r\n"
    records = [head % (i, n) + b"z" * n + warc.RECORD_END.encode() for i, n in enumerate(sizes)]
    with open(f"{scratch}/b.warc", "wb") as out:
        out.write(b"".join(records))
    found = [r for b in warc._index_files([pa.RecordBatch.from_pydict({"path": [f"file://{scratch}/b.warc"]})]) for r in b.to_pylist()]
    assert [(r["id"], r["length"]) for r in found] == [(i, len(r)) for i, r in enumerate(records)]


def test_token_ids_of_letters_that_change(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    letters = "aZİıßẞΣς.,ñ'é1! "
    texts = ["TATİLİ.", "İ,", None] + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(300)]
    rows = [(None if i % 50 == 2 else i, t) for i, t in enumerate(texts)]
    index = token_files.tokenised(spark, documents(spark, rows), "doc_id", "text", path, end_id=1)
    library = Tokenizer.from_file(path)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows if i is not None}
    found = token_files.read_token_files(index).collect()
    assert sum(r.id is None for r in found) == sum(i is None for i, _ in rows)
    assert {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in found if r.id is not None} == expected
