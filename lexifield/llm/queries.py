"""The corpus operators applied to the tables of one folder: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.llm import (
    byte_pairs, chat, content_dedup, fill_middle, mixing, near_dedup, neighbours, quality, sharding, text_rules, token_files, vector_codes, warc,
)
from lexifield.operators.divergence import materialise
from lexifield.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by one at most.

    Returns each document's size (bytes of text plus 16), the checksum of its
    text, its shard and its slot there.  Copies are dealt like other rows.
    """
    text = F.coalesce("text", F.lit(""))
    dealt = sharding.shard_rows(read_table(spark, tables_dir, "documents"), 40, stage=False)
    return dealt.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


# Weights that sources take in turn, in order of their names.
SOURCE_WEIGHTS = [5, 2, 1]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    # Words are counted once; the histograms read this narrow table.
    sized = materialise(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    plan = mixing.mix_plan(sized, "doc_id", "source", F.col("size"), SOURCE_WEIGHTS)
    return mixing.with_repeats(sized, "doc_id", "source", plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of identical texts, of which the largest doc_id stays."""
    docs = read_table(spark, tables_dir, "documents")
    classes = content_dedup.duplicate_classes(docs, "doc_id", F.col("text"), keep="max")
    return classes.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted on labels outside the held-out quarter of identifiers."""
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))), "doc_id", "text", "quality")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, to measure the model on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


# Documents scoring at least this much count as good.
GOOD = 0.7


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of other documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.with_scores(docs.select("doc_id", "text"), "text", model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back through their index."""
    index = warc.archived(spark, read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    return warc.read_records(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded, written as token files in doc_id order, and read back."""
    docs = read_table(spark, tables_dir, "documents")
    index = token_files.tokenised(spark, docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(index).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans"))):
            turns = chat.parse(text)
            loss = "".join(chat.unescape(text[start:end]) for start, end in spans)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append({
                "conv_id": conv_id, "n_turns": len(turns), "turns_sha256": hashlib.sha256(told.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
            })
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training, and what can be read back from the result.

    Digests of all turns and of the text under the loss mask, as parsed from
    the rendered text, show that formatting lost nothing.
    """
    formatted = chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        _conversation_digests,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    near = neighbours.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return near.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates, of which the smallest doc_id stays."""
    docs = read_table(spark, tables_dir, "documents")
    return near_dedup.near_duplicates(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


def byte_pair_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded with a byte-level vocabulary, and digests of their ids and of the decoded bytes."""
    docs = read_table(spark, tables_dir, "documents")
    ranks = byte_pairs.read_ranks(spark, f"file://{tokenizer_file('byte_bpe_multi_50k.tiktoken')}")
    encoded = byte_pairs.encode(docs, "doc_id", "text", ranks)
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts of words, symbols and repetitions, and whether the quality rules keep it."""
    found = text_rules.judged(read_table(spark, tables_dir, "documents"), "doc_id", "text", "lang")
    return found.select(F.col("id").alias("doc_id"), *text_rules.COUNTS, "base_failed", "kept", "surprise")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its own squared error and that of all rows of its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.train(vectors, "vec_id", "embedding")
    coded = materialise(vector_codes.compressed(vectors, "embedding", books).select("vec_id", "label", "code", "error"))
    # Summed on the map side, so a label that many rows share meets the join as one row.
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def fill_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and digests of the result and of the text restored from it."""
    done = fill_middle.rearranged(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        F.col("id").alias("doc_id"), F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
