"""Jobs over the raw review dump: documents, tokens, counts, pairs and KL rankings.

Every job takes ``(spark, tables_dir)``, reads ``review_lines`` (and
``stop_words`` where needed) from that folder, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.functions.text import LETTERS_AND_APOSTROPHES, tokenize
from lexifield.operators.association import phrases
from lexifield.operators.cooccurrence import document_pairs, pair_counts, pair_totals
from lexifield.operators.counting import capped_words, corpus_summary, frequent_words
from lexifield.operators.divergence import background_distribution, context_distribution, context_drift, kl_scores, materialise
from lexifield.operators.divergence import pair_statistics as attach_statistics
from lexifield.operators.ranking import rank_by_number
from lexifield.operators.sentence_index import sentences_with_terms, write_sentence_index
from lexifield.operators.spelling import spelling_candidates as match_spellings
from lexifield.plans.profiles import DOC_KEY, MIN_COUNT, FilteredProfile, PlainProfile
from lexifield.sources.dump import review_docs as extract_docs
from lexifield.sources.sinks import export_ranking, write_table
from lexifield.sources.stopwords import stop_list
from lexifield.sources.tables import read_table, work_dir

KL_DECIMALS = 10
SCORE_DECIMALS = 3


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def _stop(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    return stop_list(read_table(spark, tables_dir, "stop_words"), name)


# ---- documents, sentences and tokens ------------------------------------------------------------


def review_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies cut at their next colon: ``(file_name, line_no, text)``."""
    return extract_docs(_lines(spark, tables_dir))


def review_docs_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies with everything after the key's colon: ``(file_name, line_no, text)``."""
    return extract_docs(_lines(spark, tables_dir), truncate_at_colon=False)


def split_sentences(docs: DataFrame) -> DataFrame:
    """Pieces between literal full stops: ``(file_name, line_no, sentence_no, sentence)``.

    Pieces stay untrimmed; trailing empty pieces are dropped (they come only
    from trailing dots), inner ones kept.
    """
    body = F.regexp_replace(F.col("text"), r"[.]+\z", "")
    return (
        docs.select(*DOC_KEY, body.alias("_body"))
        .where(F.col("_body") != "")
        .select(*DOC_KEY, F.posexplode(F.split(F.col("_body"), "[.]", -1)).alias("sentence_no", "sentence"))
        .withColumn("sentence_no", F.col("sentence_no").cast("int"))
    )


def review_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies split at literal full stops: ``(file_name, line_no, sentence_no, sentence)``."""
    return split_sentences(extract_docs(_lines(spark, tables_dir)))


def search_sentences(sentences: DataFrame, terms: list[str]) -> DataFrame:
    """Lower-cased sentences containing every term as a substring."""
    low = F.lower(F.col("sentence"))
    cond = F.lit(True)
    for t in terms:
        cond = cond & low.contains(t.lower())
    return sentences.where(cond).select(*DOC_KEY, "sentence_no", low.alias("sentence"))


def search_review_sentences(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("first", "well")) -> DataFrame:
    """Lower-cased sentences containing every search term (default ``first`` and ``well``)."""
    return search_sentences(review_sentences(spark, tables_dir), list(terms))


def indexed_sentence_search(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("first", "well")) -> DataFrame:
    """The rows of ``search_review_sentences`` by way of a stored index, which later searches can use again.

    The sentences are stored once; each search then reads only the files that
    may hold all its terms.
    """
    path = work_dir(spark, "sentence-index")
    write_sentence_index(review_sentences(spark, tables_dir), path)
    return search_sentences(sentences_with_terms(spark, path, terms), list(terms))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case runs of ASCII letters per doc: ``(file_name, line_no, tokens)``."""
    return PlainProfile(_lines(spark, tables_dir)).tokens


def review_tokens_contractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of ASCII letters and apostrophes per doc."""
    docs = extract_docs(_lines(spark, tables_dir))
    return docs.select(*DOC_KEY, tokenize(F.col("text"), LETTERS_AND_APOSTROPHES).alias("tokens"))


def review_tokens_without_stopwords(spark: SparkSession, tables_dir: str, list_name: str = "a") -> DataFrame:
    """Contraction-preserving tokens without the words of one stop list."""
    return FilteredProfile(_lines(spark, tables_dir), _stop(spark, tables_dir, list_name)).count_tokens


# ---- counts and rankings ------------------------------------------------------------------------


def review_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every letter token over all docs: ``(word, n)``."""
    return PlainProfile(_lines(spark, tables_dir)).counts


def rank_words_by_count(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent words numbered by count descending, then word: ``(word, n, rank)``."""
    return rank_by_number(frequent_words(counts, min_count), F.col("n"), ["word"]).select("word", "n", "rank")


def written_ranking(ranked: DataFrame, out_dir: str) -> DataFrame:
    """``ranked`` written in rank order to ``out_dir/ranking`` and read back."""
    export_ranking(ranked, f"{out_dir}/ranking")
    return ranked.sparkSession.read.parquet(f"{out_dir}/ranking")


def review_word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words seen at least ten times, most frequent first: ``(word, n, rank)``; also written in that order to a fresh work folder."""
    return written_ranking(rank_words_by_count(PlainProfile(_lines(spark, tables_dir)).counts), work_dir(spark, "word-ranking"))


def review_word_ranking_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word ranking as tab-separated text lines in rank order, read back: ``(word, n, rank)``.

    ``word<TAB>n<TAB>rank`` lines are what text tools downstream of the
    ranking read.  The lines are written to a fresh folder under the shared
    checkpoint folder and parsed again, so the result shows every row
    surviving the text round trip.
    """
    out = work_dir(spark, "word-ranking-text")
    export_ranking(rank_words_by_count(PlainProfile(_lines(spark, tables_dir)).counts), out, fmt="text")
    fields = F.split(F.col("value"), "\t", -1)
    return spark.read.text(out).select(
        F.get(fields, 0).alias("word"), F.get(fields, 1).cast("bigint").alias("n"), F.get(fields, 2).cast("int").alias("rank")
    )


def review_corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: docs, tokens, distinct_words, frequent_words."""
    p = PlainProfile(_lines(spark, tables_dir))
    return corpus_summary(p.docs, p.counts, MIN_COUNT)


def capped_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words seen at most ``floor(0.1 * docs)`` times: ``(word, n)``."""
    p = PlainProfile(_lines(spark, tables_dir))
    return capped_words(p.counts, p.docs, MIN_COUNT, 0.1)


def category_word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: words seen at least ten times ranked by count: ``(file_name, word, n, rank)``."""
    p = PlainProfile(_lines(spark, tables_dir), keys=("file_name",))
    ranked = rank_by_number(frequent_words(p.counts), F.col("n"), ["word"], keys=["file_name"])
    return ranked.select("file_name", "word", "n", "rank")


# ---- head pairs ---------------------------------------------------------------------------------


def review_head_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per doc: its first word with each later different word and the repeat count."""
    from lexifield.operators.cooccurrence import head_pair_stream

    # Texts are dealt out by document before they are paired: its pairs are then counted where they are made, and none is shuffled.
    p = PlainProfile(docs=extract_docs(_lines(spark, tables_dir)).repartition(*DOC_KEY))
    return pair_counts(head_pair_stream(p.tokens, DOC_KEY), DOC_KEY)


def review_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-pair weight per directed pair over all docs: ``(word, context, weight)``."""
    return PlainProfile(_lines(spark, tables_dir)).cells


def review_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row sums ``s(w)`` of the unpruned head-pair cells: ``(word, total)``."""
    return pair_totals(PlainProfile(_lines(spark, tables_dir)).cells)


def background_distribution_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word distribution ``q = n / N``: ``(context, q)``."""
    return background_distribution(PlainProfile(_lines(spark, tables_dir)).counts)


def context_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frequent head word's context distribution: ``(word, context, p)``."""
    return PlainProfile(_lines(spark, tables_dir)).dist


def frequent_head_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-pair cells whose head word is frequent: ``(word, context, weight)``."""
    return PlainProfile(_lines(spark, tables_dir)).frequent_cells


def pair_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent-word cells with row total and context count."""
    p = PlainProfile(_lines(spark, tables_dir))
    return attach_statistics(materialise(p.frequent_cells), p.stored_counts)


def rank_kl(kl: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Words numbered by KL descending within each ``keys`` group: ``(*keys, word, kl, rank)``."""
    return rank_by_number(kl, F.round("kl", KL_DECIMALS), ["word"], keys=keys).select(*keys, "word", "kl", "rank")


def review_kl_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent head words by KL from the corpus distribution: ``(word, kl, rank)``; also written in that order to a fresh work folder."""
    return written_ranking(rank_kl(PlainProfile(_lines(spark, tables_dir)).kl), work_dir(spark, "kl-ranking"))


def review_score_ranking(spark: SparkSession, tables_dir: str, unit: float = 1.0) -> DataFrame:
    """Frequent head words by ``n * KL``: ``(word, score, kl, n, rank)``; the ranking and corpus totals are written to a fresh work folder."""
    out = work_dir(spark, "score-ranking")
    write_score_ranking(spark, tables_dir, out, unit=unit)
    return spark.read.parquet(f"{out}/ranking")


def write_score_ranking(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet", unit: float = 1.0) -> None:
    """The ranking job end to end: the ranking in rank order, then its corpus totals.

    ``unit`` scales the reported count and score (``0.0001`` reports them in
    ten-thousandths); the order never depends on it.
    """
    p = PlainProfile(_lines(spark, tables_dir))
    kl = materialise(p.kl)
    ranked = rank_by_number(kl.withColumn("score", F.col("n") * F.col("kl")), F.round("score", SCORE_DECIMALS), ["word"])
    if unit != 1.0:
        ranked = ranked.withColumn("score", F.col("score") * unit).withColumn("n", F.col("n") * unit)
    export_ranking(ranked.select("word", "score", "kl", "n", "rank"), f"{out_dir}/ranking", fmt=fmt)
    write_table(cooccurrence_summary(p, kl), f"{out_dir}/totals")


def cooccurrence_summary(p: PlainProfile, scored: DataFrame | None = None) -> DataFrame:
    """One row: docs, tokens, distinct_words, distinct_pairs, scored_words; ``scored`` are the scored words, if at hand."""
    d = p.docs.agg(F.count(F.lit(1)).alias("docs"))
    w = p.stored_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    c = p.stored_cells.agg(F.count(F.lit(1)).alias("distinct_pairs"))
    k = (p.kl if scored is None else scored).agg(F.count(F.lit(1)).alias("scored_words"))
    return d.crossJoin(w).crossJoin(c).crossJoin(k)


def review_cooccurrence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: docs, tokens, distinct words, distinct unpruned pairs and scored words."""
    return cooccurrence_summary(PlainProfile(_lines(spark, tables_dir)))


def category_kl_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KL ranking computed within each dump file: ``(file_name, word, kl, rank)``."""
    return rank_kl(PlainProfile(_lines(spark, tables_dir), keys=("file_name",)).kl, ["file_name"])


# ---- document contexts --------------------------------------------------------------------------


def _document_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(cells, counts)``."""
    p = PlainProfile(_lines(spark, tables_dir))
    counts = materialise(p.counts)
    return document_pairs(p.tokens, DOC_KEY, frequent_words(counts)), counts


def review_document_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric co-occurrence of frequent words in a doc, weight ``sum tf * tf``."""
    return _document_pairs(spark, tables_dir)[0]


def document_context_kl_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KL ranking with whole-review co-occurrence as context."""
    cells, counts = _document_pairs(spark, tables_dir)
    return rank_kl(kl_scores(cells, counts, (), MIN_COUNT))


def category_context_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a word's use in one dump file departs from its use in all: ``(file_name, word, pairs, js)``.

    For every word seen at least ten times in the whole dump and each file
    where it has head pairs, however few: their number there, and JS between
    its context distribution within the file and over the whole dump.  A
    word whose pairs all lie in one file is at 0.
    """
    p = PlainProfile(_lines(spark, tables_dir), keys=("file_name",))
    frequent = frequent_words(p.openings.groupBy("word").agg(F.sum("n").alias("n")), MIN_COUNT)
    cells = materialise(p.stored_cells.join(frequent, "word", "left_semi"))
    drift = context_drift(context_distribution(cells, ["file_name"]), context_distribution(materialise(pair_counts(cells, weight="weight"))), ["file_name"])
    return drift.join(pair_totals(cells, ["file_name"]), ["file_name", "word"]).select(
        "file_name", "word", F.col("total").cast("bigint").alias("pairs"), "js")


def review_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases of the reviews without words of stop list ``b``: ``(first, second, n, score, rank)``."""
    found = phrases(extract_docs(_lines(spark, tables_dir), truncate_at_colon=False), _stop(spark, tables_dir, "b"))
    return rank_by_number(found, F.round("score", SCORE_DECIMALS), ["first", "second"])


def spelling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words too rare for the rankings, each with the commonest frequent word one edit away: ``(word, n, suggestion, suggestion_n)``."""
    return match_spellings(materialise(PlainProfile(_lines(spark, tables_dir)).counts))
