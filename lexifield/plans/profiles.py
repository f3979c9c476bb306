"""The two text profiles of the review jobs.

*Plain* (the KL and ranking jobs): letter tokens for counts and pairs, stop
words kept, only the head word must be frequent.

*Filtered* (the similarity and clustering jobs): counts come from tokens of
letters and apostrophes without stop words; pairs come from letter tokens,
pairs touching a stop word are dropped after pairing, and both sides must be
frequent.  The two tokenisers differ on purpose: ``isn't`` is counted whole
but pairs as ``isn`` and ``t``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.functions.text import LETTERS, LETTERS_AND_APOSTROPHES, tokenize
from lexifield.operators.cooccurrence import drop_stopword_pairs, head_pair_stream, pair_counts
from lexifield.operators.counting import token_total, word_counts
from lexifield.operators.divergence import context_distribution, kl_scores, materialise
from lexifield.sources.dump import review_docs

DOC_KEY = ("file_name", "line_no")
MIN_COUNT = 10
SCORE_DECIMALS = 3


def without(tokens, stop: Sequence[str]):
    """Drop the words of ``stop`` from a token array, keeping order and repeats."""
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(list(stop)))


class PlainProfile:
    """Letter tokens, head pairs, frequent head words; optional grouping ``keys``."""

    def __init__(self, lines: DataFrame | None = None, keys: Sequence[str] = (), min_count: int = MIN_COUNT,
                 docs: DataFrame | None = None, doc_key: Sequence[str] = DOC_KEY, openings: DataFrame | None = None):
        """Build from dump ``lines``, from ready ``docs`` with a ``text`` column keyed by ``doc_key``, or from stored ``openings``."""
        self.lines = lines
        self.keys = tuple(keys)
        self.min_count = min_count
        self._docs = docs
        self.doc_key = tuple(doc_key)
        if openings is not None:
            self.openings = openings

    @cached_property
    def docs(self) -> DataFrame:
        return self._docs if self._docs is not None else review_docs(self.lines)

    @cached_property
    def tokens(self) -> DataFrame:
        key = dict.fromkeys((*self.doc_key, *self.keys))
        return self.docs.select(*key, tokenize(F.col("text"), LETTERS).alias("tokens"))

    @cached_property
    def counts(self) -> DataFrame:
        return word_counts(self.tokens, self.keys)

    @cached_property
    def openings(self) -> DataFrame:
        """``(*keys, first, word, n)``: every token, the first included, counted under its document's first token.

        Written once.  Word counts are its sums over ``first``, and its rows of
        two different words are the head pairs, so jobs that need both tokenise
        the corpus once.
        """
        tokens = self.tokens.withColumn("first", F.get("tokens", F.lit(0)))
        return materialise(word_counts(tokens, (*self.keys, "first")))

    @cached_property
    def stored_counts(self) -> DataFrame:
        """``counts`` from ``openings``, written once for jobs that read them from several branches."""
        return materialise(self.openings.groupBy(*self.keys, "word").agg(F.sum("n").alias("n")))

    @cached_property
    def stored_cells(self) -> DataFrame:
        """``cells`` from ``openings``."""
        pairs = self.openings.where(F.col("first") != F.col("word"))
        return pairs.select(*self.keys, F.col("first").alias("word"), F.col("word").alias("context"), F.col("n").cast("double").alias("weight"))

    @cached_property
    def total(self) -> DataFrame:
        return token_total(self.stored_counts, self.keys)

    @cached_property
    def cells(self) -> DataFrame:
        """All head-pair cells ``c(w, v)``, unpruned."""
        return pair_counts(head_pair_stream(self.tokens, self.keys), self.keys)

    @cached_property
    def frequent_cells(self) -> DataFrame:
        """Cells whose head word has ``n >= min_count``; contexts stay."""
        frequent = self.stored_counts.where(F.col("n") >= self.min_count).select(*self.keys, "word")
        return self.stored_cells.join(frequent, [*self.keys, "word"], "left_semi")

    @cached_property
    def dist(self) -> DataFrame:
        return context_distribution(materialise(self.frequent_cells), self.keys)

    @cached_property
    def kl(self) -> DataFrame:
        """``(*keys, word, n, total, kl)`` for frequent head words."""
        return kl_scores(self.stored_cells, self.stored_counts, self.keys, self.min_count)


class FilteredProfile:
    """Stop words removed, both sides of a pair frequent; optional grouping ``keys``.

    With ``keys`` (such as ``file_name``) every group is a corpus of its own:
    counts, pairs, the frequency cut and the scores are all taken within it.
    """

    def __init__(self, lines: DataFrame, stop: Sequence[str], min_count: int = MIN_COUNT, keys: Sequence[str] = ()):
        self.lines = lines
        self.stop = list(stop)
        self.min_count = min_count
        self.keys = tuple(keys)

    @cached_property
    def docs(self) -> DataFrame:
        return review_docs(self.lines)

    @cached_property
    def count_tokens(self) -> DataFrame:
        toks = tokenize(F.col("text"), LETTERS_AND_APOSTROPHES)
        return self.docs.select(*dict.fromkeys((*DOC_KEY, *self.keys)), without(toks, self.stop).alias("tokens"))

    @cached_property
    def counts(self) -> DataFrame:
        """Word counts, written once: the pruning of both pair sides and the scores read them."""
        return materialise(word_counts(self.count_tokens, self.keys))

    @cached_property
    def raw_cells(self) -> DataFrame:
        """Head pairs of letter tokens without stop-word pairs, summed, unpruned.

        Written once: the pruned cells and the scores both read them.
        """
        tokens = self.docs.select(*dict.fromkeys((*DOC_KEY, *self.keys)), tokenize(F.col("text"), LETTERS).alias("tokens"))
        pairs = drop_stopword_pairs(head_pair_stream(tokens, self.keys), self.stop)
        return materialise(pair_counts(pairs, self.keys))

    @cached_property
    def cells(self) -> DataFrame:
        """Cells with both word and context frequent, written once: distributions, totals and the dictionary read them."""
        frequent = self.counts.where(F.col("n") >= self.min_count).select(*self.keys, "word")
        return materialise(
            self.raw_cells.join(frequent, [*self.keys, "word"], "left_semi")
            .join(frequent.withColumnRenamed("word", "context"), [*self.keys, "context"], "left_semi")
            .select(*self.keys, "word", "context", "weight")
        )

    @cached_property
    def dist(self) -> DataFrame:
        return context_distribution(self.cells, self.keys)

    @cached_property
    def scores(self) -> DataFrame:
        """``(*keys, word, n, kl, score)`` with ``score = n * kl``."""
        kl = kl_scores(self.raw_cells, self.counts, self.keys, self.min_count, context_min_count=self.min_count)
        return kl.select(*self.keys, "word", "n", "kl", (F.col("n") * F.col("kl")).alias("score"))

    def top_signatures(self, k: int = 30) -> DataFrame:
        """The ``k`` best scores (rounded to 3 decimals), ties by word: ``(rank, word, score)``."""
        from pyspark.sql import Window

        top = self.scores.orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("word")).limit(k)
        # At most k rows: numbering them in one task is bounded work.
        order = Window.orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("word"))
        return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "score")

    def signatures_at_least(self, min_score: float) -> DataFrame:
        return self.scores.where(F.round("score", SCORE_DECIMALS) >= min_score).select("word", "score")

    def signature_dist(self, k: int = 30) -> DataFrame:
        return self.dist.join(self.top_signatures(k).select("word"), "word", "left_semi")
