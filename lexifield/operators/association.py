"""Words that stand out: how far a word's share in one place exceeds its share elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexifield.functions.text import LETTERS_AND_APOSTROPHES, tokenize
from lexifield.operators.divergence import materialise

# Scores are compared after rounding to this many decimals; lower ones than half the last count as nothing.
SCORE_DECIMALS = 3
LEAST_SCORE = 0.0005


def excess_score(n: Column, total: Column, q: Column) -> Column:
    """``total`` times the KL divergence of "is the word or not" between a share of ``n / total`` and one of ``q``.

    Null unless the word's share exceeds ``q`` and the score is large enough to rank.
    """
    p = n / total
    rest = F.when(n < total, (1 - p) * F.log((1 - p) / (1 - q))).otherwise(0.0)
    score = total * (p * F.log(p / q) + rest)
    return F.when((p > q) & (score >= LEAST_SCORE), score)


def top_scores(scored: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group, ties by word, with their ``rank``.

    Spark keeps ``k`` rows of a group per task before it shuffles, so a large group doesn't meet in one task.
    """
    order = Window.partitionBy(*keys).orderBy(F.round("score", SCORE_DECIMALS).desc(), "word")
    return scored.where(F.col("score").isNotNull()).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def group_keywords(texts: DataFrame, group: str, k: int = 10, min_count: int = 10) -> DataFrame:
    """The words that most set each group's texts apart from all texts: ``(group, rank, word, n, score)``.

    ``texts`` holds ``group`` and ``tokens``.  Tokens are counted once, by group and word; all other sums come from those counts.
    """
    words = texts.select(group, F.explode("tokens").alias("word"))
    counts = materialise(words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"))
    overall = counts.groupBy("word").agg(F.sum("n").alias("everywhere")).where(F.col("everywhere") >= min_count)
    # One row, the number of all tokens.
    size = counts.agg(F.sum("n").alias("size"))
    scored = counts.join(overall, "word").join(totals, group).crossJoin(F.broadcast(size)).select(
        group, "word", "n", excess_score(F.col("n"), F.col("total"), F.col("everywhere") / F.col("size")).alias("score"))
    return top_scores(scored, [group], k).select(group, "rank", "word", "n", "score")


def rising_words(daily: DataFrame, days_before: int = 7, k: int = 10) -> DataFrame:
    """Words that come up more often on a day than in the days before it: ``(day, rank, word, n, n_before, score)``.

    ``daily`` holds ``(day, word, n)``.  A word has at most one row a day, so its window stays as short as the calendar.
    """
    number = F.datediff("day", F.lit("1970-01-01"))
    recent = Window.partitionBy("word").orderBy("_no").rangeBetween(-days_before, 0)
    counts = daily.withColumn("_no", number).withColumn("_recent", F.sum("n").over(recent))
    # A day's tokens count for itself and for the days after it.
    totals = daily.groupBy("day").agg(F.sum("n").alias("total"))
    later = totals.select(F.explode(F.sequence(F.lit(0), F.lit(days_before))).alias("_on"), "day", "total")
    spans = later.groupBy(F.date_add("day", F.col("_on")).alias("day")).agg(
        F.sum("total").alias("_span"), F.sum(F.when(F.col("_on") == 0, F.col("total"))).alias("total"))
    scored = counts.join(spans, "day").select(
        "day", "word", "n", (F.col("_recent") - F.col("n")).alias("n_before"),
        excess_score(F.col("n"), F.col("total"), F.col("_recent") / F.col("_span")).alias("score"))
    return top_scores(scored, ["day"], k).select("day", "rank", "word", "n", "n_before", "score")


def phrases(texts: DataFrame, stop: Sequence[str], min_count: int = 10) -> DataFrame:
    """Neighbouring words of a sentence that follow each other more often than chance: ``(first, second, n, score)``.

    Full stops are read as tokens of their own, so that sentences need not be
    cut: a pair with one is no pair.  Stop words part their neighbours and
    count in all sums, but no phrase holds one.
    """
    tokens = texts.select(tokenize(F.col("text"), f"{LETTERS_AND_APOSTROPHES}|[.]").alias("t"))
    pairs = tokens.select(F.explode(F.arrays_zip(F.col("t").alias("first"), F.slice("t", F.lit(2), F.size("t")).alias("second"))).alias("p")).select("p.*")
    pairs = pairs.where((F.col("first") != ".") & (F.col("second") != "."))
    counts = materialise(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    firsts = counts.groupBy("first").agg(F.sum("n").alias("f"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("s"))
    # One row, the number of all pairs.
    size = counts.agg(F.sum("n").alias("size"))
    frequent = counts.where((F.col("n") >= min_count) & ~F.col("first").isin(list(stop)) & ~F.col("second").isin(list(stop)))
    scored = frequent.join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(size))
    return scored.select("first", "second", "n", excess_score(F.col("n"), F.col("f"), F.col("s") / F.col("size")).alias("score")).where(
        F.col("score").isNotNull())
