"""Jobs over the review feed.

Streaming jobs run as Structured Streaming queries (``availableNow``) into a
fresh folder under the session's checkpoint folder and return the table
they maintain.  The windowed daily jobs are returned as the batch form of
the same transformation, which is what the streaming query converges to
once every day's allowance has passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise
from lexifield.plans.profiles import PlainProfile
from lexifield.plans.reviews import rank_kl
from lexifield.sources.stopwords import stop_list
from lexifield.sources.tables import read_table, work_dir
from lexifield.streaming import feed


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.distinct_events(read_table(spark, tables_dir, "review_feed"))


def kl_ranking_of_openings(openings: DataFrame) -> DataFrame:
    """The KL word ranking of texts given as counts of their tokens under each first token: ``(first, word, n)``."""
    return rank_kl(PlainProfile(openings=materialise(openings)).kl)


def feed_distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event once, landed by a restartable stream."""
    out = work_dir(spark, "feed-events")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_distinct_events(spark, folder, glob, os.path.join(out, "events"), os.path.join(out, "_checkpoint"))
    return feed.read_landed_events(spark, os.path.join(out, "events"))


def feed_event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event with ``valid`` and a quarantine ``reason``."""
    out = work_dir(spark, "feed-validation")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_event_validation(spark, folder, glob, out, os.path.join(out, "_checkpoint"))
    return feed.read_validation(spark, out)


def feed_current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live state of every review, kept as each micro-batch's changes and merged on reading."""
    out = work_dir(spark, "feed-reviews")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_review_state(spark, folder, glob, out, os.path.join(out, "_checkpoint"))
    return feed.read_current_reviews(spark, out)


def feed_live_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over current review texts, to which each micro-batch adds new texts and from which it takes old ones."""
    out = work_dir(spark, "feed-words")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_review_state(spark, folder, glob, out, os.path.join(out, "_checkpoint"), word_counts=True)
    return feed.read_live_word_counts(spark, out)


def feed_kl_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KL ranking of live reviews, refreshed after every micro-batch."""
    out = work_dir(spark, "feed-kl")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_review_state(spark, folder, glob, out, os.path.join(out, "_checkpoint"), kl_ranking=True)
    return feed.read_kl_ranking(spark, out)


def feed_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: first arrival, number of edits, whether removed, and the last action."""
    return feed.review_history(_events(spark, tables_dir))


def feed_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events that arrived more than a day after the review was written, with the delay."""
    return feed.late_events(_events(spark, tables_dir))


def feed_daily_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time new reviews and their mean score per UTC day and product."""
    return feed.daily_product_stats(_events(spark, tables_dir))


def feed_daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per UTC day in the texts of on-time new reviews."""
    return feed.daily_word_counts(_events(spark, tables_dir))


def feed_daily_kl_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's KL word ranking over its on-time new reviews: ``(day, word, kl, rank)``.

    Every UTC day is its own corpus: a word's head-word context distribution
    within the day is compared with that day's word distribution, and words
    seen at least ten times that day are ranked, so days can be compared as
    the category ranking compares dump files.
    """
    docs = feed.daily_documents(_events(spark, tables_dir))
    return rank_kl(PlainProfile(docs=docs, doc_key=("event_id",), keys=("day",)).kl, ["day"])


def feed_daily_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of each day outside stop list ``a``."""
    stop = stop_list(read_table(spark, tables_dir, "stop_words"), "a")
    return feed.daily_top_words(feed.daily_word_counts(_events(spark, tables_dir)), stop)


def feed_rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that suddenly come up more often in a day's new reviews than in the week before, counted by a restartable stream."""
    out = work_dir(spark, "feed-rising")
    folder, glob = feed.feed_folder(tables_dir)
    feed.run_rising_words(spark, folder, glob, out, os.path.join(out, "_checkpoint"))
    return feed.read_rising_words(spark, out)
