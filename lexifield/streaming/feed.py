"""The review feed: events ``new``, ``edit`` and ``remove`` delivered by a queue.

Transformations here take a DataFrame of events and work on batch and
streaming DataFrames alike; the ``run_*`` functions wire them into
Structured Streaming queries with checkpoints and idempotent sinks.

Delivery facts the jobs rely on: a redelivered event repeats its
``event_id`` with identical values; a review's events are ordered by
``arrival_time`` then ``event_id`` and the last one decides its state, so
results never depend on delivery order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lexifield.functions.text import LETTERS, explode_words, strip_whitespace, tokenize
from lexifield.operators.association import rising_words

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("helpful_votes", T.LongType()),
    T.StructField("total_votes", T.LongType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
])

ALLOWANCE_SECONDS = 24 * 3600
STATE_FIELDS = ["action", "product_id", "user_id", "score", "helpful_votes", "total_votes",
                "review_time", "summary", "text"]
# A day's words are compared with those of this many days before it.
RISING_DAYS = 7
VALID_SCORES = [1.0, 2.0, 3.0, 4.0, 5.0]


# ---- sources ------------------------------------------------------------------------------------


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of parquet files in ``folder`` matching ``file_glob``."""
    reader = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def feed_folder(tables_dir: str) -> tuple[str, str]:
    """Path and file pattern of the ``review_feed`` table, be it one file or a folder of part files.

    A stream reads folders only, unless its path is a pattern; this one matches just the table.
    """
    return f"{tables_dir.rstrip('/')}/review_feed.parque[t]", "*.parquet"


# ---- column helpers -----------------------------------------------------------------------------


def day_of(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def delay_micros() -> F.Column:
    return F.unix_micros("arrival_time") - F.unix_micros("review_time")


def on_time() -> F.Column:
    return delay_micros() <= F.lit(ALLOWANCE_SECONDS * 1_000_000)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (a redelivery repeats identical values)."""
    return events.dropDuplicates(["event_id"])


# ---- batch transformations ----------------------------------------------------------------------


def validate_events(events: DataFrame) -> DataFrame:
    """``(event_id, action, review_id, valid, reason)``.

    ``remove`` is always valid; otherwise ``bad_score`` unless the score is a
    whole star from 1 to 5, then ``blank_text`` when the text is null or only
    white space.
    """
    bad_score = F.col("score").isNull() | ~F.col("score").isin(VALID_SCORES)
    blank = F.col("text").isNull() | (strip_whitespace(F.col("text")) == "")
    reason = (
        F.when(F.col("action") == "remove", F.lit(None).cast("string"))
        .when(bad_score, F.lit("bad_score"))
        .when(blank, F.lit("blank_text"))
    )
    return events.select("event_id", "action", "review_id", reason.alias("reason")).select(
        "event_id", "action", "review_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def late_events(events: DataFrame) -> DataFrame:
    """Events that arrived more than a day after the review was written, with their delay."""
    return events.where(~on_time()).select(
        "event_id", "action", "review_id",
        F.floor(delay_micros() / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def _counted_new(events: DataFrame) -> DataFrame:
    return events.where((F.col("action") == "new") & on_time())


def daily_product_stats(events: DataFrame) -> DataFrame:
    """On-time new reviews per UTC day and product: ``(day, product_id, reviews, mean_score)``."""
    in_range = F.when(F.col("score").between(1.0, 5.0), F.col("score"))
    return (
        _counted_new(events)
        .groupBy(F.window("review_time", "1 day").alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(in_range).alias("mean_score"))
        .select(day_of(F.col("w.start")).alias("day"), "product_id", "reviews", "mean_score")
    )


def daily_word_counts(events: DataFrame) -> DataFrame:
    """Word occurrences per UTC day in on-time new reviews: ``(day, word, n)``."""
    return (
        _counted_new(events)
        .select(F.window("review_time", "1 day").alias("w"), "text")
        .transform(lambda df: explode_words(df, ["w"], tokenize(F.col("text"), LETTERS)))
        .groupBy("w", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(day_of(F.col("w.start")).alias("day"), "word", "n")
    )


def daily_documents(events: DataFrame) -> DataFrame:
    """On-time new reviews as documents of their UTC day: ``(event_id, day, text)``.

    A null text is an empty document.  Each day is then a corpus of its own,
    as each dump file is in the per-category jobs.
    """
    return _counted_new(events).select(
        "event_id", day_of(F.col("review_time")).alias("day"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def daily_top_words(counts: DataFrame, stop: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop words of each day: ``(day, rank, word, n)``."""
    order = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("word"))
    kept = counts.where(~F.col("word").isin(stop)) if stop else counts
    return (
        kept.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "word", "n")
    )


def _event_state() -> F.Column:
    """An event as a struct ordered by (arrival_time, event_id): the max is the last event."""
    return F.struct("arrival_time", "event_id", *STATE_FIELDS)


def latest_events(events: DataFrame) -> DataFrame:
    """Each review's last event: ``(review_id, e)`` with ``e`` a struct of the event."""
    return merge_latest(events.select("review_id", _event_state().alias("e")))


def merge_latest(latest: DataFrame) -> DataFrame:
    """Each review's last event among last events found at different times."""
    return latest.groupBy("review_id").agg(F.max("e").alias("e"))


def current_from_latest(latest: DataFrame) -> DataFrame:
    """Live reviews from their last events: removed reviews are dropped."""
    return latest.where(F.col("e.action") != "remove").select(
        "review_id", *[F.col(f"e.{c}").alias(c) for c in STATE_FIELDS if c != "action"],
        F.col("e.event_id").alias("last_event_id"), F.col("e.arrival_time").alias("updated_at"),
    )


def review_history(events: DataFrame) -> DataFrame:
    """``(review_id, first_arrival, edits, removed, last_action)`` over distinct events."""
    return events.groupBy("review_id").agg(
        F.min("arrival_time").alias("first_arrival"),
        F.count_if(F.col("action") == "edit").alias("edits"),
        F.bool_or(F.col("action") == "remove").alias("removed"),
        F.max(F.struct("arrival_time", "event_id", "action")).getField("action").alias("last_action"),
    )


def text_word_counts(reviews: DataFrame, sign: F.Column | None = None) -> DataFrame:
    """``(word, n, reviews)`` over the texts of ``(review_id, text)`` rows, optionally signed."""
    s = F.lit(1) if sign is None else sign
    per_review = (
        explode_words(reviews.select("review_id", s.alias("_s"), "text"), ["review_id", "_s"],
                      tokenize(F.col("text"), LETTERS))
        .groupBy("review_id", "_s", "word").agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_review.groupBy("word").agg(
        F.sum(F.col("_s") * F.col("_n")).cast("bigint").alias("n"),
        F.sum("_s").cast("bigint").alias("reviews"),
    )


def opening_counts(texts: DataFrame) -> DataFrame:
    """Signed counts of every token under its text's first token: ``(first, word, n)`` of ``(text, sign)`` rows."""
    tokens = texts.select("sign", tokenize(F.col("text"), LETTERS).alias("tokens"))
    words = explode_words(tokens, ["sign", F.get("tokens", F.lit(0)).alias("first")], F.col("tokens"))
    return words.groupBy("first", "word").agg(F.sum("sign").alias("n"))


def changed_texts(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Texts that ``changes`` put among the live reviews (``sign`` 1) and take from them (-1): ``(review_id, text, sign)``.

    Both tables hold last events.  A change that comes too late to count adds
    and takes the same text.
    """
    def live(latest: DataFrame, sign: int) -> DataFrame:
        return latest.where(F.col("e.action") != "remove").select("review_id", F.col("e.text").alias("text"), F.lit(sign).alias("sign"))

    if before is None:
        return live(changes, 1)
    old = merge_latest(before.join(changes.select("review_id"), "review_id", "left_semi"))
    return live(merge_latest(old.unionByName(changes)), 1).unionByName(live(old, -1))


# ---- streaming jobs -----------------------------------------------------------------------------


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A table written by earlier batches, or None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch's rows to a table, in a folder of their own that a replay of the batch writes anew."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def _before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """What earlier batches added to a table, or None if there were none."""
    written = _read_if_present(spark, table)
    return None if written is None else written.where(F.col("batch") < batch_id).drop("batch")


def _unseen(events: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Distinct events, with ``arrived`` in microseconds, that are not in ``seen``.

    A redelivered event repeats its arrival time.  Only files of ``seen`` that
    reach into the batch's own span of arrivals are therefore read.
    """
    fresh = distinct_events(events).withColumn("arrived", F.unix_micros("arrival_time"))
    if seen is None:
        return fresh
    span = events.agg(F.unix_micros(F.min("arrival_time")).alias("first"), F.unix_micros(F.max("arrival_time")).alias("last")).first()
    near = F.col("arrived").isNull()
    if span["first"] is not None:
        near |= F.col("arrived").between(span["first"], span["last"])
    return fresh.join(seen.where(near).select("event_id"), "event_id", "left_anti")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_distinct_events(spark: SparkSession, folder: str, file_glob: str, table: str, checkpoint: str,
                        available_now: bool = True):
    """Land the feed into an append-only table with each event once.

    Each micro-batch drops its own repeats, then anti-joins the event ids of
    earlier batches and writes the rest to ``batch=<id>``.  A replayed batch
    overwrites its own folder and never sees itself, so a restart neither
    loses nor repeats an event.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_unseen(batch, _before(spark, table, batch_id)), table, batch_id)

    stream = read_feed_stream(spark, folder, file_glob)
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        _await(query)
    return query


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_landed_events(spark: SparkSession, table: str) -> DataFrame:
    landed = _read_if_present(spark, table)
    return _empty(spark, FEED_SCHEMA) if landed is None else landed.drop("batch", "arrived")


def run_event_validation(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint: str,
                         available_now: bool = True):
    """Split the feed into ``clean`` and ``quarantine`` tables (with reasons), each event once."""

    def split(batch: DataFrame, batch_id: int) -> None:
        seen = os.path.join(out_dir, "seen")
        events = _unseen(batch, _before(spark, seen, batch_id))
        checked = events.join(validate_events(events).select("event_id", "valid", "reason"), "event_id").drop("arrived")
        _write_batch(checked.where("valid").drop("valid", "reason"), os.path.join(out_dir, "clean"), batch_id)
        _write_batch(checked.where(~F.col("valid")).drop("valid"), os.path.join(out_dir, "quarantine"), batch_id)
        _write_batch(events.select("event_id", "arrived"), seen, batch_id)

    stream = read_feed_stream(spark, folder, file_glob)
    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        _await(query)
    return query


def read_validation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean and quarantined events as ``(event_id, action, review_id, valid, reason)``."""
    if _read_if_present(spark, os.path.join(out_dir, "seen")) is None:
        return validate_events(_empty(spark, FEED_SCHEMA))
    clean = spark.read.parquet(os.path.join(out_dir, "clean")).select(
        "event_id", "action", "review_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(os.path.join(out_dir, "quarantine")).select(
        "event_id", "action", "review_id", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)


def run_review_state(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint: str,
                     word_counts: bool = False, kl_ranking: bool = False, available_now: bool = True):
    """Maintain the reviews table (and optionally live word counts and the KL ranking).

    Each micro-batch adds only what it changed, and readers merge the batches:
    the last event of each review it touched, and the words of texts that came
    in or went out, counted with their sign.  The last event by
    ``(arrival_time, event_id)`` decides, so late and out-of-order events still
    count, and a removal is kept so that an older edit can't bring its review
    back.  A replayed batch writes its own folders anew from those before it.
    The ranking is refreshed from the summed counts after each batch.
    """
    reviews, counts, openings, ranking = (os.path.join(out_dir, t) for t in ("reviews", "word_counts", "openings", "kl_ranking"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = _before(spark, reviews, batch_id)
        _write_batch(latest_events(distinct_events(batch)), reviews, batch_id)
        texts = changed_texts(before, spark.read.parquet(os.path.join(reviews, f"batch={batch_id}")))
        if word_counts:
            _write_batch(text_word_counts(texts, F.col("sign")), counts, batch_id)
        if kl_ranking:
            from lexifield.plans.feeds import kl_ranking_of_openings

            _write_batch(opening_counts(texts), openings, batch_id)
            live = _before(spark, openings, batch_id + 1).groupBy("first", "word").agg(F.sum("n").alias("n")).where("n > 0")
            _write_batch(kl_ranking_of_openings(live), ranking, batch_id)

    stream = read_feed_stream(spark, folder, file_glob)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        _await(query)
    return query


def read_current_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live reviews after all batches so far."""
    changes = _read_if_present(spark, os.path.join(out_dir, "reviews"))
    return current_from_latest(latest_events(_empty(spark, FEED_SCHEMA)) if changes is None else merge_latest(changes))


def read_live_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(word, n, reviews)`` over the live reviews: the sums of what each batch added and took."""
    changes = _read_if_present(spark, os.path.join(out_dir, "word_counts"))
    if changes is None:
        return spark.createDataFrame([], "word string, n bigint, reviews bigint")
    return changes.groupBy("word").agg(F.sum("n").alias("n"), F.sum("reviews").alias("reviews")).where("n > 0")


def read_kl_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking that the newest batch wrote."""
    rankings = _read_if_present(spark, os.path.join(out_dir, "kl_ranking"))
    if rankings is None:
        return spark.createDataFrame([], "word string, kl double, rank int")
    # From the names of the files: a batch whose ranking is empty has no row to tell.
    newest = max(int(name.rsplit("/batch=", 1)[1].split("/")[0]) for name in rankings.inputFiles())
    return rankings.where(F.col("batch") == newest).drop("batch")


def _last_closed_day(arrivals: DataFrame | None) -> F.Column | None:
    """The last day that no on-time event can reach any more, by the newest arrival; None before the first one."""
    newest = None if arrivals is None else arrivals.agg(F.max("arrived")).first()[0]
    # A day ends, and a day later its allowance.
    return None if newest is None else F.date_from_unix_date(F.lit(newest // 86_400_000_000 - 2))


def run_rising_words(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep each day's word counts of new reviews, and write its rising words once its one-day allowance has passed.

    Each micro-batch adds the counts of its unseen events to ``daily`` and the
    rows of days that it closes to ``closed``.
    """
    seen, daily, closed = (os.path.join(out_dir, t) for t in ("seen", "daily", "closed"))

    def count(batch: DataFrame, batch_id: int) -> None:
        before = _before(spark, seen, batch_id)
        fresh = _unseen(batch, before)
        _write_batch(daily_word_counts(fresh), daily, batch_id)
        _write_batch(fresh.select("event_id", "arrived"), seen, batch_id)
        done, until = _last_closed_day(before), _last_closed_day(_before(spark, seen, batch_id + 1))
        if until is not None:
            _write_batch(read_rising_words(spark, out_dir, after=done).where(F.col("day") <= until), closed, batch_id)

    stream = read_feed_stream(spark, folder, file_glob)
    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        _await(query)
    return query


def read_rising_words(spark: SparkSession, out_dir: str, after: F.Column | None = None) -> DataFrame:
    """Rising words of all days so far, or those ``after`` a day, days that are still open included, whatever order the events came in."""
    counts = _read_if_present(spark, os.path.join(out_dir, "daily"))
    if counts is None:
        counts = spark.createDataFrame([], "day date, word string, n bigint")
    if after is not None:
        counts = counts.where(F.col("day") > F.date_sub(after, RISING_DAYS))
    found = rising_words(counts.groupBy("day", "word").agg(F.sum("n").alias("n")), RISING_DAYS)
    return found if after is None else found.where(F.col("day") > after)


def run_daily_product_stats(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint: str,
                            lateness: str = "25 hours", available_now: bool = True):
    """Windowed daily stats in append mode, with late events as a side output.

    The watermark on ``review_time`` trails the newest review by the
    one-day allowance plus an hour of delivery jitter; a day's rows are
    emitted once the watermark passes the end of the day.  Events that
    arrived more than a day after their review go to ``late``.
    """
    events = read_feed_stream(spark, folder, file_glob).withWatermark("review_time", lateness)
    deduped = events.dropDuplicatesWithinWatermark(["event_id"])
    stats = daily_product_stats(deduped)
    q1 = (
        stats.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(out_dir, "daily"))
        .option("checkpointLocation", os.path.join(checkpoint, "daily"))
    )
    # A watermark would drop late events before they are picked, so they come from the feed itself.
    late = late_events(read_feed_stream(spark, folder, file_glob))
    late_path = os.path.join(out_dir, "late")
    _empty(spark, late.schema).write.mode("append").parquet(late_path)

    def add_late(batch: DataFrame, batch_id: int) -> None:
        seen = spark.read.schema(late.schema).parquet(late_path).select("event_id")
        batch.dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti").select(late.columns).write.mode("append").parquet(late_path)

    q2 = late.writeStream.foreachBatch(add_late).option("checkpointLocation", os.path.join(checkpoint, "late"))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    queries = [q1.start(), q2.start()]
    if available_now:
        for q in queries:
            _await(q)
    return queries
