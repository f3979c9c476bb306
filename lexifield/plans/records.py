"""Jobs over whole records of the review dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.functions.text import explode_words, tokenize
from lexifield.operators.association import group_keywords
from lexifield.operators.divergence import materialise
from lexifield.operators.ranking import rank_by_number
from lexifield.operators.records import assemble_records, duplicate_records, empty_record_ends, field_preview, write_typed_reviews
from lexifield.operators.records import typed_reviews as typed
from lexifield.operators.sampling import sample_rows
from lexifield.operators.text_classes import fit_text_classes, predict_text_classes
from lexifield.plans.profiles import MIN_COUNT, SCORE_DECIMALS
from lexifield.sources.sinks import write_table
from lexifield.sources.tables import read_table, work_dir

SAMPLE_SIZE = 20_000
SAMPLE_SEED = 1000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble_records(read_table(spark, tables_dir, "review_lines"))


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record: ``(file_name, first_line_no, fields)``; the lines that end none are counted in a fresh work folder."""
    write_table(review_empty_record_ends(spark, tables_dir), f"{work_dir(spark, 'records')}/empty_ends")
    return _records(spark, tables_dir)


def review_empty_record_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of lines that end a record without fields."""
    return empty_record_ends(read_table(spark, tables_dir, "review_lines"))


def review_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of ``n`` records without replacement."""
    return sample_rows(_records(spark, tables_dir), ["file_name", "first_line_no"], n, seed)


def review_text_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review text of the first ten records that have one, on one line each."""
    return field_preview(_records(spark, tables_dir), "review/text", 10)


def duplicate_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exact copies: first record of each group and the group size."""
    return duplicate_records(_records(spark, tables_dir))


def typed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump as a typed table of reviews, written to a fresh work folder with the counts of unreadable values, and read back."""
    out = work_dir(spark, "typed-reviews")
    write_typed_reviews(_records(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/reviews")


RATINGS = [1, 2, 3, 4, 5]


def rated_texts(records: DataFrame) -> DataFrame:
    """The texts of records that have one and a rating of 1 to 5: ``(file_name, first_line_no, rating, text)``."""
    return typed(records).where(F.col("text").isNotNull() & F.col("score").isin([float(r) for r in RATINGS])).select(
        "file_name", "first_line_no", F.col("score").cast("int").alias("rating"), "text")


def score_by_rating(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent words by how much they tell about the ``rating`` of their ``text``: ``(word, n, mean_rating, kl, score, rank)``.

    A word's context is the rating of its text, of which there are five: one
    row holds a word's whole distribution, and no table of pairs is made.
    """
    words = explode_words(texts, ["rating"], tokenize(F.col("text")))
    held = lambda r: F.col(f"r{r}")
    counts = materialise(words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("rating") == r).alias(f"r{r}") for r in RATINGS]))
    totals = counts.agg(F.sum("n").alias("all"), *[F.sum(held(r)).alias(f"all{r}") for r in RATINGS])
    part = lambda r: F.when(held(r) > 0, held(r) / F.col("n") * F.log(held(r) / F.col("n") * F.col("all") / F.col(f"all{r}"))).otherwise(0.0)
    kl = F.greatest(F.lit(0.0), sum(map(part, RATINGS[1:]), part(RATINGS[0])))
    mean = sum((r * held(r) for r in RATINGS[1:]), held(1)) / F.col("n")
    scored = counts.where(F.col("n") >= min_count).crossJoin(F.broadcast(totals)).select("word", "n", mean.alias("mean_rating"), kl.alias("kl"))
    scored = scored.withColumn("score", F.col("n") * F.col("kl"))
    return rank_by_number(scored, F.round("score", SCORE_DECIMALS), ["word"]).select("word", "n", "mean_rating", "kl", "score", "rank")


def rating_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the reviews ranked by what they tell about the star rating."""
    return score_by_rating(rated_texts(_records(spark, tables_dir)))


# One in so many rated records is held out to measure the rating model.
HELD_OUT = 7


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star ratings predicted from texts that the model hasn't seen: ``(file_name, first_line_no, rating, predicted)``.

    The model is learned from all other rated records and written to a fresh
    work folder, where ``predict_text_classes`` can read it for new reviews.
    """
    key, digest = ["file_name", "first_line_no"], F.sha2("text", 256).alias("_digest")
    texts = materialise(rated_texts(_records(spark, tables_dir)))
    held_out = texts.where(F.col("first_line_no") % HELD_OUT == 0)
    others = texts.where(F.col("first_line_no") % HELD_OUT != 0).select("text", F.col("rating").alias("label"), digest)
    path = f"{work_dir(spark, 'rating-model')}/words"
    write_table(fit_text_classes(others.join(held_out.select(digest), "_digest", "left_anti"), RATINGS), path)
    predicted = predict_text_classes(held_out, [*key, "rating"], spark.read.parquet(path), RATINGS)
    return predicted.select(*key, "rating", "predicted")


def product_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each product's reviews apart: ``(product_id, rank, word, n, score)``."""
    field = lambda key: F.try_element_at("fields", F.lit(key))
    texts = _records(spark, tables_dir).select(field("product/productId").alias("product_id"), field("review/text").alias("text"))
    return group_keywords(texts.where("product_id IS NOT NULL AND text IS NOT NULL").select("product_id", tokenize(F.col("text")).alias("tokens")), "product_id")
