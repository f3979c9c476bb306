"""Records of the review dump: blocks of ``key: value`` lines.

Lines are stripped of Unicode white space.  A line without a colon (a blank
line, a stray line) ends the current record, as does the end of its file.
A field's key is the text before the first colon, kept as is; its value
starts two characters after that colon, so ``id:P3`` gives ``3``.  A
repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lexifield.functions.text import strip_whitespace
from lexifield.operators.scan import previous_marker

_NO_MARKER = -(2**63)


def _marked(lines: DataFrame) -> DataFrame:
    stripped = lines.select("file_name", "line_no", strip_whitespace(F.col("value")).alias("_line"))
    colon = F.instr(F.col("_line"), ":")
    marked = stripped.withColumn("_colon", colon)
    scanned = previous_marker(marked, ["file_name"], "line_no", F.col("_colon") == 0, "_rec")
    return scanned.withColumn("_rec", F.coalesce(F.col("_rec"), F.lit(_NO_MARKER)))


def assemble_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``(file_name, first_line_no, fields map<string,string>)``.

    The record of a field line is named by the last terminator line before
    it (a scalable prefix scan).  Lines are hash-partitioned once on the
    record, and both the per-key and the per-record aggregation run on that
    partitioning.
    """
    fields = (
        _marked(lines)
        .where(F.col("_colon") > 0)
        .select(
            "file_name",
            "_rec",
            "line_no",
            F.substring(F.col("_line"), F.lit(1), F.col("_colon") - 1).alias("key"),
            F.expr("substring(_line, _colon + 2)").alias("value"),
        )
        .repartition("file_name", "_rec")
    )
    last_value = fields.groupBy("file_name", "_rec", "key").agg(
        F.max_by("value", "line_no").alias("value"), F.min("line_no").alias("_first")
    )
    return last_value.groupBy("file_name", "_rec").agg(
        F.min("_first").alias("first_line_no"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("fields"),
    ).drop("_rec")


def empty_record_ends(lines: DataFrame) -> DataFrame:
    """One row: ``empty_ends`` = terminator lines that close a record with no fields."""
    marked = _marked(lines)
    ends = marked.where(F.col("_colon") == 0).select("file_name", "_rec")
    records = marked.where(F.col("_colon") > 0).select("file_name", "_rec").distinct()
    return ends.join(records, ["file_name", "_rec"], "left_anti").agg(F.count(F.lit(1)).alias("empty_ends"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of records with equal fields: ``(file_name, first_line_no, copies)``.

    Maps cannot be grouped, so a record is keyed by its sorted entries; their
    SHA-256 digest stands for them, so that no text is shuffled or compared.
    """
    entries = F.to_json(F.array_sort(F.map_entries("fields")))
    return (
        records.select("file_name", "first_line_no", F.sha2(entries, 256).alias("_digest"))
        .groupBy("_digest")
        .agg(F.min(F.struct("file_name", "first_line_no")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("_first.file_name", "_first.first_line_no", "copies")
    )


def field_preview(records: DataFrame, key: str = "review/text", n: int = 10) -> DataFrame:
    """The ``key`` field of the first ``n`` records that have it, newlines as spaces."""
    value = F.try_element_at(F.col("fields"), F.lit(key))
    return (
        records.where(value.isNotNull())
        .orderBy("file_name", "first_line_no")
        .limit(n)
        .select("file_name", "first_line_no", F.translate(value, "\n", " ").alias("text"))
    )


DIGITS, DECIMAL = r"^[0-9]+\z", r"^[0-9]+([.][0-9]+)?\z"
# The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def _decimal(value: Column) -> Column:
    number = F.when(value.rlike(DECIMAL), value.cast("double"))
    return F.when(number < float("inf"), number)


def _whole(value: Column) -> Column:
    return F.when(value.rlike(DIGITS), value.try_cast("bigint"))


def typed_reviews(records: DataFrame, *more: Column) -> DataFrame:
    """Records of a review dump with a typed column per field; a missing or unreadable value is null.

    ``price`` and ``score`` are plain decimals, helpfulness is ``votes/votes``
    and gives both counts or neither, and times are Unix seconds up to the
    year 9999.  Texts stay as they are.  Columns of ``more`` are added.
    """
    field = lambda key: F.try_element_at("fields", F.lit(key))
    plain = lambda key: strip_whitespace(field(key))
    votes = F.split(plain("review/helpfulness"), "/", -1)
    helpful, total = (F.when(F.size(votes) == 2, _whole(F.get(votes, F.lit(i)))) for i in (0, 1))
    seconds = _whole(plain("review/time"))
    return records.select(
        "file_name", "first_line_no", field("product/productId").alias("product_id"), field("product/title").alias("title"),
        _decimal(plain("product/price")).alias("price"), field("review/userId").alias("user_id"), field("review/profileName").alias("profile_name"),
        F.when(total.isNotNull(), helpful).alias("helpful_votes"), F.when(helpful.isNotNull(), total).alias("total_votes"),
        _decimal(plain("review/score")).alias("score"), F.timestamp_seconds(F.when(seconds <= LAST_SECOND, seconds)).alias("review_time"),
        field("review/summary").alias("summary"), field("review/text").alias("text"), *more,
    )


# The fields that are read as numbers or times, and a column that each of them fills.
PARSED_FIELDS = {"product/price": "price", "review/helpfulness": "total_votes", "review/score": "score", "review/time": "review_time"}


def write_typed_reviews(records: DataFrame, out_dir: str) -> None:
    """Write the typed table to ``out_dir/reviews`` and how many values were unreadable, by field, to ``out_dir/unreadable``.

    The values are counted while the table is written, in the same pass.
    """
    spark, seen = records.sparkSession, Observation()
    # Which fields a record has travels with its typed row as far as the counts need it.
    has = F.array(*[F.map_contains_key("fields", F.lit(key)) for key in PARSED_FIELDS])
    table = typed_reviews(records, has.alias("_has"))
    unread = [F.count_if(F.get("_has", F.lit(i)) & F.col(column).isNull()).alias(column) for i, column in enumerate(PARSED_FIELDS.values())]
    table.observe(seen, *unread).drop("_has").write.parquet(f"{out_dir}/reviews")
    counts = [(field, seen.get[column]) for field, column in PARSED_FIELDS.items()]
    spark.createDataFrame(counts, "field string, unreadable bigint").write.parquet(f"{out_dir}/unreadable")
