"""Texts sorted into a few known classes by the words they hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexifield.functions.text import explode_words, tokenize
from lexifield.operators.divergence import materialise

# How much the words count beside the classes' own shares: 0 always picks the commonest class, 1 is plain naive Bayes.
STRENGTHS = [0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0]
# One in so many texts is set aside to choose the strength.
CHECKED = 5
# Weights are whole millionths, so that sums are exact in any order and equal texts get equal sums.
UNIT = 1_000_000
# The weight of a class that no text has.
NEVER = -(2**60)


def _sums(texts: DataFrame, keys: Sequence[str], weights: DataFrame, size: int) -> DataFrame:
    """Per text, the weights of its known words added up: ``(*keys, sums)``."""
    words = texts.select(*keys, F.explode_outer(tokenize(F.col("text"))).alias("word"))
    added = [F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0)) for i in range(size)]
    return words.join(weights, "word", "left").groupBy(*keys).agg(F.array(*added).alias("sums"))


def _first_highest(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def fit_text_classes(texts: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Word weights learned from ``(text, label)`` rows: ``(word, weights)``, one weight per class.

    A word's weight for a class is the logarithm of its smoothed share of the
    words there.  The empty word holds the classes' own shares.  Words of a
    long text repeat one another, so plain naive Bayes trusts them too much:
    their weights are scaled by the strength that labels best a part of the
    texts set aside for it.  Copies of a text fall into the same part.
    Without texts the model is empty.
    """
    number = range(len(classes))
    aside = F.pmod(F.xxhash64("text"), F.lit(CHECKED)) == 0
    labelled = texts.select("text", F.array_position(F.lit(list(classes)), F.col("label")).cast("int").alias("_c"), aside.alias("_aside"))
    held = {"rest": ~F.col("_aside"), "all": F.lit(True)}
    per_class = [F.count_if((F.col("_c") == i + 1) & which).alias(f"{part}{i}") for part, which in held.items() for i in number]
    rows = labelled.agg(*per_class).first()
    counts = materialise(explode_words(labelled, ["_c", "_aside"], tokenize(F.col("text"))).groupBy("word").agg(*per_class))
    seen = {part: sum((F.col(f"{part}{i}") for i in number), F.lit(0)) > 0 for part in held}
    totals = counts.agg(*[F.coalesce(F.sum(f"{part}{i}"), F.lit(0)).alias(f"{part}{i}") for part in held for i in number],
                        *[F.count_if(known).alias(part) for part, known in seen.items()]).first()

    def words(part: str, strength: float) -> DataFrame:
        share = lambda i: F.log((F.col(f"{part}{i}") + 1) / F.lit(totals[f"{part}{i}"] + totals[part]))
        return counts.where(seen[part]).select("word", F.array(*[F.round(UNIT * strength * share(i)).cast("bigint") for i in number]).alias("weights"))

    def shares(part: str) -> Column:
        whole = F.lit(float(sum(rows[f"{part}{i}"] for i in number)))
        return F.array(*[F.round(UNIT * F.log(F.lit(rows[f"{part}{i}"]) / whole)).cast("bigint") if rows[f"{part}{i}"] else F.lit(NEVER) for i in number])

    checked = labelled.where("_aside").withColumn("_id", F.monotonically_increasing_id())
    guess = lambda strength: _first_highest(F.zip_with(shares("rest"), "sums", lambda own, added: own + strength * added))
    right = _sums(materialise(checked), ["_id", "_c"], words("rest", 1.0), len(classes)).agg(
        *[F.count_if(guess(s) + 1 == F.col("_c")).alias(str(s)) for s in STRENGTHS]).first()
    strength = max(STRENGTHS, key=lambda s: (right[str(s)], s))
    own = texts.sparkSession.range(1 if any(rows[f"all{i}"] for i in number) else 0).select(F.lit("").alias("word"), shares("all").alias("weights"))
    return words("all", strength).unionByName(own)


def predict_text_classes(texts: DataFrame, keys: Sequence[str], model: DataFrame, classes: Sequence[int]) -> DataFrame:
    """The likeliest class of each text, the first of equally likely ones: ``(*keys, predicted)``.

    ``keys`` name a text.  Words that the model lacks don't count; a text
    without any gets the commonest class.  An empty model gives no rows.
    """
    own = model.where("word = ''").select(F.col("weights").alias("_own"))
    sums = _sums(texts, keys, model.where("word <> ''"), len(classes)).crossJoin(F.broadcast(own))
    best = _first_highest(F.zip_with("_own", "sums", lambda a, b: a + b))
    return sums.select(*keys, F.get(F.lit(list(classes)), best).alias("predicted"))
