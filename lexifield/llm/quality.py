"""A text quality classifier with learned subword embeddings.

Words, byte n-grams and immediate repeats are hashed into buckets, every bucket
has a learned vector, a text is the average of its vectors, and a softmax over that average
gives the class.  Both are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifield.llm.text_arrays import ngram_buckets, text_groups, word_hashes

BITS = 18
NGRAMS = (3, 5)
DIMENSIONS = 8
# A text is averaged with this many neutral features, so that a handful of odd words cannot condemn a short one.
NEUTRAL = 100


def _feature_groups(texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per group of texts: first row, number of texts, and for each kind of feature its buckets and each text's first one."""
    table = np.uint64(64 - BITS)
    for first, data, offsets in text_groups(texts):
        words, begins = word_hashes(data, offsets)
        # Whether each word repeats the one before it, whatever the word: buckets 1 and 0.
        again = np.zeros(len(words), np.uint32)
        again[1:] = words[1:] == words[:-1]
        again[begins[:-1][begins[:-1] < len(words)]] = 0
        kinds = [((words >> table).astype(np.uint32), begins), (again, begins)]
        for n in NGRAMS:
            buckets = ngram_buckets(data, n, BITS)
            # An n-gram must not run into the next text.
            inside = np.ones(len(buckets), bool)
            for back in range(1, n):
                at = offsets[1:] - back
                inside[at[(at >= 0) & (at < len(buckets))]] = False
            counts = np.concatenate([[0], np.cumsum(inside)])
            kinds.append((buckets[inside], counts[np.minimum(offsets, len(buckets))]))
        yield first, len(offsets) - 1, kinds


@dataclass(frozen=True)
class QualityModel:
    """A trained model: per bucket the share it adds to the log-odds, and the bias.

    A softmax over an average is linear in the averaged vectors, so each
    bucket's vector times the output weights is one number, known after training.
    """

    log_odds: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive class for each text; a text without features gets the bias alone."""
        scores = np.empty(len(texts))
        for first, rows, kinds in _feature_groups(texts):
            total, count = np.zeros(rows), np.zeros(rows)
            for buckets, begins in kinds:
                running = np.concatenate([[0.0], np.cumsum(self.log_odds[buckets], dtype=np.float64)])
                total += np.diff(running[begins])
                count += np.diff(begins)
            z = total / (count + NEUTRAL) + self.bias
            scores[first:first + rows] = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        return scores


def fit(texts: list[str | None], labels: list[int], epochs: int = 12, rate: float = 4.0, seed: int = 0) -> QualityModel:
    """Train on texts with labels 0 and 1 by stochastic gradient descent, one text at a time.

    The rarer class counts as much as the commoner one.  Without both classes
    the model is constant.
    """
    y = np.asarray(labels, float)
    if len(y) == 0 or y.min() == y.max():
        share = 0.5 if len(y) == 0 else 0.5 + 0.49 * (1 if y[0] else -1)
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    bags = []
    for _, rows, kinds in _feature_groups(pa.array(texts, pa.string())):
        for i in range(rows):
            found = np.concatenate([b[begins[i]:begins[i + 1]] for b, begins in kinds])
            buckets, counts = np.unique(found, return_counts=True)
            bags.append((buckets, (counts / (len(found) + NEUTRAL)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, share = bags[i]
            mean = share @ vectors[buckets]
            logits = mean @ output + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[int(y[i])] -= 1
            error *= np.float32(rate * (1 - step / steps) * min(weight[i], 4.0))
            back = output @ error
            output -= np.outer(mean, error)
            bias -= 0.1 * error
            vectors[buckets] -= share[:, None] * back
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 4000) -> QualityModel:
    """Fit on the texts of at most ``sample`` rows of ``labels``, chosen by a hash of their identifier.

    Rows with a null label are left out.  One task fits the model, and
    ``sample`` bounds what reaches it, whatever the size of either table; the
    Spark driver gets the finished model only.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "label")))]
        rows.sort(key=lambda r: (r[0], str(r[1])))
        model = fit([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_pylist([{"log_odds": model.log_odds.tobytes(), "bias": model.bias}])

    order = F.xxhash64(F.col(id_col))
    chosen = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col).orderBy(order, id_col).limit(sample)
    # At most ``sample`` short rows.
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    found = rows.repartition(1).mapInArrow(learn, "log_odds binary, bias double").first()
    if found is None:
        return fit([], [])
    return QualityModel(np.frombuffer(found.log_odds, np.float32), found.bias)


def with_scores(df: DataFrame, text_col: str, model: QualityModel, score_col: str = "score") -> DataFrame:
    """``df`` plus the probability that each whole text is of the positive class.

    Null and empty texts are scored too.  An input column named ``score_col`` is replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(batch))

    return df.withColumn(score_col, score(F.col(text_col)))
