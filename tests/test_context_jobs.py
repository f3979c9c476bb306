"""Clusters over sentence contexts and drift between dump files, against plain Python."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from lexifield.plans import reviews


def js(p, q):
    half = lambda a, b: sum(x * math.log(2 * x / (x + b.get(c, 0))) for c, x in a.items())
    return (half(p, q) + half(q, p)) / 2


def sentence_distributions(spark, folder, stop):
    """``{word: (mass, {context: p})}`` of the words seen ten times, without those of ``stop``."""
    texts = [re.findall("[a-z]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.sentence)) for r in reviews.review_sentences(spark, folder).collect()]
    counts = Counter(t for tokens in texts for t in tokens)
    mass, cells = Counter(), defaultdict(Counter)
    for tokens in texts:
        tf = Counter(t for t in tokens if counts[t] >= 10 and t not in stop)
        for word, n in tf.items() if len(tf) > 1 else ():
            mass[word] += n
            for other in tf.keys() - {word}:
                cells[word][other] += n * tf[other] / (tf.total() - n)
    return {w: (mass[w], {v: x / mass[w] for v, x in c.items()}) for w, c in cells.items()}


def test_drift_compares_a_file_with_the_whole_dump(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    counts, cells, whole = Counter(), defaultdict(Counter), defaultdict(Counter)
    for r in reviews.review_tokens(spark, folder).collect():
        for token in r.tokens:
            counts[token] += 1
            if token != r.tokens[0]:
                cells[r.file_name, r.tokens[0]][token] += 1
                whole[r.tokens[0]][token] += 1
    share = lambda c: {k: v / c.total() for k, v in c.items()}
    expected = {k: (c.total(), js(share(c), share(whole[k[1]]))) for k, c in cells.items() if counts[k[1]] >= 10}
    got = {(r.file_name, r.word): (r.pairs, r.js) for r in reviews.category_context_drift(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    for k, (pairs, value) in expected.items():
        assert got[k][0] == pairs and got[k][1] == pytest.approx(value, abs=1e-9)
