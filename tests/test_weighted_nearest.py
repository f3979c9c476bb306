"""Nearest noun by count-weighted JS score, against brute force over every pair."""

import math
import os

from lexifield.operators.geometry import weighted_nearest
from lexifield.plans import triples


def brute_nearest(pairs):
    """``{word: (neighbour, score)}`` from ``(a, b, score)`` rows over all pairs a < b."""
    best = {}
    for a, b, score in pairs:
        for w, o in ((a, b), (b, a)):
            cand = (round(score, 10), o, score)
            if w not in best or cand[:2] < best[w][:2]:
                best[w] = cand
    return {w: (c[1], c[2]) for w, c in best.items()}


def score_of(p_a, p_b, n_a, n_b):
    alpha = n_a / (n_a + n_b)
    q = {v: alpha * p_a.get(v, 0.0) + (1 - alpha) * p_b.get(v, 0.0) for v in set(p_a) | set(p_b)}
    kl_a = sum(x * math.log(x / q[v]) for v, x in p_a.items())
    kl_b = sum(x * math.log(x / q[v]) for v, x in p_b.items())
    return n_a * max(0.0, kl_a) + n_b * max(0.0, kl_b)


def check(got, want):
    assert set(got) == set(want)
    for w, (o, s) in want.items():
        assert got[w][0] == o, (w, got[w], want[w])
        assert math.isclose(got[w][1], s, rel_tol=1e-9, abs_tol=1e-9)


def test_matches_all_pairs_on_tables(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    got = {r["word"]: (r["neighbour"], r["score"]) for r in triples.triple_weighted_nearest(spark, folder).collect()}
    pairs = [(r["word_a"], r["word_b"], r["score"]) for r in triples.weighted_js(spark, folder).collect()]
    check(got, brute_nearest(pairs))


def test_small_input_with_odd_rows(spark):
    # Made-up counts: "lone" shares no context, "tie1"/"tie2" have equal mass, "solo" has one context.
    counts = {
        "apple": {"eat": 4.0, "cut": 1.0},
        "pear": {"eat": 2.0, "peel": 2.0},
        "lone": {"sing": 3.0},
        "tie1": {"cut": 1.0, "peel": 1.0},
        "tie2": {"cut": 1.0, "peel": 1.0},
        "solo": {"eat": 7.0},
    }
    dist_rows, mass_rows = [], []
    for w, cs in counts.items():
        total = sum(cs.values())
        mass_rows.append((w, total))
        dist_rows.extend((w, v, c / total) for v, c in cs.items())
    dist = spark.createDataFrame(dist_rows, "word string, context string, p double")
    mass = spark.createDataFrame(mass_rows, "word string, mass double")
    got = {r["word"]: (r["neighbour"], r["score"]) for r in weighted_nearest(dist, mass).collect()}
    words = sorted(counts)
    prob = {w: {v: c / sum(cs.values()) for v, c in cs.items()} for w, cs in counts.items()}
    n = {w: sum(cs.values()) for w, cs in counts.items()}
    pairs = [(a, b, score_of(prob[a], prob[b], n[a], n[b])) for i, a in enumerate(words) for b in words[i + 1:]]
    check(got, brute_nearest(pairs))


def test_single_word_gives_no_rows(spark):
    dist = spark.createDataFrame([("only", "x", 1.0)], "word string, context string, p double")
    mass = spark.createDataFrame([("only", 3.0)], "word string, mass double")
    assert weighted_nearest(dist, mass).count() == 0
