"""Brute-force and law checks for jobs whose result has no single SQL statement."""

import math
import os
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexifield.operators import geometry
from lexifield.operators.divergence import nearest_neighbours, pairwise_js
from lexifield.plans import approximate, reviews, similarity, triples
from lexifield.plans.triples import dist_of, mass_of, shared_divergences
from lexifield.sources.triples import triple_cells

WORDS = ["ant", "bee", "cat", "dog", "eel", "fox"]
VERBS = ["run", "eat", "fly", "dig"]


def brute_js(p, q):
    keys = set(p) | set(q)
    m = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in keys}
    kl = lambda a: sum(v * math.log(v / m[k]) for k, v in a.items() if v > 0)
    return min(math.log(2), max(0.0, kl(p) / 2 + kl(q) / 2))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 9), st.sampled_from(WORDS), st.sampled_from(VERBS)), min_size=2, max_size=14))
def test_js_neighbours_and_balls_match_brute_force(spark, triples_rows):
    lines = spark.createDataFrame([(i, f"{c}\t{w}\t{v}") for i, (c, w, v) in enumerate(triples_rows)],
                                  "line_no long, value string")
    cells = triple_cells(lines)
    counts = defaultdict(Counter)
    for c, w, v in triples_rows:
        counts[w][v] += c
    dists = {w: {v: c / sum(cs.values()) for v, c in cs.items()} for w, cs in counts.items()}
    mass = {w: sum(cs.values()) for w, cs in counts.items()}
    words = sorted(dists)
    js = {(a, b): brute_js(dists[a], dists[b]) for a in words for b in words if a < b}
    got = {(r.word_a, r.word_b): r.js for r in pairwise_js(dist_of(cells)).collect()}
    assert set(got) == set(js) and all(math.isclose(got[k], js[k], abs_tol=1e-9) for k in js)
    if len(words) >= 2:
        both = {**js, **{(b, a): v for (a, b), v in js.items()}}
        for r in nearest_neighbours(dist_of(cells)).collect():
            best = min((round(v, 10), o) for (a, o), v in both.items() if a == r.word)
            assert (round(r.js, 10), r.neighbour) == best
    radii = (0.3, 0.6, 0.9)
    balls = geometry.ball_mass(shared_divergences(dist_of(cells)), mass_of(cells), radii).collect()
    for r in balls:
        expected = sum(mass[o] for o in words
                       if o == r.word or math.sqrt(js[tuple(sorted((o, r.word)))]) <= r.radius)
        assert math.isclose(r.mass, expected)


def _check_canopy_laws(rows, js, t=0.25):
    words = [r.word for r in rows]
    assert len(words) == len(set(words))
    centers = {r.center for r in rows}
    for r in rows:
        assert r.js <= t + 1e-12
        if r.word == r.center:
            assert r.js == 0
    for a in centers:
        assert any(r.word == a and r.center == a for r in rows)
        for b in centers:
            if a < b:
                assert js.get((a, b), math.log(2)) > t


def test_canopy_laws_on_tables(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    sig_js = {(r.word_a, r.word_b): r.js for r in similarity.signature_similarity(spark, folder).collect()}
    rows = similarity.canopy_clusters(spark, folder).collect()
    assert {r.word for r in rows} == {w for pair in sig_js for w in pair}
    _check_canopy_laws(rows, sig_js)
    t_js = {(r.word_a, r.word_b): r.js for r in triples.triple_similarity(spark, folder).collect()}
    t_rows = triples.triple_canopy_clusters(spark, folder).collect()
    assert len(t_rows) == triples.triple_vectors(spark, folder).count()
    _check_canopy_laws(t_rows, t_js)
    report = {r.center: r for r in triples.triple_canopy_report(spark, folder).collect()}
    assert sum(r.size for r in report.values()) == len(t_rows)


def test_approximations_within_bounds(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    counts = {r.word: r.n for r in reviews.review_word_counts(spark, folder).collect()}
    total = sum(counts.values())
    est = {r.word: r.n_est for r in approximate.approx_frequent_words(spark, folder).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(est)
    assert all(counts[w] >= 0.0009 * total and abs(est[w] - counts[w]) <= 0.0001 * total for w in est)
    exact = reviews.review_tokens(spark, folder).select("file_name", F.explode("tokens").alias("w")).groupBy(
        "file_name").agg(F.countDistinct("w").alias("n"))
    for r in exact.join(approximate.approx_distinct_words(spark, folder), "file_name").collect():
        assert abs(r.distinct_est - r.n) <= 0.02 * r.n
    truth = {r.word: r.js for r in triples.triple_nearest_neighbours(spark, folder).collect()}
    pairs = {(r.word_a, r.word_b): r.js for r in triples.triple_similarity(spark, folder).collect()}
    near = approximate.approx_triple_neighbours(spark, folder).collect()
    assert len(near) == len(truth)
    assert sum(1 for r in near if r.js - truth[r.word] <= 0.01) >= 0.9 * len(near)
    for r in near:
        assert r.word != r.neighbour
        assert math.isclose(pairs[tuple(sorted((r.word, r.neighbour)))], r.js, abs_tol=1e-9)


def test_cluster_report_format(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    clusters = {r.center: r for r in similarity.signature_word_clusters(spark, folder).collect()}
    for r in similarity.cluster_report(spark, folder).collect():
        c = clusters[r.center]
        assert r.header.startswith(f"{r.center} (") and r.header.endswith(")")
        assert math.isclose(float(r.header[len(r.center) + 2:-1]), c.mean_js, rel_tol=1e-9)
        assert r.member_list == ", ".join(c.members)
