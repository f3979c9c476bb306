"""The triples model and the word-space geometry on the ten counted triples of the fixtures."""

import math

import pytest
from pyspark.sql import functions as F

from lexifield.operators import geometry
from lexifield.operators.clustering import canopies, cluster_summary
from lexifield.operators.divergence import (
    js_for_pairs, nearest_center, nearest_neighbours, pairwise_js,
)
from lexifield.operators.vectors import build_dictionary, sparse_vectors
from lexifield.plans.triples import context_dictionary, dist_of, mass_of, shared_divergences
from lexifield.sources.triples import malformed_triples, triple_cells

TRIPLES = [(3, "wine", "drink"), (1, "wine", "pour"), (6, "beer", "drink"), (2, "beer", "pour"),
           (1, "water", "drink"), (1, "water", "pour"), (2, "water", "boil"), (5, "car", "drive"),
           (2, "truck", "drive"), (2, "truck", "load")]

JS = {("beer", "car"): 0.693147, ("beer", "truck"): 0.693147, ("beer", "water"): 0.238693, ("beer", "wine"): 0.0,
      ("car", "truck"): 0.215762, ("car", "water"): 0.693147, ("car", "wine"): 0.693147,
      ("truck", "water"): 0.693147, ("truck", "wine"): 0.693147, ("water", "wine"): 0.238693}
WEIGHTED = {("beer", "car"): 8.661620, ("beer", "truck"): 7.638170, ("beer", "water"): 2.857813,
            ("beer", "wine"): 0.0, ("car", "truck"): 1.994767, ("car", "water"): 6.182654,
            ("car", "wine"): 6.182654, ("truck", "water"): 5.545177, ("truck", "wine"): 5.545177,
            ("water", "wine"): 1.909543}
CROSS = {("beer", "car"): 10.071631, ("beer", "truck"): 10.410759, ("beer", "water"): 3.453797,
         ("beer", "wine"): 0.0, ("car", "truck"): 1.928001, ("car", "water"): 6.405798,
         ("car", "wine"): 6.405798, ("truck", "water"): 5.545177, ("truck", "wine"): 5.545177,
         ("water", "wine"): 1.909543}


@pytest.fixture()
def cells(spark):
    lines = [(i + 1, f"{c}\t{w}\t{v}") for i, (c, w, v) in enumerate(TRIPLES)]
    return triple_cells(spark.createDataFrame(lines, "line_no long, value string"))


def pairs_of(df, col):
    return {(r.word_a, r.word_b): r[col] for r in df.collect()}


def test_parse_and_quarantine(spark):
    # Made-up dirty lines covering each rule.
    lines = spark.createDataFrame(
        [(1, " 12.0 \tWine \t drink\r"), (2, "NA\tx\ty"), (3, "1\tx"), (4, "1\ta\tb\tc"), (5, ""),
         (6, "0\tz\tq"), (7, "-2\tz\tq"), (8, "1\twine\tpour"), (9, "1\twine\tpour")],
        "line_no long, value string",
    )
    got = {(r.word, r.context): (r.weight, r.lines) for r in triple_cells(lines).collect()}
    assert got == {("Wine", "drink"): (12.0, 1), ("wine", "pour"): (2.0, 2)}
    assert sorted(r.line_no for r in malformed_triples(lines).collect()) == [2, 3, 4, 5]


def test_dictionary_and_vectors(cells):
    d = {r.term: r.idx for r in context_dictionary(cells).collect()}
    assert d == {"boil": 0, "drink": 1, "drive": 2, "load": 3, "pour": 4}
    mass = {r.word: r.mass for r in mass_of(cells).collect()}
    assert mass == {"beer": 8, "car": 5, "truck": 4, "water": 4, "wine": 4}
    vec = {r.word: r for r in sparse_vectors(dist_of(cells), context_dictionary(cells)).collect()}
    assert (vec["water"].size, vec["water"].indices, vec["water"].values) == (5, [0, 1, 4], [0.5, 0.25, 0.25])


def test_dense_dictionary_with_many_prefixes(spark):
    terms = spark.createDataFrame([(f"{chr(97 + i % 26)}{i}",) for i in range(500)] + [("Z",), ("é",)], "term string")
    got = [r.term for r in build_dictionary(terms).orderBy("idx").collect()]
    assert got == sorted(got, key=lambda s: s.encode()) and len(got) == 502
    assert [r.idx for r in build_dictionary(terms).orderBy("idx").collect()] == list(range(502))


def test_pairwise_js(cells):
    got = pairs_of(pairwise_js(dist_of(cells)), "js")
    assert got == pytest.approx(JS, abs=1e-6)
    assert all(0 <= v <= math.log(2) for v in got.values())


def test_js_for_named_pairs(spark, cells):
    wanted = spark.createDataFrame([("water", "beer"), ("car", "truck"), ("car", "nothing"), ("car", "car")],
                                   "word_a string, word_b string")
    got = pairs_of(js_for_pairs(dist_of(cells), wanted), "js")
    assert got == pytest.approx({("beer", "water"): 0.238693, ("car", "truck"): 0.215762}, abs=1e-6)


def test_weighted_scores(cells):
    pk = geometry.weighted_pair_kl(dist_of(cells), mass_of(cells))
    assert pairs_of(geometry.weighted_js(pk), "score") == pytest.approx(WEIGHTED, abs=1e-5)
    assert pairs_of(geometry.cross_weighted_js(pk), "score") == pytest.approx(CROSS, abs=1e-5)
    w = {(r.word_a, r.word_b): r for r in geometry.weighted_js(pk).collect()}
    assert w[("car", "truck")].prob == pytest.approx(math.exp(-1.994767), rel=1e-5)


def test_nearest_center_and_clusters(spark, cells):
    centers = spark.createDataFrame([("beer",), ("car",), ("wine",)], "word string")
    clusters = {r.center: r for r in cluster_summary(nearest_center(dist_of(cells), centers)).collect()}
    assert set(clusters) == {"beer", "car"}
    assert clusters["beer"].members == ["beer", "water", "wine"]
    assert clusters["beer"].mean_js == pytest.approx(0.079564, abs=1e-6)
    assert clusters["car"].members == ["car", "truck"]
    assert clusters["car"].mean_js == pytest.approx(0.107881, abs=1e-6)
    none = nearest_center(dist_of(cells), centers.limit(0))
    assert none.collect() == [] and none.columns == ["word", "center", "js"]


def test_nearest_neighbours_brute_force(cells):
    got = {r.word: (r.neighbour, r.js) for r in nearest_neighbours(dist_of(cells)).collect()}
    both = {**JS, **{(b, a): v for (a, b), v in JS.items()}}
    for w, (n, js) in got.items():
        best = min((round(v, 6), o) for (a, o), v in both.items() if a == w)
        assert (round(js, 6), n) == best


def test_canopy_laws(cells):
    for t1, t2 in [(0.25, 0.25), (0.25, 0.1)]:
        dist = dist_of(cells)
        rows = canopies(dist.select("word").distinct(), pairwise_js(dist), t1, t2, 1000).collect()
        centers = {r.center for r in rows}
        assert all(r.js <= t1 + 1e-12 for r in rows)
        assert {r.word for r in rows} == {"beer", "car", "truck", "water", "wine"}
        for c in centers:
            assert any(r.word == c and r.center == c and r.js == 0 for r in rows)
        for a in centers:
            for b in centers:
                if a < b:
                    assert JS[(a, b)] > t2
        if t1 == t2:
            assert len(rows) == 5


def test_ball_mass_cdf_and_dimension(cells):
    dist, mass = dist_of(cells), mass_of(cells)
    balls = geometry.ball_mass(shared_divergences(dist), mass, (0.25, 0.5, 1.0))
    got = {(r.word, r.radius): r.mass for r in balls.collect()}
    expected = {0.25: [12, 5, 4, 4, 12], 0.5: [16, 9, 9, 16, 16], 1.0: [25, 25, 25, 25, 25]}
    for r, masses in expected.items():
        for w, m in zip(["beer", "car", "truck", "water", "wine"], masses):
            assert got[(w, r)] == m
    cdf = {r.radius: r.cdf for r in geometry.distance_cdf(balls, mass).collect()}
    assert cdf == pytest.approx({0.25: 0.3216, 0.5: 0.5392, 1.0: 1.0}, abs=1e-9)
    dims = {r.word: (r.dimension, r.mean_dimension) for r in geometry.pointwise_dimension(balls, mass).collect()}
    assert dims["beer"][0] == pytest.approx(0.529447, abs=1e-6)
    assert dims["car"][0] == pytest.approx(1.160964, abs=1e-6)
    assert dims["water"][0] == pytest.approx(1.321928, abs=1e-6)
    assert dims["beer"][1] == pytest.approx(0.909344, abs=1e-6)


def test_mixture(spark, cells):
    wanted = spark.createDataFrame([("water", "wine")], "word_a string, word_b string")
    got = {r.context: r.q for r in geometry.mixture_distribution(cells.select("word", "context", "weight"), wanted).collect()}
    assert got == pytest.approx({"drink": 4 / 8, "pour": 2 / 8, "boil": 2 / 8})
    assert sum(got.values()) == pytest.approx(1.0)
