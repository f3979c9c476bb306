"""Approximate neighbours on made-up distributions whose nearest words share only light contexts."""

import pytest

from lexifield.operators.approx import approx_nearest
from lexifield.operators.divergence import nearest_neighbours


def test_light_contexts_count(spark):
    weights = {
        # Eight heavy contexts of their own each, and forty light ones in common.
        "north": {**{f"n{i}": 5 for i in range(8)}, **{f"light{i}": 3 for i in range(40)}},
        "south": {**{f"s{i}": 5 for i in range(8)}, **{f"light{i}": 3 for i in range(40)}},
        "decoy": {"n0": 1, "s0": 1, "own": 50},
        # Shares one very light context with "zone", and nothing with the others.
        "rare": {**{f"r{i}": 1000 for i in range(9)}, "meet": 1},
        "zone": {**{f"z{i}": 1000 for i in range(9)}, "meet": 1},
        "alone": {"nothing": 1},
    }
    rows = [(w, c, n / sum(cs.values())) for w, cs in weights.items() for c, n in cs.items()]
    dist = spark.createDataFrame(rows, "word string, context string, p double")
    found, exact = ({r.word: (r.neighbour, r.js) for r in f(dist).collect()} for f in (approx_nearest, nearest_neighbours))
    assert found.keys() == weights.keys()
    assert {w: n for w, (n, _) in found.items()} == {w: n for w, (n, _) in exact.items()}
    assert all(js == pytest.approx(exact[w][1], abs=1e-9) for w, (_, js) in found.items())
    assert found["north"][0] == "south" and found["rare"][0] == "zone"
    assert approx_nearest(dist.where("word = 'alone'")).isEmpty()
