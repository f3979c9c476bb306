"""Predicted ratings and the map of words against plain Python."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from lexifield.operators.divergence import context_distribution
from lexifield.operators.scaling import word_map
from lexifield.operators.text_classes import fit_text_classes, predict_text_classes
from lexifield.plans.records import rated_texts, review_rating_model
from lexifield.operators.records import assemble_records
from lexifield.plans.triples import cells_of, dist_of, mass_of, noun_map


def test_ratings_are_predicted_at_least_as_well_as_by_simple_rules(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    found = review_rating_model(spark, folder).collect()
    texts = rated_texts(assemble_records(spark.read.parquet(f"{folder}/review_lines.parquet"))).collect()
    asked = {(r.file_name, r.first_line_no): r for r in texts if r.first_line_no % 7 == 0}
    assert {(r.file_name, r.first_line_no): r.rating for r in found} == {key: r.rating for key, r in asked.items()} and len(found) == len(asked)
    hidden = {r.text for r in asked.values()}
    known = [r for r in texts if r.first_line_no % 7 and r.text not in hidden]
    split = lambda text: [w.lower() for w in re.findall("[a-zA-Z]+", text)]
    rated, n = Counter(r.rating for r in known), {r: Counter() for r in range(1, 6)}
    for r in known:
        n[r.rating].update(split(r.text))
    words, totals = set().union(*n.values()), {r: sum(c.values()) for r, c in n.items()}
    bayes = lambda text: max(rated, key=lambda r: math.log(rated[r] / len(known)) + sum(
        math.log((n[r][w] + 1) / (totals[r] + len(words))) for w in split(text) if w in words))
    common = sum(r.rating == rated.most_common(1)[0][0] for r in asked.values())
    plain = sum(r.rating == bayes(r.text) for r in asked.values())
    right = sum(r.rating == r.predicted for r in found)
    assert right / len(found) >= max(common, plain) / len(found) - 1 / math.sqrt(len(found)), (right, common, plain, len(found))
    same = {}
    for r in found:
        assert same.setdefault(asked[r.file_name, r.first_line_no].text, r.predicted) == r.predicted


@pytest.mark.parametrize("texts,expected", [
    ([], []),
    ([("good fine", 5)] * 20 + [(f"bad{'!' * i} broken", 1) for i in range(15)] + [("", 5), (None, 5)], [(0, 5), (1, 1), (2, 5), (3, 5), (4, 5)]),
])
def test_texts_of_two_classes(spark, texts, expected):
    model = fit_text_classes(spark.createDataFrame(texts, "text string, label int"), [1, 5])
    asked = spark.createDataFrame(enumerate(["Good!", "broken bad", "never seen", "", None]), "id int, text string")
    assert sorted(tuple(r) for r in predict_text_classes(asked, ["id"], model, [1, 5]).collect()) == expected


def check_map(rows, dist, mass):
    """The coordinates must be the two leading eigenvectors of the centred matrix of divergences."""
    names = sorted(mass)
    contexts = {v: i for i, v in enumerate(sorted({c for _, c, _ in dist}))}
    p = np.zeros((len(names), len(contexts)))
    for w, c, value in dist:
        p[names.index(w), contexts[c]] = value
    log = lambda x: np.log(np.where(x > 0, x, 1))
    js = np.array([[0.5 * np.sum(a * (log(a) - log((a + b) / 2)) + b * (log(b) - log((a + b) / 2))) for b in p] for a in p])
    s = np.array([float(mass[w]) for w in names])
    r = js @ s / s.sum()
    m = np.sqrt(np.outer(s, s)) * (r[:, None] + r[None] - js - s @ r / s.sum()) / 2
    values = np.append(np.linalg.eigvalsh(m)[::-1], [0, 0])[:2]
    at = {row.word: row for row in rows}
    assert sorted(at) == names and len(rows) == len(names)
    scaled = [np.sqrt(s) * np.array([getattr(at[w], axis) for w in names]) for axis in "xy"]
    near = 1e-3 * max(values[0], 1e-9)
    assert abs(scaled[0] @ scaled[1]) < 1e-6 * max(values[0], 1)
    for v, value in zip(scaled, values):
        assert abs(v @ v - max(value, 0)) <= near and abs(v @ np.sqrt(s)) < 1e-5 * s.sum()
    assert sum(v @ m @ v / (v @ v) for v in scaled if v @ v) >= 0.999 * values[values > 1e-9].sum()


@pytest.mark.parametrize("cells", [
    [],
    [("a", "x", 3)],
    [("a", "x", 3), ("b", "x", 1)],
    [("a", "x", 3), ("b", "y", 1)],
    [("a", "x", 3), ("a", "y", 1), ("b", "y", 9), ("c", "z", 2), ("d", "x", 3), ("d", "z", 5)],
])
def test_map_of_few_words(spark, cells):
    df = spark.createDataFrame(cells, "word string, context string, weight long")
    mass, dist = Counter(), context_distribution(df)
    for w, _, n in cells:
        mass[w] += n
    rows = word_map(dist, df.groupBy("word").sum("weight").toDF("word", "mass")).collect()
    if cells:
        check_map(rows, dist.collect(), mass)
    else:
        assert rows == []


def test_map_of_nouns(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    cells = cells_of(spark, folder)
    check_map(noun_map(spark, folder).collect(), dist_of(cells).collect(), {r.word: r.mass for r in mass_of(cells).collect()})
