"""Settling clusters, named look-ups and popular contexts against plain Python."""

import math
import random

from pyspark.sql import functions as F

from lexifield.operators import divergence
from lexifield.operators.clustering import divergence_clusters
from lexifield.operators.divergence import context_distribution, js_to_named, materialise, nearest_center, pairwise_js, pairwise_js_of_few, pairs_in_context
from lexifield.plans.similarity import named_word_similarity, signature_similarity
from lexifield.plans.triples import triple_word_clusters


def made_up_cells(seed, words=40, contexts=25):
    """Words that favour one of three groups of contexts, with a few words that share nothing."""
    rng = random.Random(seed)
    cells = {}
    for w in range(words):
        for _ in range(rng.randrange(3, 30)):
            v = rng.randrange(contexts // 3) + (w % 3) * (contexts // 3) if rng.random() < 0.8 else rng.randrange(contexts)
            cells[f"w{w:02}", f"v{v:02}"] = cells.get((f"w{w:02}", f"v{v:02}"), 0) + 1.0
    cells["lone", "only"] = 2.0
    return cells


def table(spark, cells):
    return materialise(spark.createDataFrame([(w, v, c) for (w, v), c in cells.items()], "word string, context string, weight double"))


def losses(cells, grouping):
    """Each word's KL from its own cluster, the cluster it would move to, and the total loss."""
    rows, pooled = {}, {}
    for (w, v), c in cells.items():
        rows.setdefault(w, {})[v] = c
        q = pooled.setdefault(grouping[w], {})
        q[v] = q.get(v, 0) + c
    total = {k: sum(q.values()) for k, q in pooled.items()}
    kl, moved, loss = {}, {}, 0
    for w, row in rows.items():
        s = sum(row.values())
        away = {k: sum(c / s * math.log(c / s * total[k] / q[v]) for v, c in row.items()) if row.keys() <= q.keys() else math.inf for k, q in pooled.items()}
        kl[w], moved[w] = away[grouping[w]], min(away, key=lambda k: (round(away[k], 12), k))
        loss += s * kl[w]
    return kl, moved, loss


def heaviest(cells):
    mass = {}
    for (w, _), c in cells.items():
        mass[w] = mass.get(w, 0) + c
    return mass


def check_clusters(cells, found, first):
    mass, grouping = heaviest(cells), {r.word: r.center for r in found}
    assert grouping.keys() == mass.keys()
    for center in set(grouping.values()):
        members = [w for w in grouping if grouping[w] == center]
        assert center == min(members, key=lambda w: (-mass[w], w))
    kl, moved, loss = losses(cells, grouping)
    assert all(math.isclose(r.kl, kl[r.word], abs_tol=1e-9) for r in found)
    assert loss <= losses(cells, first)[2] + 1e-9
    assert losses(cells, moved)[2] >= loss * 0.999 - 1e-9


def test_clusters_settle(spark):
    cells = made_up_cells(4)
    stored = table(spark, cells)
    mass = heaviest(cells)
    top = sorted(mass, key=lambda w: (-mass[w], w))[:5]
    centers = spark.createDataFrame([(w, i) for i, w in enumerate(top)], "center string, cluster int")
    joined = nearest_center(context_distribution(stored), centers.select(F.col("center").alias("word")))
    start = materialise(joined.join(centers, "center").select("word", "center", "cluster"))
    found = divergence_clusters(stored, start.select("word", "cluster"), 5).collect()
    check_clusters(cells, found, {r.word: r.center for r in start.collect()})


def test_triple_clusters_with_fewer_nouns_than_clusters(spark, scratch):
    lines = [(1, "3\ttea\tdrink"), (2, "1\ttea\tpour"), (3, "2\tcar\tdrive"), (4, "x\tbad\tline"), (5, "1" * 400 + "\ttoo\tlarge")]
    spark.createDataFrame(lines, "line_no long, value string").write.parquet(f"{scratch}/count_lines.parquet")
    assert {(r.word, r.center, r.kl) for r in triple_word_clusters(spark, scratch).collect()} == {("tea", "tea", 0.0), ("car", "car", 0.0)}


def test_triple_clusters_of_no_lines(spark, scratch):
    spark.createDataFrame([], "line_no long, value string").write.parquet(f"{scratch}/count_lines.parquet")
    assert triple_word_clusters(spark, scratch).count() == 0


def plain_js(cells):
    rows = {}
    for (w, v), c in cells.items():
        rows.setdefault(w, {})[v] = c
    rows = {w: {v: c / sum(r.values()) for v, c in r.items()} for w, r in rows.items()}
    half = lambda p, q: sum(x * math.log(2 * x / (x + q.get(v, 0))) for v, x in p.items()) / 2
    return {(a, b): half(rows[a], rows[b]) + half(rows[b], rows[a]) for a in rows for b in rows if a != b}


def test_named_words(spark):
    cells = made_up_cells(9)
    found = {(r.word, r.other): r.js for r in js_to_named(context_distribution(table(spark, cells)), ["w01", "w02", "w01", "lone", "missing"]).collect()}
    expected = {k: v for k, v in plain_js(cells).items() if k[0] in ("w01", "w02", "lone")}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], abs_tol=1e-9) for k in found)
    assert found["w01", "w02"] == found["w02", "w01"] and found["lone", "w01"] == math.log(2)


def test_named_words_agree_with_signatures(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    signatures = {(r.word_a, r.word_b): r.js for r in signature_similarity(spark, folder).collect()}
    name = min(signatures)[0]
    found = {r.other: r.js for r in named_word_similarity(spark, folder, [name.upper()]).collect()}
    assert all(math.isclose(found[b], js, abs_tol=1e-9) for (a, b), js in signatures.items() if a == name)


def test_one_context_shared_by_all_words_spreads(spark, monkeypatch):
    words = 600
    cells = {(f"w{i:03}", v): 1.0 + i % 7 for i in range(words) for v in ("all", f"own{i % 50}")}
    dist = materialise(context_distribution(table(spark, cells)))
    whole = {(r.word_a, r.word_b): r.js for r in pairwise_js(dist).collect()}
    monkeypatch.setattr(divergence, "WORDS_PER_BLOCK", 50)
    cut = {(r.word_a, r.word_b): r.js for r in pairwise_js(dist).collect()}
    assert cut.keys() == whole.keys() and len(cut) == words * (words - 1) // 2
    assert all(math.isclose(cut[k], whole[k], abs_tol=1e-9) for k in cut)
    tasks = [r["count"] for r in pairs_in_context(dist).groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) == 8 and max(tasks) < 3 * sum(tasks) / len(tasks)


def test_short_lists_of_words(spark):
    cells = made_up_cells(2, words=12)
    dist = context_distribution(table(spark, cells))
    pairs = lambda df: {(r.word_a, r.word_b): round(r.js, 9) for r in df.collect()}
    assert pairs(pairwise_js_of_few(dist)) == pairs(pairwise_js(dist))
