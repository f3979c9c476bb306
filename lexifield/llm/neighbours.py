"""Nearest neighbours by inner product, found by counting hash collisions.

Every vector is projected on a set of random lines.  On each line the vectors
are sorted, and a query looks at a window around its own projection.  Vectors
that fall into the window on many lines are near with high probability; only
those are compared with the query in full.  While the nearest ones found may
still be beaten, the windows widen (virtual rehashing: no second index).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# A window reaches this many times the radius it answers for: a vector at the radius is inside on 87 % of the lines.
REACH = 1.5
# A vector must be inside on so many lines; one at the radius fails with a chance of about 1 in 10, one well within it hardly ever.
NEEDED = math.floor(LINES * math.erf(REACH / math.sqrt(2)) - 1.28 * math.sqrt(LINES * 0.87 * 0.13))
# The radii tried in turn; no two vectors of length one are further apart than the last.
RADII = [1.0, 1.15, 1.25, 1.35, 1.5, 2.0]
# Each sorted line is cut into so many equal runs, and windows hold whole runs: a vector's place on a line is then one byte.
RUNS = 256
# Vectors and queries that one task compares, on average.
BLOCK, QUERY_BLOCK = 16_000, 2000


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 largest: float, k: int, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, ids and inner products of its ``k`` nearest among ``vectors``, itself left out.

    ``largest`` bounds the vectors' norms.  A further coordinate makes all
    vectors equally long, and then the largest inner product is the least distance.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids, queries = vectors[order].astype(np.float64), ids[order], queries.astype(np.float64)
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", vectors, vectors) / largest**2))
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
    projected = (vectors / largest) @ lines[:-1] + rest[:, None] * lines[-1]
    across = np.ascontiguousarray(projected.T)
    sorting = np.argsort(across, axis=1)
    along = np.take_along_axis(across, sorting, axis=1)
    # The run that holds each vector on each sorted line: a window holds it or not, which is quick to test for all.
    runs = np.empty(across.shape, np.uint8)
    np.put_along_axis(runs, sorting, (np.arange(len(ids)) * RUNS // len(ids)).astype(np.uint8)[None], axis=1)
    # Where each query's window begins and ends on each line, for every radius.
    lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
    centres = (queries / lengths[:, None]) @ lines[:-1]
    lows, highs = (np.array([[np.searchsorted(a, c + way * REACH * r, side) for a, c in zip(along, centres.T)] for r in RADII])
                   for way, side in ((-1, "left"), (1, "right")))
    first = np.minimum(lows * RUNS // len(ids), RUNS - 1)
    further = np.maximum((highs - 1) * RUNS // len(ids) - first, 0).astype(np.uint8)
    first = first.astype(np.uint8)
    found, offset, inside = [], np.empty_like(runs), np.empty(runs.shape, bool)
    for q, (query, query_id, length) in enumerate(zip(queries, query_ids, lengths)):
        # Vectors compared in full, each once, and their inner products; the query itself never counts.
        unseen = ids != query_id
        near, scores, kth = np.zeros(0, np.int64), np.zeros(0), -np.inf
        for radius, low, more in zip(RADII, first[:, :, q], further[:, :, q]):
            # Runs below the window wrap around to large numbers.
            np.less_equal(np.subtract(runs, low[:, None], out=offset), more[:, None], out=inside)
            hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
            # The last radius reaches every vector.
            new = np.flatnonzero((hits >= (NEEDED if radius < RADII[-1] else 0)) & unseen)
            unseen[new] = False
            near, scores = np.append(near, new), np.append(scores, np.einsum("ij,j->i", vectors[new], query))
            if len(near) >= k:
                kth = np.partition(scores, -k)[-k]
                if math.sqrt(max(0, 2 - 2 * kth / (length * largest))) <= radius:
                    break
        near, scores = near[scores >= kth], scores[scores >= kth]
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((ids[near[best]], scores[best]))
    return found


def nearest(df: DataFrame, id_col: str, vector_col: str, is_query, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product with each query row: ``(query_id, rank, id, score)``.

    Candidates are all rows but those with the query's own identifier, ties go
    to the smaller identifier, and a query with fewer candidates gets them
    all.  Vectors that are null or zero, or hold null or non-finite
    components, take no part; vectors of different lengths are not compared.
    Every row is in the index and every pair of blocks is searched, so the
    work grows with queries times rows; a task holds one block of each.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = df.where(F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("asks")
    ).withColumn("norm", norm).where("norm > 0").withColumn("size", F.size("vector"))
    counted = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max("norm")).first()
    blocks, asked = -(-counted[0] // BLOCK) or 1, -(-counted[1] // QUERY_BLOCK) or 1
    largest = counted[2] or 1.0

    def deal(which: DataFrame, own: int, other: int, mine: str, others: str) -> DataFrame:
        return which.select("size", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(own)).alias(mine),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint"))).alias(others))

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        unpack = lambda t: np.array(t["vector"].combine_chunks().flatten()).reshape(len(t), -1)
        out = {"query_id": [], "id": [], "score": []}
        if len(data) and len(queries):
            asking = queries["id"].to_numpy()
            for query, (ids, scores) in zip(asking, search_block(unpack(data), data["id"].to_numpy(), unpack(queries), asking, largest, k)):
                out["query_id"].append(np.full(len(ids), query))
                out["id"].append(ids)
                out["score"].append(scores)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({c: np.concatenate([np.zeros(0, t), *v]) for (c, v), t in zip(out.items(), kinds)})

    keys = ("size", "block", "ask_block")
    data = deal(rows, blocks, asked, "block", "ask_block").groupBy(*keys)
    queries = deal(rows.where("asks"), asked, blocks, "ask_block", "block").groupBy(*keys)
    near = data.cogroup(queries).applyInArrow(search, "query_id bigint, id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
