"""Near-duplicate vectors and hard negatives, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import embedding_dedup, small_world
from riskweave.llm.embedding_dedup import embedding_groups
from riskweave.llm.hard_negatives import LARGEST, PRIMES, best, exact_scores, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, node long, part int, size int"
INFINITE, NAN = float("inf"), float("nan")


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the tests: groups of near and exact copies, ties, and rows that can't be compared."""
    dice = np.random.default_rng(5)
    base = dice.standard_normal((120, 8))
    near = base[:10].repeat(12, axis=0) + dice.standard_normal((120, 8)) * 0.15
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([base, near, base[:1].repeat(40, axis=0), base[1:2] * 3])]
    vectors += [None, [], [0.0] * 8, [1.0, None] * 4, [NAN] * 8, [INFINITE] + [0.0] * 7, [1.0, 0.0], [2.0, 0.0], [1e-30] + [0.0] * 7]
    rows = [(i * 3 % 1009, v, int(dice.integers(0, 3)) if i % 17 else None, 1, 2, 3) for i, v in enumerate(vectors)]
    return [*rows, rows[4]]


def whole(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def brute_groups(rows, limit):
    usable = [i for i, r in enumerate(rows) if whole(r[1]) and any(r[1])]
    links = {i: [] for i in range(len(rows))}
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= limit:
                links[i].append(j)
    found = []
    for i in links:
        seen, left = {i}, [i]
        while left:
            left = [j for k in left for j in links[k] if j not in seen and not seen.add(j)]
        least = min(rows[j][0] for j in seen)
        found.append((rows[i][0], len(links[i]), least, least == rows[i][0]))
    return sorted(found)


def test_groups_equal_brute_force(spark, rows):
    got = embedding_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.9)
    assert sorted(map(tuple, got.collect())) == brute_groups(rows, 0.9)


def test_groups_of_an_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_graph_finds_near_vectors_and_whole_groups():
    dice = np.random.default_rng(3)
    vectors = embedding_dedup.unit(np.concatenate([dice.standard_normal((4000, 32)), dice.standard_normal((1, 32)) + 0.1 * dice.standard_normal((300, 32))]))
    vectors = vectors[dice.permutation(len(vectors))]
    short = vectors.astype(np.float32)
    graph = small_world.build(short)
    width = embedding_dedup.beam_width(short, graph, 0.9)
    assert width < 100
    queries = embedding_dedup.unit(vectors[:1000] + 0.02 * dice.standard_normal((1000, 32)))
    near, _ = small_world.search(short, graph, queries.astype(np.float32), width)
    assert (near == np.arange(1000)[:, None]).any(axis=1).mean() > 0.97
    assert all(len(set(row)) == len(row) for row in near.tolist())
    found = sum(len(q) for q, _ in embedding_dedup.linked(vectors, graph, queries, width, 0.9))
    assert found >= 0.99 * (queries @ vectors.T >= 0.9).sum()


def test_scores_are_exact():
    dice = np.random.default_rng(1)
    for largest, size in ((1, 3), (256, 64), (LARGEST, 300)):
        a, b = dice.integers(-largest, largest + 1, (20, size)), dice.integers(-largest, largest + 1, (50, size))
        a[0], b[0], b[1] = largest, largest, -largest
        assert (exact_scores(a, b) == a @ b.T).all()
    assert all(prime % k for prime in PRIMES for k in range(2, 32))


def test_best_prefers_first_columns_among_equals():
    rows, columns = best(np.array([[1, 3, 3, 3], [2, 2, 2, 2]]), 2)
    assert columns.tolist() == [1, 2, 0, 1] and rows.tolist() == [0, 0, 1, 1]


def brute_negatives(rows, anchors):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if whole(vector) and label is not None:
            known[vec_id] = (label, [int(np.floor(256 * x)) for x in map(float, vector)])
    found = []
    for a, (label, vector) in known.items():
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, o) for i, (o, v) in known.items() if i != a and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:5], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, rows):
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    want = brute_negatives(rows, lambda i: i % 5 == 0)
    assert want and sorted(map(tuple, got.collect())) == want
    assert got.count() == len(want)


def test_hard_negatives_over_several_parts(spark, rows, monkeypatch):
    monkeypatch.setattr("riskweave.llm.hard_negatives.ROWS", 50)
    monkeypatch.setattr("riskweave.llm.hard_negatives.ANCHORS", 20)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, lambda i: i % 5 == 0)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
