"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np

from crawlframe.llm import neighbours
from crawlframe.llm.neighbours import fit_tree, search, usable_vectors


def test_recall_exact_scores_and_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 8)) + 4 * rng.integers(0, 3, (1500, 1))
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = usable_vectors(table)
    found: dict[int, list] = {}
    for r in sorted(search(vectors, vectors.filter("vec_id % 50 = 0")).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query, got in found.items():
        exact = np.sqrt(((points - points[query]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(1500), exact)) if i != query][:10]
        assert len(got) == 10 and all(score == exact[i] for i, score in got)
        hits += len({i for i, _ in got} & set(true))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert [i for i, _ in found[100]] == list(range(101, 111))


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [3.0, 2.0]), (None, [1.0, 1.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in search(vectors, vectors.filter("vec_id = 1")).collect()] == [(1, 1, 6, 2.0)]
    assert search(vectors.limit(0), vectors).count() == 0


def test_leaves_stay_small_as_the_table_grows(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20_000, 4)) + 6 * rng.integers(0, 5, (20_000, 1))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    for size in (2_000, 20_000):
        tree = fit_tree(table.filter(f"vec_id < {size}"), size)
        held = np.bincount(tree.leaf(points[:size]))
        assert np.sort(held)[-len(held) // 10] < 4 * neighbours.SAMPLED_PER_LEAF


def test_split_leaves_give_the_same_neighbours(spark, monkeypatch):
    points = np.random.default_rng(6).normal(size=(600, 3))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    whole = sorted(search(table, table).collect())
    monkeypatch.setattr(neighbours, "LEAF_BLOCK", 9)
    assert sorted(search(table, table).collect()) == whole and len(whole) == 6000
