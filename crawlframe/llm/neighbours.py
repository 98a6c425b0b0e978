"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree grows with the table, so that a leaf holds much the same number of vectors in any. Its first level is fitted on a
bounded sample, its second by one task for each branch, on a sample of the branch. Then every vector is filed in its leaf. A query walks the tree best bin first: a
priority queue holds the branches seen so far, and the one with the nearest centre is opened next. How many leaves
a query visits is calibrated: for some queries the true neighbours are found by comparing all vectors, and
visits are widened until the leaves hold the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.tables import read_table
from crawlframe.session import stash

# The first level is fitted on about this many vectors, the leaves of each branch on about this many for each leaf.
SAMPLE = 20_000
SAMPLED_PER_LEAF = 40
# Large tables have a leaf for so many vectors, small ones up to ``FEW_LEAVES`` smaller leaves.
VECTORS_PER_LEAF = 500
FEW_LEAVES = 500
# Numbers in all centres together, as each Python worker holds the tree (8 bytes each).
TREE_NUMBERS = 8_000_000
WANTED_RECALL = 0.97
CALIBRATING_QUERIES = 200
# Vectors of a leaf, and queries that visit it, which are compared at a time; larger leaves are split by both.
LEAF_BLOCK = 20_000


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``k`` clusters; fewer if there are fewer distinct points."""
    centres = np.unique(points[rng.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


class KMeansTree:
    """Two levels of centres; leaves are numbered branch by branch."""

    def __init__(self, branches: np.ndarray, leaves: list[np.ndarray]):
        self.branches, self.leaves = branches, leaves
        self.first = np.cumsum([0, *map(len, leaves)])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point is filed in."""
        branch = nearest_centre(points, self.branches)
        leaves = np.zeros(len(points), int)
        for i in np.unique(branch):
            leaves[branch == i] = self.first[i] + nearest_centre(points[branch == i], self.leaves[i])
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(float(d), -1, i) for i, d in enumerate(((self.branches - query) ** 2).sum(1))]
        queue.sort()
        while queue:
            _, leaf, branch = heappop(queue)
            if leaf >= 0:
                yield leaf
            else:
                for i, d in enumerate(((self.leaves[branch] - query) ** 2).sum(1)):
                    heappush(queue, (float(d), int(self.first[branch]) + i, branch))


def fit_tree(vectors: DataFrame, total: int) -> KMeansTree:
    """A tree for the ``total`` (at least one) ``vectors``."""

    def part(share: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share

    sample = vectors.filter(part(F.lit(SAMPLE / total))).select("vector").collect() or vectors.select("vector").take(1)
    points = np.array([r["vector"] for r in sample])
    leaves = min(total / SAMPLED_PER_LEAF, max(FEW_LEAVES, total / VECTORS_PER_LEAF), TREE_NUMBERS / points.shape[1])
    width = max(1, int(np.sqrt(leaves)))
    branches = k_means(points, width, np.random.default_rng(11))

    @F.pandas_udf("int")
    def branch_of(rows: pd.Series) -> pd.Series:
        return pd.Series(nearest_centre(np.stack(rows), branches) if len(rows) else [], dtype="int32")

    def fit_branch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        centres = k_means(np.stack(rows["vector"]), width, np.random.default_rng(11))
        return pd.DataFrame({"branch": [rows["branch"].iloc[0]], "centres": [centres.tobytes()]})

    filed = stash(vectors.select("vec_id", branch_of("vector").alias("branch")), "branches")
    shares = filed.groupBy("branch").agg((width * SAMPLED_PER_LEAF / F.count("*")).alias("share"))
    chosen = filed.join(shares, "branch").filter(part(F.col("share"))).select("vec_id", "branch")
    fitted = vectors.join(chosen, "vec_id").groupBy("branch").applyInPandas(fit_branch, "branch int, centres binary").collect()
    found = {r["branch"]: np.frombuffer(r["centres"]).reshape(-1, points.shape[1]) for r in fitted}
    return KMeansTree(branches, [found.get(i, branches[i : i + 1]) for i in range(len(branches))])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query but itself: query_id, vec_id, score; ties go to smaller ids."""
    found = []
    norms = (vectors**2).sum(1)
    for query_id, query in zip(query_ids, queries):
        rough = norms - 2 * vectors @ query + query @ query
        rough[ids == query_id] = np.inf
        # A shortlist by the fast formula, with room for its rounding, is measured exactly.
        limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        near = np.flatnonzero((rough <= limit + 1e-9 * (1 + norms.max() + query @ query)) & np.isfinite(rough))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        order = np.lexsort((ids[near], exact))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are null ids, null or all-zero vectors, vectors with a null or non-finite component, and those
    of another length than most.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = table.filter("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = WANTED_RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors found.

    Both tables have ``vec_id`` and ``vector``; a query is never its own neighbour. The score is the Euclidean
    distance. Of equal vectors only the k + 1 with the smallest ids can be among the nearest, so only those are
    filed, however many copies there are. With no vectors or no queries the result is empty.
    """
    spark = vectors.sparkSession
    alike = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    distinct = stash(vectors.withColumn("_copy", F.row_number().over(alike)).filter(F.col("_copy") <= k + 1).drop("_copy"), "distinct-vectors")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(distinct, total)

    @F.pandas_udf("int")
    def leaf_of(points: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(np.stack(points)), dtype="int32") if len(points) else pd.Series([], dtype="int32")

    filed = stash(distinct.withColumn("leaf", leaf_of("vector")), "filed-vectors")
    held = _rows_per_leaf(filed, tree)
    visits = _calibrate(filed, queries, tree, k, recall)

    @F.pandas_udf("array<int>")
    def leaves_of(points: pd.Series) -> pd.Series:
        def walk(query: np.ndarray) -> list[int]:
            seen, rows = [], 0
            for leaf in tree.visits(query):
                if len(seen) >= visits and rows > k:
                    break
                seen.append(leaf)
                rows += held[leaf]
            return seen

        return points.map(walk)

    routed = queries.select(F.col("vec_id").alias("query_id"), "vector", leaves_of("vector").alias("leaves"))
    asked = stash(routed, "routed-queries").withColumn("leaf", F.explode("leaves")).drop("leaves")
    blocks, query_blocks = (-(-rows // LEAF_BLOCK) for rows in (held, _rows_per_leaf(asked, tree)))

    @F.pandas_udf("blocks int, query_blocks int")
    def splits(leaf: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"blocks": blocks[leaf], "query_blocks": query_blocks[leaf]}, dtype="int32")

    def split(rows: DataFrame, by: str, other: str, id_column: str) -> DataFrame:
        """Each row in one block of its own side and in all blocks of the other."""
        rows = rows.withColumn("n", splits("leaf")).filter("n.blocks > 0 and n.query_blocks > 0")
        own = F.pmod(F.xxhash64(id_column), F.col(f"n.{by}")).cast("int").alias(by)
        return rows.select("leaf", id_column, "vector", own, F.explode(F.sequence(F.lit(0), F.col(f"n.{other}") - 1)).alias(other))

    def compare(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(wanted["query_id"].to_numpy(), np.stack(wanted["vector"]), there["vec_id"].to_numpy(), np.stack(there["vector"]), k)

    place = ["leaf", "blocks", "query_blocks"]
    stored = split(filed, "blocks", "query_blocks", "vec_id")
    met = split(asked, "query_blocks", "blocks", "query_id").groupBy(place).cogroup(stored.groupBy(place))
    found = met.applyInPandas(compare, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _rows_per_leaf(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    counts = np.zeros(int(tree.first[-1]), int)
    for row in rows.groupBy("leaf").count().collect():
        counts[row["leaf"]] = row["count"]
    return counts


def _calibrate(filed: DataFrame, queries: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """The number of leaves to visit so that up to ``CALIBRATING_QUERIES`` queries find ``recall`` of their true neighbours."""
    trial = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATING_QUERIES).collect()
    if not trial:
        return 1
    ids, points = np.array([r["vec_id"] for r in trial]), np.array([r["vector"] for r in trial])

    def nearest_found(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(parts).sort_values(["score", "vec_id"]).groupby("query_id").head(k)

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = []
        for batch in batches:
            found = nearest(ids, points, batch["vec_id"].to_numpy(), np.stack(batch["vector"]), k)
            best.append(found.merge(batch[["vec_id", "leaf"]], on="vec_id"))
            if len(best) > 20:
                best = [nearest_found(best)]
        if best:
            yield nearest_found(best)

    true = _best(filed.mapInPandas(compare_all, "query_id long, vec_id long, score double, leaf int"), k).select("query_id", "leaf").collect()
    wanted: dict[int, list[int]] = {i: [] for i in ids.tolist()}
    for row in true:
        wanted[row["query_id"]].append(row["leaf"])
    needed = []
    for query, point in zip(ids.tolist(), points):
        turns, missing = tree.visits(point), set(wanted[query])
        for turn, leaf in enumerate(turns, 1) if missing else ():
            needed += [turn] * wanted[query].count(leaf)
            missing.discard(leaf)
            if not missing:
                break
    needed.sort()
    return needed[min(len(needed), int(np.ceil(recall * len(needed)))) - 1] if needed else 1


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = stash(usable_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return search(vectors, vectors.filter("vec_id % 100 = 0"))
