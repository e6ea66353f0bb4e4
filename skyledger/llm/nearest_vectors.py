"""Approximate nearest vectors by inner product: a forest of random-projection trees.

Each tree halves the vectors again and again along random directions.  A query
visits the leaves of all trees in one common order, given by how far it lies on
the wrong side of the splits above each leaf.  The vectors in the visited leaves
are scored exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

BRANCH_DEPTH = 2  # splits above a branch: each tree has four


class Forest:
    """Trees of random projections, fitted on a sample.

    ``visits``, the number of leaves a query opens, is the smallest that finds
    the share ``recall`` of the true neighbours within the sample.  A sample is
    thinner than the whole table, so its neighbours lie further away and are
    harder to find: the whole table does as well or better.
    """

    def __init__(self, sample: np.ndarray, k: int, recall: float, trees: int = 4, depth: int = 5, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.directions = rng.normal(size=(trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((trees, 1 << depth))  # heap order: the children of node i are 2i and 2i + 1
        for t, split in enumerate(self.splits):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                side = sample @ self.directions[t, level]
                for i in np.unique(node):
                    split[i] = np.median(side[node == i])
                node = 2 * node + (side > split[node])
        self.visits = trees << depth
        queries = sample[rng.permutation(len(sample))[:256]]
        scores = queries @ sample.T
        scores[scores >= (queries * queries).sum(1)[:, None]] = -np.inf  # the query itself and its copies
        near = np.argsort(-scores, axis=1)[:, :k]
        leaves, opened = self.leaves(sample), []
        for query, row, found in zip(queries, near, scores):
            place = np.full(trees << depth, trees << depth)
            order = self.search(query)
            place[order] = np.arange(len(order))
            opened += place[leaves[row[np.isfinite(found[row])]]].min(axis=1).tolist()
        if opened:
            self.visits = min(self.visits, int(np.quantile(opened, recall, method="higher")) + 1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves of all trees are numbered together."""
        out = np.empty((len(vectors), len(self.splits)), np.int64)
        for t, split in enumerate(self.splits):
            node = np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + (vectors @ self.directions[t, level] > split[node])
            out[:, t] = node - (1 << self.depth) + (t << self.depth)
        return out

    def search(self, query: np.ndarray, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves in the order of one priority queue over all trees.

        With the ``sizes`` of all leaves it goes on until those of one tree hold ``least`` vectors.
        """
        held = np.zeros(len(self.splits), np.int64)
        sides = self.directions @ query
        queue = [(0.0, t, 0, 1) for t in range(len(self.splits))]
        found: list[int] = []
        while queue and (len(found) < self.visits or held.max() < least):
            far, t, level, node = heapq.heappop(queue)
            if level == self.depth:
                found.append(node - (1 << self.depth) + (t << self.depth))
                held[t] += 0 if sizes is None else sizes[found[-1]]
                continue
            margin = sides[t, level] - self.splits[t, node]
            for child, wrong in ((2 * node, max(margin, 0.0)), (2 * node + 1, max(-margin, 0.0))):
                heapq.heappush(queue, (far + wrong * wrong, t, level + 1, child))
        return found


class Search:
    """The ``k`` best vectors for some queries, kept while the vectors come in portions.

    ``queries`` has id, vector and opened, the leaves that each query opens.
    """

    def __init__(self, queries: pd.DataFrame, k: int):
        self.ids, self.vectors = queries["id"].to_numpy(), np.stack(queries["vector"])
        opened = queries["opened"].to_list()
        leaf, place = np.concatenate(opened), np.repeat(np.arange(len(opened)), [len(x) for x in opened])
        self.asking = {i: place[leaf == i] for i in np.unique(leaf).tolist()}
        self.k, self.near = k, [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)

    def see(self, found: pd.DataFrame, rows: int = 256) -> None:
        """Score vectors (id, vector, leaf) for the queries that open their leaves; ties go to the smaller id."""
        found = found.sort_values("leaf")
        ids, x = found["id"].to_numpy(), np.stack(found["vector"])
        leaves, edges = np.unique(found["leaf"].to_numpy(), return_index=True)
        spans = [(self.asking[leaf], slice(*edge)) for leaf, edge in zip(leaves.tolist(), zip(edges, [*edges[1:], len(x)])) if leaf in self.asking]
        for begin in range(0, len(self.ids), rows):
            own = self.ids[begin:begin + rows]
            rough = np.full((len(own), len(x)), -np.inf)
            for asking, span in spans:
                who = asking[slice(*np.searchsorted(asking, (begin, begin + rows)))]
                rough[who - begin, span] = self.vectors[who] @ x[span].T
            rough[own[:, None] == ids[None]] = -np.inf
            for i, row in enumerate(rough, begin):
                self._add(i, row, ids, x)

    def _add(self, i: int, rough: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        known, scores = self.near[i]
        reaches = lambda values, low: values >= low - 1e-9 * (1 + abs(low))
        near = np.flatnonzero(reaches(rough, scores[-1]) if len(known) == self.k else np.isfinite(rough))
        if len(near) > self.k:
            near = near[reaches(rough[near], np.partition(rough[near], -self.k)[-self.k])]
        if len(near):
            score = (x[near] * self.vectors[i]).sum(axis=1)  # the same sum for equal vectors, so that ties stay ties
            known, scores = np.concatenate((known, ids[near])), np.concatenate((scores, score))
            order = np.lexsort((known, -scores))[:self.k]
            self.near[i] = known[order], scores[order]

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": np.repeat(self.ids, [len(ids) for ids, _ in self.near]),
                             "vec_id": np.concatenate([ids for ids, _ in self.near]),
                             "score": np.concatenate([scores for _, scores in self.near])})


def search_groups(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best vectors of each group for each query in it.

    Rows come sorted by group (branch, part), queries first.  Only the queries of one
    group are held; its vectors pass by, however many there are.
    """
    group, queries, search = None, [], None
    for batch in batches:
        for key, rows in batch.groupby(["branch", "part"], sort=False):
            if key != group:
                if search:
                    yield search.result()
                group, queries, search = key, [], None
            is_vector = rows["is_vector"].to_numpy(bool)
            if not is_vector.all():
                queries.append(rows[~is_vector])
            if is_vector.any() and queries:
                search = search or Search(pd.concat(queries), k)
                search.see(rows[is_vector])
    if search:
        yield search.result()


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, recall: float = 0.95, sample: int = 16384,
            block: int = 4096) -> DataFrame:
    """The ``k`` nearest other vectors, by inner product, of each vector for which ``is_query`` holds.

    ``vectors`` has columns vec_id and embedding.  Rows whose vector is null, all
    zero, or holds null or non-finite numbers take no part.  Vectors of different
    lengths have no product: each length is searched by itself.  The forest is fitted on
    at most ``sample`` vectors; every vector is indexed.  Trees are the deeper the
    more vectors there are.  A task takes one of the few branches of a tree and about
    ``block`` queries, and keeps ``k`` vectors for each: what tasks hand on grows with
    the number of queries, not with that of leaves.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    A query with ``k`` or fewer candidates gets them all.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)))
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length in rows.groupBy(F.size("vector").alias("n")).count().collect():
        found = found.unionByName(_nearest(rows.where(F.size("vector") == length["n"]), length["count"], k, recall, sample, block))
    return found


def _nearest(rows: DataFrame, n: int, k: int, recall: float, sample: int, block: int) -> DataFrame:
    """The same for ``n`` usable rows (vec_id, vector, is_query) with vectors of one length."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(sample).toPandas()
    depth = min(max(0, int(np.log2(n / (16 * k)))), int(np.log2(sample / 16)))
    forest = Forest(np.stack(chosen["vector"]), k, recall, depth=depth)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_candidates(rows, forest, k, block).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _candidates(rows: DataFrame, forest: Forest, k: int, block: int) -> DataFrame:
    """The ``k`` best vectors (query_id, vec_id, score) for each query in each branch that it opens."""
    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    indexed = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    below = max(0, forest.depth - BRANCH_DEPTH)

    @F.pandas_udf("array<int>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(list(forest.leaves(np.stack(x))) if len(x) else [], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def opened(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            found = [sorted(forest.search(q, sizes, k + 1)) for q in x]
            yield pd.Series([[list(of) for _, of in groupby(q, lambda leaf: leaf >> below)] for q in found], dtype=object)

    placed = indexed.select("vec_id", "vector", F.explode(leaves("vector")).alias("leaf"))
    held = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one row per leaf
    sizes = np.array([held.get(i, 0) for i in range(forest.splits.size)])
    queries = rows.where("is_query")
    parts = -(-queries.count() // block) or 1
    asked = queries.select(F.col("vec_id").alias("id"), "vector", F.explode(opened("vector")).alias("opened")).select(
        F.shiftright(F.col("opened")[0], below).alias("branch"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
        F.lit(False).alias("is_vector"), "id", "vector", F.lit(-1).alias("leaf"), "opened")
    seen = placed.select(
        F.shiftright("leaf", below).alias("branch"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(True).alias("is_vector"), F.col("vec_id").alias("id"), "vector", "leaf", F.lit(None).cast("array<int>").alias("opened"))
    return (asked.unionByName(seen).repartition("branch", "part").sortWithinPartitions("branch", "part", "is_vector")
            .mapInPandas(lambda batches: search_groups(batches, k), "query_id long, vec_id long, score double"))
