"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are spread over shards; each shard gets a graph of its own, kept as flat arrays
of neighbour numbers, one per level. Queries visit every shard and the shards' results
are merged. Nearness is the inner product. For the graph, vectors get one more
coordinate that makes all of a shard equally long, which turns inner product order into
distance order, so vectors of any length are found.

Equal vectors become one node: copies neither crowd the graph nor hide what lies behind
them. A node keeps the ``k + 1`` smallest ids of its copies, as no result can show more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import stored

GRAPH = "shard int, nodes binary, vectors binary, neighbours array<binary>, members array<binary>"


class Graph:
    """A small-world graph over the rows of a matrix, its levels from the bottom up.

    ``members[l]`` are the rows on level l, the upper levels' rows first, and
    ``neighbours[l]`` holds for each of them ``width`` places of other members, -1 where free.
    """

    def __init__(self, vectors: np.ndarray, width: int = 24, breadth: int = 80, seed: int = 7):
        self.vectors, self.width, self.breadth = level_out(vectors), width, breadth
        level = np.random.default_rng(seed).exponential(1 / np.log(width), len(vectors)).astype(int)
        order = np.argsort(-level, kind="stable")
        self.members = [order[:int((level >= at).sum())].astype(np.int32) for at in range(int(level.max(initial=0)) + 1)]
        self.neighbours = [np.full((len(m), width), -1, dtype=np.int32) for m in self.members]
        for at in range(len(self.members) - 1, -1, -1):
            self._connect(at)

    @classmethod
    def load(cls, vectors: np.ndarray, members: list[np.ndarray], neighbours: list[np.ndarray]) -> Graph:
        graph = cls.__new__(cls)
        graph.vectors, graph.members, graph.neighbours = vectors.astype(np.float32), members, neighbours
        return graph

    def _connect(self, at: int) -> None:
        """Insert the members of a level in batches, each no larger than what is there already."""
        rows, links = self.vectors[self.members[at]], self.neighbours[at]
        start = min(len(rows), 2 * self.width)
        self._link(rows, links, np.arange(start), *_nearest_of(rows[:start], rows[:start], np.arange(start), start - 1))
        while start < len(rows):
            new = np.arange(start, min(len(rows), 2 * start, start + 1024))
            entry = self._entries(at, rows[new])
            entry[entry >= start] = 0  # on the level above, but not on this one yet
            near, score = self._search_level(rows[:start], links, rows[new], entry, self.breadth)
            # Members of one batch can't find each other in the graph yet.
            beside, beside_score = _nearest_of(rows[new], rows[new], np.arange(len(new)), self.width)
            near = np.concatenate([near, np.where(beside >= 0, beside + start, -1)], axis=1)
            self._link(rows, links, new, near, np.concatenate([score, beside_score], axis=1))
            start = new[-1] + 1

    def _entries(self, at: int, queries: np.ndarray) -> np.ndarray:
        """For each query the place to start from on a level: the best found on the level above."""
        entry = np.zeros(len(queries), dtype=np.int64)
        for level in range(len(self.members) - 1, at, -1):
            rows = self.vectors[self.members[level]]
            # A member has the same place on every level it is on.
            entry = self._search_level(rows, self.neighbours[level], queries, entry, 4)[0][:, 0]
        return entry

    def _link(self, rows: np.ndarray, links: np.ndarray, new: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
        links[new] = _spread(rows, near, score, self.width)
        # The chosen neighbours link back; one with too many keeps the best spread.
        source, target = np.repeat(new, self.width), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        kept, first, count = np.unique(target, return_index=True, return_counts=True)
        if not len(kept):
            return
        back = np.full((len(kept), count.max()), -1, dtype=np.int64)
        back[np.repeat(np.arange(len(kept)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for part in np.array_split(np.arange(len(kept)), -(-len(kept) // 1024)):
            own = links[kept[part]]
            fresh = np.where((back[part][:, :, None] == own[:, None, :]).any(axis=2), -1, back[part])
            near = np.concatenate([own, fresh], axis=1)
            score = np.einsum("bkd,bd->bk", rows[near], rows[kept[part]])
            links[kept[part]] = _spread(rows, near, np.where(near >= 0, score, -np.inf), self.width)

    @staticmethod
    def _search_level(rows: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                      breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of many queries in step: the ``breadth`` best places of each and their scores."""
        n, each = len(queries), np.arange(len(queries))
        place = np.full((n, breadth), -1, dtype=np.int64)
        score = np.full((n, breadth), -np.inf, dtype=np.float32)
        place[:, 0], score[:, 0] = entry, np.einsum("bd,bd->b", rows[entry], queries)
        done = np.zeros((n, breadth), dtype=bool)
        seen = np.zeros((n, len(rows)), dtype=bool)
        seen[each, entry] = True
        active = each
        while len(active):
            ahead = np.where(done[active], -np.inf, score[active])
            best = ahead.argmax(axis=1)
            going = ahead[np.arange(len(active)), best] > -np.inf
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            near = links[place[active, best]]
            near = np.where(near < len(rows), near, -1)
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(fresh, near, place[active, best][:, None])] = True
            new = np.where(fresh, np.matmul(rows[near], queries[active][:, :, None])[:, :, 0], -np.inf)
            scores = np.concatenate([score[active], new], axis=1)
            top = np.argpartition(-scores, breadth - 1, axis=1)[:, :breadth]
            line = np.arange(len(active))[:, None]
            score[active] = scores[line, top]
            place[active] = np.concatenate([place[active], near], axis=1)[line, top]
            done[active] = np.concatenate([done[active], np.zeros_like(fresh)], axis=1)[line, top]
        order = np.argsort(-score, axis=1, kind="stable")
        place, score = np.take_along_axis(place, order, 1), np.take_along_axis(score, order, 1)
        return np.where(score > -np.inf, place, -1), score

    def search(self, queries: np.ndarray, k: int, breadth: int) -> np.ndarray:
        """For each query the rows of about ``k`` nearest vectors, -1 where there are fewer."""
        queries = np.pad(queries.astype(np.float32), ((0, 0), (0, 1)))
        found = self._search_level(self.vectors[self.members[0]], self.neighbours[0], queries, self._entries(0, queries),
                                   max(breadth, k))[0][:, :k]
        return np.where(found >= 0, self.members[0][found], -1)


def level_out(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes them all as long as the longest."""
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(0, squares.max(initial=0) - squares))
    return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)


def _nearest_of(rows: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to each query but its own, by comparing all."""
    score = queries @ rows.T
    score[np.arange(len(own)), own] = -np.inf
    k = min(k, len(rows))
    place = np.argsort(-score, axis=1)[:, :k]
    score = np.take_along_axis(score, place, 1)
    return np.where(score > -np.inf, place, -1), score


def _spread(rows: np.ndarray, near: np.ndarray, score: np.ndarray, width: int) -> np.ndarray:
    """Of each line's candidates up to ``width`` neighbours, first those nearer to it than to any chosen one."""
    order = np.argsort(-score, axis=1, kind="stable")[:, :2 * width]
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    own = rows[near]
    between = np.matmul(own, own.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, dtype=bool)
    for at in range(near.shape[1]):
        blocked = (chosen & (between[:, at] > score[:, at, None])).any(axis=1)
        chosen[:, at] = ~blocked & (near[:, at] >= 0) & (chosen.sum(axis=1) < width)
    # Free places go to the nearest of the rest.
    first = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :width]
    found = np.take_along_axis(near, first, 1)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])), constant_values=-1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` (doubles) of the vectors that have a direction: none null, zero or with null or non-finite parts."""
    parts = F.col(vector)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(parts.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(parts, lambda x: x != 0)) \
        .select(F.col(key).cast("long").alias("id"), parts.cast("array<double>").alias("vector"))


def build_index(nodes: DataFrame, shard_rows: int) -> DataFrame:
    """A row for each shard with its graph, from ``id, vector``; shards hold about ``shard_rows`` vectors of one length."""
    shards = max(1, -(-nodes.count() // shard_rows))
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors = np.stack(rows["vector"].to_numpy())
        graph = Graph(vectors)
        return pd.DataFrame({
            "shard": [int(rows["shard"].iloc[0])], "nodes": [rows["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
            "neighbours": [[x.tobytes() for x in graph.neighbours]], "members": [[x.tobytes() for x in graph.members]]})

    return placed.groupBy("shard", F.size("vector").alias("length")).applyInPandas(build, GRAPH) \
        .withColumn("length", (F.length("vectors") / F.length("nodes")).cast("int"))


def search_index(index: DataFrame, queries: DataFrame, k: int, breadth: int) -> DataFrame:
    """``query_id, node, score``: for each query (``id, vector``) the ``k`` nearest nodes of every shard of its length.

    A task reads a shard's graph once and then streams the queries past it.
    """
    graphs = index.select("shard", "length", F.lit(0).alias("kind"), F.struct("nodes", "vectors", "neighbours", "members").alias("graph"),
                          F.lit(None).cast("long").alias("id"), F.lit(None).cast("array<double>").alias("vector"))
    visits = queries.join(index.select("shard", "length"), F.size("vector") == F.col("length")) \
        .select("shard", "length", F.lit(1).alias("kind"), F.lit(None).cast(graphs.schema["graph"].dataType).alias("graph"), "id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = nodes = vectors = None
        for batch in batches:
            starts = np.flatnonzero(batch["kind"].to_numpy() == 0).tolist()
            for start, end in zip([-1, *starts], [*starts, len(batch)], strict=True):
                if start >= 0:
                    nodes, vectors, graph = _load(batch["graph"].iloc[start])
                for at in range(start + 1, end, 1024):
                    part = batch.iloc[at:min(end, at + 1024)]
                    asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
                    found = graph.search(asked, k, breadth)
                    score = np.einsum("bkd,bd->bk", vectors[found], asked)
                    real = found >= 0
                    yield pd.DataFrame({"query_id": np.repeat(part["id"].to_numpy(np.int64), real.sum(axis=1)),
                                        "node": nodes[found[real]], "score": score[real]})

    return graphs.unionByName(visits).repartition("shard", "length").sortWithinPartitions("shard", "length", "kind") \
        .mapInPandas(search, "query_id long, node long, score double")


def _load(row) -> tuple[np.ndarray, np.ndarray, Graph]:
    nodes = np.frombuffer(row["nodes"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(nodes), -1)
    members = [np.frombuffer(x, np.int32) for x in row["members"]]
    neighbours = [np.frombuffer(x, np.int32).reshape(len(m), -1) for x, m in zip(row["neighbours"], members, strict=True)]
    return nodes, vectors, Graph.load(level_out(vectors), members, neighbours)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       k: int = 20, shard_rows: int = 10_000, breadth: int = 96) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` for each query, itself left out.

    ``rank`` counts from 1, ties go to the smaller id; a query has fewer rows only if there
    are fewer candidates. Vectors that are null, zero, or have null or non-finite parts take
    no part, as queries or as candidates, and only vectors of equal length are compared.
    Rows without an id are left out too, as no result could name them. ``breadth`` is how
    many candidates a search keeps in view: more finds more of the true neighbours.
    """
    ranked = usable(vectors, key, vector).where("id IS NOT NULL") \
        .withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("nth") <= k + 1)
    nodes = stored(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "neighbour-nodes")
    index = stored(build_index(nodes.select(F.col("ids")[0].alias("id"), "vector"), shard_rows), "neighbour-index")
    found = search_index(index, usable(queries, key, vector).where("id IS NOT NULL"), k + 1, breadth)
    rows = found.join(nodes.select(F.col("ids")[0].alias("node"), "ids"), "node") \
        .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
