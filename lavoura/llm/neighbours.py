"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt to shards of a few thousand, and each shard has a graph of its
own, stored as flat arrays of neighbour numbers. A search walks greedily down the
sparse upper layers and then widens to a beam on the lowest one. It visits every
shard, and the nearest of all shards' finds are the result, with distances taken
anew in double precision. Equal vectors are one node that bears several ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.shipping import ship_package

LINKS = 12  # on upper layers; twice as many on the lowest
BUILD_BEAM = 64
SHARD = 4000
QUERIES = 50_000  # sent to all shards together
INDEX = "dim int, ids binary, vectors binary, layers int, links binary, entry int"


@dataclass
class Graph:
    """``links[layer, node]`` are the node's neighbours there, filled up with -1."""

    vectors: np.ndarray
    links: np.ndarray
    entry: int = 0

    def distances(self, nodes: np.ndarray, q: np.ndarray) -> np.ndarray:
        gap = self.vectors[nodes] - q
        return np.einsum("ij,ij->i", gap, gap)

    def beam(self, q: np.ndarray, start: list[tuple[float, int]], layer: int, width: int
             ) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes met from ``start``, nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[[n for _, n in start]] = True
        todo, best = list(start), [(-d, n) for d, n in start]
        heapq.heapify(todo)
        heapq.heapify(best)
        while todo:
            d, node = heapq.heappop(todo)
            if d > -best[0][0] and len(best) >= width:
                break
            near = self.links[layer, node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for d, n in zip(self.distances(near, q).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(todo, (d, n))
        return sorted((-d, n) for d, n in best)

    def search(self, q: np.ndarray, width: int, down_to: int = 0) -> list[tuple[float, int]]:
        found = [(float(self.distances(np.array([self.entry]), q)[0]), self.entry)]
        for layer in range(len(self.links) - 1, down_to, -1):
            found = self.beam(q, found[:1], layer, 1)
        return self.beam(q, found, down_to, width)

    def spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` neighbours, nearest first, none nearer to a chosen one than to the node."""
        nodes = np.array([n for _, n in found])
        v = self.vectors[nodes]
        norm = np.einsum("ij,ij->i", v, v)
        apart = norm[:, None] + norm - 2 * v @ v.T
        nearest, kept = np.full(len(nodes), np.inf), []
        for i, (d, _) in enumerate(found):
            if d < nearest[i]:
                kept.append(i)
                if len(kept) == most:
                    break
                nearest = np.minimum(nearest, apart[i])
        return nodes[kept].tolist()


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Inserts the vectors one by one; each reaches a layer with a chance of 1 in LINKS per step."""
    n = len(vectors)
    top = np.minimum(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS), 8)
    top = top.astype(int)
    g = Graph(vectors.astype(np.float32), np.full((top.max() + 1, n, 2 * LINKS), -1, np.int32))
    for node in range(1, n):
        q, highest = g.vectors[node], top[g.entry]
        found = [(float(g.distances(np.array([g.entry]), q)[0]), g.entry)]
        for layer in range(highest, -1, -1):
            if layer > top[node]:
                found = g.beam(q, found[:1], layer, 1)
                continue
            found = g.beam(q, found, layer, BUILD_BEAM)
            most = 2 * LINKS if layer == 0 else LINKS
            chosen = g.spread(found, LINKS)
            g.links[layer, node, :len(chosen)] = chosen
            for other in chosen:
                own = g.links[layer, other]
                count = int((own >= 0).sum())
                if count < most:
                    own[count] = node
                else:
                    near = np.append(own[:count], node)
                    d = g.distances(near, g.vectors[other])
                    order = np.argsort(d)
                    kept = g.spread(list(zip(d[order].tolist(), near[order].tolist())), most)
                    own[:] = -1
                    own[:len(kept)] = kept
        if top[node] > highest:
            g.entry = node
    return g


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (of doubles) of the rows that can be compared."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, *, copies: int = 11, shard_size: int = SHARD) -> DataFrame:
    """One row per shard of ``id`` and ``vector`` rows, written to the shared storage.

    Equal vectors share a node, which bears the ``copies`` smallest of their ids.
    """
    ship_package(vectors.sparkSession)
    first = Window.partitionBy("vector").orderBy("id")
    nodes = stored(vectors.withColumn("nth", F.row_number().over(first)).where(
        F.col("nth") <= copies).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias(
            "ids")).withColumn("dim", F.size("vector")), "vectors")
    shards = 1 + nodes.count() // shard_size

    def build(table: pa.Table) -> pa.Table:
        ids = np.full((table.num_rows, copies), -1, np.int64)
        rows = sorted(zip(table["ids"].to_pylist(), table["vector"].to_pylist()))
        for i, (own, _) in enumerate(rows):
            ids[i, :len(own)] = own
        v = np.array([x for _, x in rows])
        g = build_graph(v)
        return pa.table({"dim": pa.array([v.shape[1]], pa.int32()), "ids": [ids.tobytes()],
                         "vectors": [v.tobytes()], "layers": pa.array([len(g.links)], pa.int32()),
                         "links": [g.links.tobytes()], "entry": pa.array([g.entry], pa.int32())})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    return stored(dealt.groupBy("dim", "shard").applyInArrow(build, INDEX), "graphs")


def search_index(index: DataFrame, queries: DataFrame, *, k: int = 10, width: int = 128,
                 copies: int = 11) -> DataFrame:
    """The ``k`` nearest of all shards for every row of ``queries`` (``id``, ``vector``).

    Queries go to the shards in blocks of bounded size.
    """
    spark = index.sparkSession
    blocks = 1 + queries.count() // QUERIES

    def search_block(sent) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for row in b.to_pylist():
                    ids = np.frombuffer(row["ids"], np.int64).reshape(-1, copies)
                    exact = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                    links = np.frombuffer(row["links"], np.int32)
                    g = Graph(exact.astype(np.float32),
                              links.reshape(row["layers"], len(exact), -1), row["entry"])
                    out: list[tuple] = []
                    for own, q in sent.value:
                        if len(q) != row["dim"]:
                            continue
                        near = [n for _, n in g.search(q.astype(np.float32), width)]
                        d = np.sqrt(((exact[near] - q) ** 2).sum(axis=1))
                        found = [(x, i) for x, n in zip(d.tolist(), near)
                                 for i in ids[n].tolist() if i not in (-1, own)]
                        out += [(own, i, x) for x, i in heapq.nsmallest(k, found)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in out], t) for i, t in
                         enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

        return index.mapInArrow(search, "query_id long, vec_id long, score double")

    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r["id"], np.array(r["vector"])) for r in part])
        here = search_block(sent)
        found = here if found is None else found.union(here)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, *, k: int = 10, every: int = 100, width: int = 128,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row whose id is divisible by ``every``.

    Nearness is the Euclidean distance; equal distances go by smaller id. Rows whose
    vector is null, zero or holds a null or non-finite number take no part, and
    vectors are compared with those of their own length. Fewer candidates than ``k``
    are all returned. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = usable(vectors, id_column, vector_column)
    index = build_index(rows, copies=k + 1)
    return search_index(index, rows.where(F.col("id") % every == 0), k=k, width=width, copies=k + 1)
