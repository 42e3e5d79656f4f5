"""Approximate nearest neighbours by one navigable small-world graph per shard.

Equal vectors are one node: a search for k rows needs only the k + 1 smallest
ids among them. Nodes are dealt into shards by a hash of the vector. A shard's
graph is a set of flat neighbour arrays, one per level, built once and stored as
one row. Searches descend the levels greedily, then widen a beam on the lowest
one, many queries at a time. Shard results are merged by exact distance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.sources.workspace import work_root

LINKS = 16
BEAM = 320
# Larger shards take fewer searches, but a beam finds less in them.
SHARD_ROWS = 20_000
QUERY_ROWS = 50_000
LARGE = 1e12
MOST = {np.float32: 1e15, np.float64: 1e150}
_GRAPH = "shard int, width int, vectors binary, links binary, ids binary, counts binary"


def _nearest(found: np.ndarray, distances: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` nearest distinct nodes of each row, nearest first; -1 is no node."""
    order = np.lexsort((distances, found))
    found, distances = np.take_along_axis(found, order, 1), np.take_along_axis(distances, order, 1)
    distances[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
    distances[found < 0] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")[:, :size]
    found, distances = np.take_along_axis(found, order, 1), np.take_along_axis(distances, order, 1)
    return np.where(np.isinf(distances), -1, found), distances


class SmallWorld:
    """A hierarchical navigable small-world graph over the rows of ``x``; ``links`` are its levels, if built before."""

    def __init__(self, x: np.ndarray, links: np.ndarray | None = None):
        self.x = x
        n = len(x)
        # Nodes are in random order, so the first n / LINKS**level of them are the members of a level.
        self.sizes = [max(1, n // LINKS**k) for k in range(max(1, math.ceil(math.log(max(n, 2), LINKS))))]
        if links is not None:
            self.levels = np.split(links.reshape(-1, 2 * LINKS), np.cumsum(self.sizes)[:-1])
            return
        self.levels = [np.full((size, 2 * LINKS), -1, np.int32) for size in self.sizes]
        done = min(n, 4 * LINKS)
        self._insert(0, done)
        while done < n:
            more = min(n, 2 * done, done + 2048)
            self._insert(done, more)
            done = more

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        gap = self.x[nodes] - queries[:, None, :]
        return np.where(nodes < 0, np.inf, np.einsum("qnd,qnd->qn", gap, gap))

    def _insert(self, start: int, end: int) -> None:
        """Link nodes start..end with their nearest among all nodes up to end."""
        for level, links in enumerate(self.levels):
            stop = min(end, self.sizes[level])
            if stop <= start:
                break
            new = self.x[start:stop]
            # Among the new nodes by plain distances, among the older ones by a search of the graph.
            square = np.einsum("nd,nd->n", new, new)
            for low in range(0, len(new), 512):
                part = new[low : low + 512]
                plain = square[low : low + 512, None] + square - 2 * part @ new.T
                plain[np.arange(len(part)), low + np.arange(len(part))] = np.inf
                size = min(2 * LINKS, len(new))
                near = np.argpartition(plain, size - 1, axis=1)[:, :size]
                near = np.where(np.isinf(np.take_along_axis(plain, near, 1)), -1, near + start)
                if start:
                    near = np.concatenate([near, self.search(part, 2 * LINKS, level, start)[0]], axis=1)
                self._link(links, np.arange(start + low, start + low + len(part)), near)

    def _link(self, links: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
        near = self._spread(nodes, near, LINKS)
        links[nodes, :LINKS] = near
        backward, forward = np.repeat(nodes, near.shape[1]), near.ravel()
        backward, forward = backward[forward >= 0], forward[forward >= 0]
        order = np.argsort(forward, kind="stable")
        backward, forward = backward[order], forward[order]
        heads = np.flatnonzero(np.diff(forward, prepend=-1))
        counts = np.diff(np.append(heads, len(forward)))
        rank = np.arange(len(forward)) - np.repeat(heads, counts)
        asked = np.full((len(heads), int(counts.max(initial=0))), -1, np.int64)
        asked[np.repeat(np.arange(len(heads)), counts), rank] = backward
        touched = forward[heads]
        for low in range(0, len(touched), 2048):
            some = touched[low : low + 2048]
            links[some] = self._spread(some, np.concatenate([links[some], asked[low : low + 2048]], axis=1), 2 * LINKS)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
        """Up to ``size`` neighbours: first those nearer to the node than to a chosen one, then the nearest others."""
        near, far = _nearest(near.astype(np.int64), self._distances(self.x[nodes], near), 3 * LINKS)
        vectors = self.x[near]
        square = np.einsum("nkd,nkd->nk", vectors, vectors)
        between = square[:, :, None] + square[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = ((between[:, k, :k] < far[:, k, None]) & chosen[:, :k]).any(axis=1)
            chosen[:, k] = (near[:, k] >= 0) & ~hidden
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :size]
        out = np.take_along_axis(near, order, 1)
        return np.pad(out, ((0, 0), (0, size - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, size: int, lowest: int = 0, below: int | None = None,
               ) -> tuple[np.ndarray, np.ndarray]:
        """The nodes found nearest to each query (-1: none), with squared distances."""
        found = np.zeros((len(queries), 1), np.int64)
        distances = self._distances(queries, found)
        for level in range(len(self.levels) - 1, lowest - 1, -1):
            beam = size if level == lowest else 4
            found, distances = self._widen(self.levels[level], queries, found, distances, beam)
        return found, distances

    def _widen(self, links, queries, found, distances, beam):
        """Follow the links of the nearest unvisited nodes until all within the beam are visited."""
        done = np.zeros((len(queries), len(self.x)), bool)
        active = np.arange(len(queries))
        found = np.pad(found, ((0, 0), (0, max(0, beam - found.shape[1]))), constant_values=-1)[:, :beam]
        distances = np.pad(distances, ((0, 0), (0, max(0, beam - distances.shape[1]))), constant_values=np.inf)[:, :beam]
        while len(active):
            nodes = found[active]
            fresh = (nodes >= 0) & ~done[active[:, None], nodes]
            going = fresh.any(axis=1)
            active, nodes, fresh = active[going], nodes[going], fresh[going]
            if not len(active):
                break
            # The nearest four unvisited nodes of each query.
            first = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            pick = np.where(np.take_along_axis(fresh, first, 1), np.take_along_axis(nodes, first, 1), -1)
            rows, places = np.nonzero(pick >= 0)
            done[active[rows], pick[rows, places]] = True
            near = np.where(pick[:, :, None] >= 0, links[pick], -1).reshape(len(active), -1).astype(np.int64)
            near = np.where((near >= 0) & done[active[:, None], near], -1, near)
            far = self._distances(queries[active], near)
            found[active], distances[active] = _nearest(
                np.concatenate([nodes, near], axis=1), np.concatenate([distances[active], far], axis=1), beam)
        return found, distances


def _scaled(exact: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors to search among, and what they were divided by.

    Single precision holds usual vectors; large ones keep double, scaled so that their squares are finite.
    """
    largest = np.abs(exact).max()
    scale = 2.0 ** max(0, int(np.log2(largest)) - 400)
    return (exact / scale).astype(np.float32 if largest < LARGE else np.float64), scale


def _build(nodes: pa.Table) -> pa.Table:
    """One shard's graph as a row of flat arrays."""
    order = np.random.default_rng(7).permutation(nodes.num_rows)
    exact = np.array(nodes["vector"].to_pylist())[order]
    ids = nodes["ids"].take(pa.array(order)).to_pylist()
    links = np.concatenate(SmallWorld(_scaled(exact)[0]).levels)
    flat = {"vectors": exact, "links": links, "ids": np.array([i for own in ids for i in own], np.int64),
            "counts": np.array([len(own) for own in ids], np.int64)}
    return pa.table({"shard": nodes["shard"][:1], "width": nodes["width"][:1],
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in flat.items()}})


def _search_shard(k: int):
    def search(graphs: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if graphs.num_rows and queries.num_rows:
            read = lambda name, kind: np.frombuffer(graphs[name][0].as_py(), kind)
            counts, owners = read("counts", np.int64), read("ids", np.int64)
            ids = np.split(owners, np.cumsum(counts)[:-1])
            exact = read("vectors", np.float64).reshape(len(counts), -1)
            x, scale = _scaled(exact)
            graph = SmallWorld(x, read("links", np.int32))
            names = queries["query_id"].to_pylist()
            wanted = np.array(queries["vector"].to_pylist())
            for low in range(0, len(names), 512):
                # A query beyond the shard's own scale stands at its edge.
                most = MOST[x.dtype.type]
                asked = np.clip(wanted[low : low + 512] / scale, -most, most)
                found, _ = graph.search(asked.astype(x.dtype), BEAM)
                for name, vector, near in zip(names[low : low + 512], wanted[low : low + 512], found):
                    near = near[near >= 0]
                    shrink = max(scale, 2.0 ** max(0, int(np.log2(np.abs(vector).max())) - 400))
                    far = np.sqrt(((exact[near] / shrink - vector / shrink) ** 2).sum(axis=1)) * shrink
                    best = sorted((d, i) for d, node in zip(far.tolist(), near) for i in ids[node].tolist() if i != name)[:k]
                    out[0].extend([name] * len(best))
                    out[1].extend(i for _, i in best)
                    out[2].extend(d for d, _ in best)
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows found nearest to each query by Euclidean distance, the query's own row apart.

    Returns (query_id, rank, vec_id, score), rank from 1, ties to the smaller
    id. Vectors that are null, empty, all zero or have null or non-finite parts
    take no part, on either side. Vectors of another length than the query's are
    not compared with it. Queries are searched in blocks of
    ``QUERY_ROWS``, each block in every shard's stored graph.
    """
    work_root(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        wide = F.transform(vector_col, lambda v: v.cast("double"))
        good = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        # Adding zero turns -0.0 into 0.0, so that equal vectors are equal bit by bit.
        return (table.select(F.col(id_col).cast("long").alias("id"), F.transform(wide, lambda v: v + 0.0).alias("vector"))
                .where(F.col("id").isNotNull() & good & F.exists("vector", lambda v: v != 0)))

    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (usable(vectors).withColumn("place", same).where(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))).checkpoint()
    asked = usable(queries).select(F.col("id").alias("query_id"), "vector").checkpoint()
    shards = max(1, math.ceil(nodes.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("vector").alias("width")
    graphs = (nodes.select("vector", "ids", F.pmod(F.hash("vector"), F.lit(shards)).alias("shard"), width)
              .groupBy("shard", "width").applyInArrow(_build, _GRAPH).checkpoint())
    left = graphs.select("*", every(blocks).alias("block"))
    right = asked.select("query_id", "vector", F.pmod(F.hash("query_id"), F.lit(blocks)).alias("block"),
                         every(shards).alias("shard"), width)
    keys = ["shard", "block", "width"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search_shard(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
