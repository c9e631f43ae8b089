"""Near-duplicate vectors through navigable small-world graphs, one per shard.

Each shard's vectors form a hierarchy of graphs that a search descends towards its query. Every
vector is looked up in its own shard and those before it, so each pair of shards meets once. Beams
widen until a brute-force audit finds enough links covered: first of slightly changed copies of the
shard's own vectors, so that no shard goes unmeasured, then of some of the queries. The links found join vectors into groups; within a group all
pairs are then compared, in blocks, so that every vector's links are counted exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.graphs import components
from eventlake.llm.components import local_roots
from eventlake.llm.vector_search import finite, matrix
from eventlake.session import ensure_checkpoint_dir

# Vectors of a shard as memory allows: a search takes hardly longer in a larger graph than in a small one.
SHARD, QUERY_BLOCK, GROUP_BLOCK, BATCH = 100_000, 16_384, 2_048, 65_536
# Queries that are compared with a whole shard at once, and bytes of a graph in one row.
COMPARED, PIECE = 64, 1 << 22
DEGREE, BUILD_BEAM, BEAM = 16, 32, 48
# Queries per block that are checked by brute force, and the share of links they must find.
AUDITED, RECALL = 256, 0.95


class Graph:
    """Layers of neighbour lists over unit vectors; a layer holds a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        rng = np.random.default_rng(n)
        order = rng.permutation(n)
        sizes = [n]
        while sizes[-1] > 8 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        self.entry, self.layers = order[:1], []
        for size in reversed(sizes):
            self.layers.append(np.full((n, 2 * DEGREE + 2), -1, np.int32))
            done = min(size, 2 * DEGREE)
            self.connect(order[:done], np.tile(order[:done], (done, 1)))
            while done < size:  # a batch never exceeds the graph it is searched in
                batch = order[done:done + min(done, 2048, size - done)]
                near, _ = self.search(vectors[batch], BUILD_BEAM)
                self.connect(batch, near)
                done += len(batch)
            self.adopt(order[:size])

    def pack(self) -> bytes:
        """The links alone, of each layer only those of the nodes it holds."""
        held = [np.flatnonzero((links >= 0).any(1)) for links in self.layers]
        return pickle.dumps((self.entry, [(nodes, links[nodes]) for nodes, links in zip(held, self.layers)]))

    @classmethod
    def unpack(cls, content: bytes, vectors: np.ndarray) -> Graph:
        graph = cls.__new__(cls)
        graph.vectors, (graph.entry, packed), graph.layers = vectors, pickle.loads(content), []
        for nodes, links in packed:
            graph.layers.append(np.full((len(vectors), 2 * DEGREE + 2), -1, np.int32))
            graph.layers[-1][nodes] = links
        return graph

    def choose(self, nodes: np.ndarray, options: np.ndarray, most: int) -> np.ndarray:
        """Up to `most` neighbours among options (-1: none), nearest first, each nearer to the
        node than to any neighbour chosen before, so that links also lead out of dense groups."""
        options = np.where(options == nodes[:, None], -1, options)
        options.sort(axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        near = np.where(options < 0, -np.inf, np.einsum("nod,nd->no", self.vectors[options], self.vectors[nodes]))
        rank = np.argsort(-near, axis=1)[:, :2 * BUILD_BEAM]
        options, near = np.take_along_axis(options, rank, 1), np.take_along_axis(near, rank, 1)
        around = self.vectors[options]
        between = around @ around.transpose(0, 2, 1)
        kept = np.zeros(options.shape, bool)
        for i in range(options.shape[1]):
            closest = np.where(kept, between[:, i], -np.inf).max(1)
            kept[:, i] = (options[:, i] >= 0) & (near[:, i] > closest) & (kept.sum(1) < most)
        rank = np.argsort(~kept, axis=1, kind="stable")[:, :most]
        chosen = np.full((len(nodes), most), -1, np.int32)
        chosen[:, :rank.shape[1]] = np.where(np.take_along_axis(kept, rank, 1), np.take_along_axis(options, rank, 1), -1)
        return chosen

    def connect(self, nodes: np.ndarray, options: np.ndarray) -> None:
        """Link new nodes to neighbours among their options, and those back to them."""
        links = self.layers[-1]
        chosen = self.choose(nodes, options.astype(np.int32), DEGREE)
        links[nodes, :DEGREE] = chosen
        back = np.column_stack([chosen.reshape(-1), np.repeat(nodes, DEGREE)])
        back = back[back[:, 0] >= 0]
        back = back[np.argsort(back[:, 0], kind="stable")]
        targets, first, count = np.unique(back[:, 0], return_index=True, return_counts=True)
        for start in range(0, len(targets), 1024):
            some = slice(start, start + 1024)
            place = np.arange(min(count[some].max(), 4 * DEGREE))
            new = back[np.minimum(first[some][:, None] + place, len(back) - 1), 1]
            new = np.where(place < count[some][:, None], new, -1)
            links[targets[some], :2 * DEGREE] = self.choose(
                targets[some], np.hstack([links[targets[some]], new.astype(np.int32)]), 2 * DEGREE)

    def adopt(self, nodes: np.ndarray) -> None:
        """Make nodes that no link leads to reachable: their nearest neighbour links to the first
        of them, and that one to the next, in two places kept free for this."""
        links = self.layers[-1]
        lost = nodes[np.bincount(links[links >= 0], minlength=len(links))[nodes] == 0]
        parent = links[lost, 0]
        rank = np.argsort(parent, kind="stable")
        lost, parent = lost[rank], parent[rank]
        first = np.diff(parent, prepend=-2) != 0
        links[parent[first], -2] = lost[first]
        links[lost[:-1][~first[1:]], -1] = lost[1:][~first[1:]]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and cosines of about the `beam` nearest vectors of each query."""
        ids, near = [], []
        step = max(16, (1 << 25) // len(self.vectors))
        for start in range(0, len(queries), step):
            some = queries[start:start + step]
            at = np.tile(self.entry, (len(some), 1))
            for depth, links in enumerate(self.layers):
                at, cosine = self.descend(links, some, at, beam if depth == len(self.layers) - 1 else 4)
            ids.append(at)
            near.append(cosine)
        return np.concatenate(ids), np.concatenate(near)

    def descend(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow one layer's links from the start nodes until the beam holds no unvisited node."""
        n, start = len(queries), start[:, :beam]
        ids = np.full((n, beam), -1, np.int32)
        ids[:, :start.shape[1]] = start
        near = np.where(ids < 0, -np.inf, np.einsum("nbd,nd->nb", self.vectors[ids], queries)).astype(np.float32)
        open_, seen = ids >= 0, np.zeros((n, len(self.vectors) + 1), bool)  # the last column: no node
        seen[np.arange(n)[:, None], ids] = True
        seen[:, -1] = True
        rows, expand = np.arange(n), max(4, beam // 12)  # nodes that are expanded at once
        while (rows := rows[open_[rows].any(1)]).size:
            pick = np.argsort(np.where(open_[rows], -near[rows], np.inf), axis=1)[:, :expand]
            nodes = np.where(np.take_along_axis(open_[rows], pick, 1), np.take_along_axis(ids[rows], pick, 1), -1)
            open_[rows[:, None], pick] = False
            new = np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(len(rows), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows[:, None], new]] = -1
            seen[rows[:, None], new] = True
            cosine = np.where(new < 0, -np.inf, np.einsum("nbd,nd->nb", self.vectors[new], queries[rows])).astype(np.float32)
            ids_, near_ = np.hstack([ids[rows], new]), np.hstack([near[rows], cosine])
            best = np.argpartition(-near_, beam - 1, axis=1)[:, :beam]
            open__ = np.hstack([open_[rows], new >= 0])
            ids[rows], near[rows] = np.take_along_axis(ids_, best, 1), np.take_along_axis(near_, best, 1)
            open_[rows] = np.take_along_axis(open__, best, 1)
        return ids, near


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_to(exact: np.ndarray, queries: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Which vectors of a shard each query links with, a few queries at a time."""
    for start in range(0, len(queries), COMPARED):
        yield queries[start:start + COMPARED] @ exact.T >= threshold


def measured_beam(graph: Graph, exact: np.ndarray, threshold: float) -> int:
    """The beam with which changed copies of a graph's own vectors, about as far from them as a link
    may reach, find enough of the vectors they link with."""
    rng = np.random.default_rng(1)
    copied = exact[rng.permutation(len(exact))[:AUDITED]]
    noise = rng.normal(size=copied.shape)
    noise = unit(noise - (noise * copied).sum(1, keepdims=True) * copied + 1e-12)
    near = (1 + threshold) / 2
    copies = unit(near * copied + np.sqrt(1 - near**2) * noise)
    linked = np.concatenate([some.sum(1) for some in links_to(exact, copies, threshold)])
    beam = BEAM
    while beam < len(exact):
        few = linked <= beam // 2  # vectors with more links fill the beam and are compared with all others
        found, cosine = graph.search(copies[few].astype(np.float32), beam)
        if ((cosine >= threshold - 1e-6) & (found >= 0)).sum() >= RECALL * linked[few].sum():
            break
        beam *= 2
    return beam


def crowded_links(ids: np.ndarray, exact: np.ndarray, asked: np.ndarray, queries: np.ndarray, threshold: float) -> list[tuple]:
    """What vectors in large groups connect, found by comparing them with the whole shard.

    Each vector of the shard is tied to one query that it links with, and queries that share such a
    vector to each other, so a group of any size takes no more memory than the shard.
    """
    connections, size = [], 0
    for i, linked in enumerate(links_to(exact, queries, threshold)):
        some = asked[i * COMPARED:][:len(linked)]
        b = np.flatnonzero(linked.any(0))
        reached = linked[:, b]
        first, second = np.nonzero(reached.astype(np.float32) @ reached.T.astype(np.float32))
        connections.append(local_roots(np.concatenate([some[reached.argmax(0)], some[first]]), np.concatenate([ids[b], some[second]])))
        size += len(connections[-1][0])
        if size > 8 * len(ids):
            connections = [local_roots(*map(np.concatenate, zip(*connections)))]
            size = len(connections[0][0])
    return connections


def connected(graph: Graph, ids: np.ndarray, exact: np.ndarray, asked: np.ndarray, queries: np.ndarray,
              threshold: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (by id) that links between queries and a shard connect, and the smallest id each
    reaches. Cosines are verified in double precision."""
    audited = np.random.default_rng(0).permutation(len(queries))[:AUDITED]
    row, column = np.nonzero(np.concatenate(list(links_to(exact, queries[audited], threshold))))
    true = asked[audited[row]], ids[column]
    other = true[0] != true[1]
    true = true[0][other], true[1][other]
    while True:
        found, near = graph.search(queries.astype(np.float32), min(beam, len(exact)))
        a, column = np.nonzero((near >= threshold - 1e-4) & (found >= 0))
        b = found[a, column]
        cosine = [np.einsum("nd,nd->n", queries[a[i:i + BATCH]], exact[b[i:i + BATCH]]) for i in range(0, len(a), BATCH)]
        linked = (np.concatenate([*cosine, np.empty(0)]) >= threshold) & (asked[a] != ids[b])
        # A beam full of links may have left out others.
        full = (near >= threshold - 1e-4).all(1)
        links = [(asked[a[linked]], ids[b[linked]]), *crowded_links(ids, exact, asked[full], queries[full], threshold)]
        node, root = local_roots(*map(np.concatenate, zip(*links)))
        if beam >= len(exact) or not len(true[0]):
            return node, root
        if len(node):
            at = [np.minimum(np.searchsorted(node, side), len(node) - 1) for side in true]
            covered = (node[at[0]] == true[0]) & (node[at[1]] == true[1]) & (root[at[0]] == root[at[1]])
            if covered.mean() >= RECALL:
                return node, root
        beam *= 2


def build(shard: pa.Table, threshold: float, kind: type) -> pa.Table:
    """The graph of one shard, its vectors and its measured beam, cut into rows of bounded size."""
    given = matrix(shard["v"], kind)
    vectors = unit(given.astype(np.float64))
    graph = Graph(vectors.astype(np.float32))
    content = pickle.dumps((shard["id"].to_numpy(), given, graph.pack(), measured_beam(graph, vectors, threshold)))
    pieces = [content[start:start + PIECE] for start in range(0, len(content), PIECE)]
    return pa.table({"s": pa.array([shard["s"][0].as_py()] * len(pieces), pa.int32()),
                     "piece": pa.array(range(len(pieces)), pa.int32()), "graph": pa.array(pieces, pa.binary())})


def look_up(graphs: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    """Search a set of vectors in one shard's graph, a block of them at a time."""
    found = [(np.empty(0, np.int64),) * 2]
    if len(graphs) and len(queries):
        ids, given, links, beam = pickle.loads(b"".join(graphs.sort_by("piece")["graph"].to_pylist()))
        exact = unit(given.astype(np.float64))
        graph = Graph.unpack(links, exact.astype(np.float32))
        for start in range(0, len(queries), QUERY_BLOCK):
            some = queries.slice(start, QUERY_BLOCK)
            found.append(connected(graph, ids, exact, some["id"].to_numpy(), unit(matrix(some["v"], np.float64)), threshold, beam))
    node, root = map(np.concatenate, zip(*found))
    return pa.table({"a": pa.array(node, pa.int64()), "b": pa.array(root, pa.int64())})


def count_links(cell: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks of a group (or within one) by vector, equal vectors included."""
    ids, copies, part = cell["id"].to_numpy(), cell["n"].to_numpy(), cell["part"].to_numpy()
    i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
    vectors = unit(matrix(cell["v"], np.float64))
    a, b = part == i, part == j
    linked = vectors[a] @ vectors[b].T >= threshold
    if i == j:
        np.fill_diagonal(linked, False)
        found = [(ids[a], linked @ copies[b])]
    else:
        found = [(ids[a], linked @ copies[b]), (ids[b], copies[a] @ linked)]
    return pa.table({"id": np.concatenate([f[0] for f in found]), "links": np.concatenate([f[1] for f in found]).astype(np.int64)})


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector: how many others reach the
    threshold's cosine with it, and the smallest id reachable over such links.

    Equal vectors are looked up once and link with each other. A null or zero vector, or one with
    null or non-finite components, links with nothing; so does one whose id is null. Rows that
    repeat an id count as vectors of their own with the same id.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    v = F.col("v")
    fit = F.col("id").isNotNull() & finite(v) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")).withColumn("fit", F.coalesce(fit, F.lit(False)))
    key = F.struct(F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), "v").alias("y"))
    rows = rows.withColumn("key", F.when(F.col("fit"), key))
    classes = rows.where("fit").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v")).checkpoint()
    size = classes.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    # With few shards, each is looked up in blocks, so that many tasks have work; with many, at once,
    # so that graphs are copied no more often than pairs of shards need.
    shards = -(-size.n // SHARD) or 1
    blocks = -(-size.n // (QUERY_BLOCK * shards**2)) or 1
    single = isinstance(vectors.schema[vector].dataType.elementType, T.FloatType)
    kind, name = (np.float32, "float") if single else (np.float64, "double")
    padded = F.transform(F.sequence(F.lit(0), F.lit(max(size.width or 1, 1) - 1)), lambda i: F.coalesce(F.get("v", i), F.lit(0)).cast(name))
    classes = classes.select("key", "id", "n", padded.alias("v"))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def own(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(parts)).cast("int")

    graphs = classes.select("id", "v", own(shards, 1).alias("s")).groupBy("s").applyInArrow(
        lambda shard: build(shard, threshold, kind), "s int, piece int, graph binary").checkpoint()
    left = graphs.withColumn("t", F.explode(F.sequence("s", F.lit(shards - 1)))).withColumn("b", every(blocks)).groupBy("s", "t", "b")
    right = classes.select("id", "v", own(shards, 1).alias("t"), own(blocks, 2).alias("b")).withColumn(
        "s", F.explode(F.sequence(F.lit(0), "t"))).groupBy("s", "t", "b")
    found = left.cogroup(right).applyInArrow(lambda g, q: look_up(g, q, threshold), "a long, b long")
    groups = components(found)

    # Groups are cut into blocks, and each pair of blocks is one task's work.
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("parts"))
    members = classes.join(groups, F.col("id") == F.col("node")).join(parts, "component").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    pairs = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "id", "n", "v", "part")
    links = pairs.groupBy("component", "i", "j").applyInArrow(lambda c: count_links(c, threshold), "id long, links long")
    totals = classes.select("key", "id", "n").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups, F.col("id") == F.col("node"), "left").select(
        F.col("key").alias("k"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(totals, F.col("key") == F.col("k"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
