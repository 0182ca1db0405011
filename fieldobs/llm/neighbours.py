"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard, shard results merged."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldobs.llm.streams import grouped
from fieldobs.session import ship_package, work_path

# Rows of a shard on average: one task holds one shard. Fewer, larger shards mean fewer searches for each query.
SHARD_ROWS = 8_192
# Links of a node; each layer above the lowest holds this fraction of the nodes below it.
LINKS = 32
LAYER_SHRINK = 16
# How many of the best nodes found so far a search keeps, when a node is linked and when a query is answered.
BUILD_BEAM = 96
QUERY_BEAM = 160
_BLOCK = 512


def layer_sizes(n: int) -> list[int]:
    """Nodes in each layer, the highest first: node i is in a layer if i is below its size."""
    sizes = [n]
    while sizes[-1] > 2 * LAYER_SHRINK:
        sizes.append(-(-sizes[-1] // LAYER_SHRINK))
    return sizes[::-1]


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int):
    """The ``beam`` best nodes that each query reaches from its start node, and their inner products, best first.

    All queries walk at once: in each step every query opens its best node not opened yet and looks at that node's
    links, until all nodes it keeps are opened. Missing nodes are -1.
    """
    rows = np.arange(len(queries))
    found = np.full((len(queries), beam), -1, np.int32)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes the missing links, which are -1
    seen[:, -1] = True
    found[:, 0], score[:, 0], opened[:, 0] = starts, np.einsum("qd,qd->q", vectors[starts], queries), False
    seen[rows, starts] = True
    while len(rows):
        best = np.where(opened[rows], -np.inf, score[rows]).argmax(axis=1)
        left = ~opened[rows, best]
        rows, best = rows[left], best[left]
        opened[rows, best] = True
        near = links[found[rows, best]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        at = np.nonzero(new)
        products = np.full(near.shape, -np.inf, np.float32)
        products[at] = np.einsum("nd,nd->n", vectors[near[at]], queries[rows[at[0]]])
        scores = np.concatenate([score[rows], products], axis=1)
        kept = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        score[rows] = np.take_along_axis(scores, kept, axis=1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], np.where(new, near, -1)], axis=1), kept, axis=1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], ~new], axis=1), kept, axis=1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)


def _spread_links(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, width: int) -> np.ndarray:
    """Choose ``width`` links among each row's candidates (best first): those nearer to the node than to any chosen one.

    Links so point in different directions. Room that is left goes to the best of the others.
    """
    among = vectors[near]
    among = np.matmul(among, among.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        covered = (chosen & (among[:, i] > score[:, i, None])).any(axis=1)
        chosen[:, i] = ~covered & (near[:, i] >= 0) & (chosen.sum(axis=1) < width)
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :width]
    links = np.take_along_axis(near, order, axis=1)
    return np.pad(links, ((0, 0), (0, width - links.shape[1])), constant_values=-1)


def _add_links(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
    """Set the links of new ``nodes`` and link back to them; a node with too many links chooses again."""
    links[nodes, : near.shape[1]] = near
    source, target = np.repeat(nodes, near.shape[1]), near.ravel()
    source, target = source[target >= 0], target[target >= 0]
    ends = np.unique(target)
    source = np.concatenate([source, links[ends].ravel()])
    target = np.concatenate([target, np.repeat(ends, links.shape[1])])
    source, target = source[source >= 0], target[source >= 0]
    source, target = np.unique(np.stack([target, source]), axis=1)[::-1]
    score = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-score, target))
    source, target, score = source[order], target[order], score[order]
    first = np.searchsorted(target, ends)
    rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    width = 2 * links.shape[1]
    kept = rank < width
    row = np.searchsorted(ends, target[kept])
    candidates = np.full((len(ends), width), -1, np.int32)
    scores = np.full((len(ends), width), -np.inf, np.float32)
    candidates[row, rank[kept]], scores[row, rank[kept]] = source[kept], score[kept]
    for i in range(0, len(ends), _BLOCK):
        part = slice(i, i + _BLOCK)
        links[ends[part]] = _spread_links(vectors, candidates[part], scores[part], links.shape[1])


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The node nearest to each query in the lowest of ``layers``, found from the highest down."""
    starts = np.zeros(len(queries), np.int32)
    for links in layers:
        starts = beam_search(vectors, links, queries, starts, 4)[0][:, 0]
    return starts


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of every layer, the highest first, each an array of one row of node numbers per node.

    Nodes are added in order, so that each layer is the graph as it stood when its last node was added. A block of new
    nodes searches the graph so far, and also compares its own nodes.
    """
    links = np.full((len(vectors), LINKS), -1, np.int32)
    layers: list[np.ndarray] = []
    done = 0
    for size in layer_sizes(len(vectors)):
        while done < size:
            nodes = np.arange(done, min(size, max(2 * done, LAYER_SHRINK), done + _BLOCK))
            new = vectors[nodes]
            own = new @ new.T
            np.fill_diagonal(own, -np.inf)
            near = np.argsort(-own, axis=1)[:, : BUILD_BEAM // 2]
            score = np.take_along_axis(own, near, axis=1)
            near = np.where(np.isfinite(score), nodes[near], -1)
            if done:
                before, scores = beam_search(vectors, links[:done], new, descend(vectors, layers, new), BUILD_BEAM)
                near, score = np.concatenate([before, near], axis=1), np.concatenate([scores, score], axis=1)
                order = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_BEAM]
                near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
            _add_links(vectors, links, nodes, _spread_links(vectors, near, score, LINKS // 2))
            done = int(nodes[-1]) + 1
        layers.append(links[:size].copy())
    return layers


def _reduced(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more entry that makes all of them equally long, so that the largest inner product with a query
    (whose last entry is 0) belongs to the nearest vector."""
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype(np.float32)


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray | pa.Array]:
    table = pa.Table.from_batches(list(batches))
    return [table.column(name).combine_chunks() for name in names]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the graph of every shard; equal vectors share a node, whose links stand in its first row."""
    for shard, parts in grouped(batches):
        for _, rows in parts:
            ids, column = _rows(rows, "vec_id", "vector")
            once = np.flatnonzero(np.diff(ids.to_numpy(), prepend=ids[0].as_py() - 1))  # an id's first row stands for it
            ids, column = ids.take(pa.array(once)), column.take(pa.array(once))
            vectors = np.ascontiguousarray(_matrix(column))
            bits = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
            _, first, node = np.unique(bits, return_index=True, return_inverse=True)
            place = np.random.default_rng(shard).permutation(len(first))
            first, node = first[np.argsort(place)], place[node]
            layers = build_layers(_reduced(vectors[first]))
            links: list[np.ndarray | None] = [None] * len(ids)
            for i, row in enumerate(first.tolist()):
                links[row] = np.concatenate([layer[i] for layer in reversed(layers) if i < len(layer)])
            columns = [np.full(len(ids), shard, np.int32), node.astype(np.int32), ids, column, pa.array(links, pa.list_(pa.int32()))]
            whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "node", "vec_id", "vector", "links"])
            yield from (whole.slice(i, _BLOCK) for i in range(0, len(ids), _BLOCK))


class ShardGraph:
    """One shard of a stored index, ready to be searched for the ``k`` best rows of a query."""

    def __init__(self, batches: Iterator[pa.RecordBatch], k: int):
        node, ids, column, links = _rows(batches, "node", "vec_id", "vector", "links")
        node, ids = node.to_numpy(), ids.to_numpy()
        first = np.flatnonzero(links.is_valid().to_numpy(zero_copy_only=False))
        first = first[np.argsort(node[first])]
        self.vectors = _matrix(column.take(pa.array(first)))
        self.reduced = _reduced(self.vectors)
        links = links.take(pa.array(first))
        flat = links.flatten().to_numpy().reshape(-1, LINKS)
        starts = links.offsets.to_numpy()[:-1] // LINKS
        sizes = layer_sizes(len(first))
        self.layers = [flat[starts[:size] + depth] for depth, size in zip(reversed(range(len(sizes))), sizes)]
        # The lowest ids of each node: a query needs k of them, and one more if its own row is among them.
        order = np.lexsort((ids, node))
        rank = np.arange(len(ids)) - np.searchsorted(node[order], node[order])
        self.ids = np.full((len(first), min(k + 1, int(rank.max()) + 1)), -1, np.int64)
        kept = rank < self.ids.shape[1]
        self.ids[node[order][kept], rank[kept]] = ids[order][kept]
        self.held = np.zeros(self.ids.shape, bool)
        self.held[node[order][kept], rank[kept]] = True
        self.k = k

    def search(self, own: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, found id and exact inner product of the best rows for each query, its own row left out."""
        reduced = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        starts = descend(self.reduced, self.layers[:-1], reduced)
        found, _ = beam_search(self.reduced, self.layers[-1], reduced, starts, max(beam, 2 * self.k))
        wide = self.vectors[found].astype(np.float64)
        score = np.where(found < 0, -np.inf, np.einsum("qnd,qd->qn", wide, queries.astype(np.float64)))
        best = np.lexsort((self.ids[found, 0], -score), axis=1)[:, : self.k + 1]
        found, score = np.take_along_axis(found, best, axis=1), np.take_along_axis(score, best, axis=1)
        ids = self.ids[found]
        real = self.held[found] & (found >= 0)[:, :, None] & (ids != own[:, None, None])
        score = np.where(real, score[:, :, None], -np.inf).reshape(len(own), -1)
        ids = ids.reshape(len(own), -1)
        best = np.lexsort((ids, -score), axis=1)[:, : self.k]
        ids, score = np.take_along_axis(ids, best, axis=1), np.take_along_axis(score, best, axis=1)
        real = np.isfinite(score)
        return np.repeat(own, real.sum(axis=1)), ids[real], score[real]


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each shard, in a stream where its index rows come first."""
    for _, parts in grouped(batches):
        graph = None
        for part, rows in parts:
            if part == 0:
                graph = ShardGraph(rows, k)
                continue
            for batch in rows if graph else ():
                own, queries = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
                for i in range(0, len(own), _BLOCK):
                    found = graph.search(own[i : i + _BLOCK], queries[i : i + _BLOCK], beam)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are rows without an id and vectors that are NULL, empty or zero, hold a NULL or non-finite entry, or differ
    in length from most others.
    """
    v = F.col(column)
    real = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = table.filter(F.col("vec_id").isNotNull() & real).select("vec_id", v.alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (usual["length"] if usual else 0))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A searchable index of ``vectors`` (``vec_id``, ``vector``), stored in the shared work folder.

    Rows are dealt to shards by their id. A row has its ``shard``, its ``node`` in the shard's graph, and, in one row of
    each node, ``links``: the node's links in every layer it belongs to, the lowest first, as one flat array. Equal vectors
    share a node. An id that occurs more than once stands for its smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("part"), "vec_id", "vector")
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "vec_id", "vector")
    item = vectors.schema["vector"].dataType.simpleString()
    path = work_path(spark, "neighbour-index")
    schema = f"shard int, node int, vec_id long, vector {item}, links array<int>"
    dealt.mapInArrow(_index_shards, schema).write.parquet(path)
    return spark.read.parquet(path)


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = QUERY_BEAM) -> DataFrame:
    """The ``k`` best rows of ``index`` for each row of ``queries`` (``vec_id``, ``vector``), by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product of the original vectors; ties go
    to the smaller id. A query's own id is passed over. Every query goes to every shard, whose ``k`` best are merged; the
    search within a shard is approximate, better and slower with a larger ``beam``.
    """
    ship_package(index.sparkSession)
    shards = [r[0] for r in index.select("shard").distinct().collect()]  # one number per shard
    once = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = once.select(F.explode(F.lit(shards).cast("array<int>")).alias("shard"), F.lit(1).alias("part"), "vec_id", "vector")
    graphs = index.select("shard", F.lit(0).alias("part"), "vec_id", "vector", "node", "links")
    both = graphs.unionByName(asked, allowMissingColumns=True).repartition(max(1, len(shards)), "shard")
    both = both.sortWithinPartitions("shard", "part")
    found = both.mapInArrow(partial(_search_shards, k=k, beam=beam), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
