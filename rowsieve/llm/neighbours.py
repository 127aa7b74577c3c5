"""Approximate nearest neighbours by inner product, through a neighbour graph.

The graph starts from groups of vectors on the same side of random planes and is
improved by joins: the neighbours of each vector are introduced to each other, and
all keep the best they have met. Queries then walk the graph greedily. A further
coordinate gives all vectors the same length, so that near ones in the graph also
have the largest inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.staging import stage

SHARD = 12_288  # vectors in one graph
QUERIES = 500  # searched together
CHUNK = 256
GRAPH = "id long, shard long, near array<long>, close array<float>"


def _lists(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def valid(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, one of them other than 0."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _introduce(width: int, most: int) -> Callable:
    """For each list of vectors, the closest others of each member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            ends, members = lists.offsets.to_numpy(), lists.flatten()
            ids = members.field("id").to_numpy()
            vectors = _lists(members.field("vector"), width, np.float16).astype(np.float32)
            out: list[tuple[np.ndarray, ...]] = []
            for k, (a, b) in enumerate(zip(ends - ends[0], ends[1:] - ends[0], strict=False)):
                for at in range(a, b, CHUNK):
                    to = min(b, at + CHUNK)
                    close = vectors[at:to] @ vectors[at:to].T
                    np.fill_diagonal(close, -np.inf)
                    keep = min(most, to - at - 1)
                    if keep > 0:
                        near = np.argpartition(-close, keep - 1, axis=1)[:, :keep]
                        out.append((ids[at:to], np.full(to - at, batch["shard"][k].as_py()), np.full(to - at, keep), ids[at:to][near].ravel(), np.take_along_axis(close, near, axis=1).ravel()))
            if out:
                own, shard, sizes, near, close = (np.concatenate(x) for x in zip(*out, strict=True))
                cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(shard), pa.ListArray.from_arrays(cuts, pa.array(near)), pa.ListArray.from_arrays(cuts, pa.array(close.astype(np.float32)))], ["id", "shard", "near", "close"])

    return run


def _merge(most: int) -> Callable:
    """Of each vector's lists, the ``most`` closest distinct ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            lists = batch["near"].flatten()
            sizes = np.diff(np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])[batch["near"].offsets.to_numpy() - batch["near"].offsets[0].as_py()])
            row, ids, close = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), batch["close"].flatten().flatten().to_numpy()
            order = np.lexsort((ids, row))
            order = order[np.concatenate([[True], (ids[order][1:] != ids[order][:-1]) | (row[order][1:] != row[order][:-1])])] if len(order) else order
            order = order[np.lexsort((-close[order], row[order]))]
            row = row[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < most
            cuts = pa.array(np.searchsorted(row[keep], np.arange(len(sizes) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["shard"], pa.ListArray.from_arrays(cuts, pa.array(ids[order][keep])), pa.ListArray.from_arrays(cuts, pa.array(close[order][keep]))], ["id", "shard", "near", "close"])

    return run


def _merged(found: DataFrame, most: int) -> DataFrame:
    lists = found.groupBy("id", "shard").agg(F.collect_list("near").alias("near"), F.collect_list("close").alias("close"))
    return lists.mapInArrow(_merge(most), GRAPH)


def build_graph(vectors: DataFrame, width: int, degree: int = 20, trees: int = 6, rounds: int = 4) -> DataFrame:
    """Neighbour lists (id, shard, near, close) for ``vectors`` (id, shard, vector as 16-bit floats)."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(5).normal(size=(width, trees * 12)).astype(np.float32)
        for batch in batches:
            side = (_lists(batch["vector"], width, np.float16).astype(np.float32) @ planes > 0).reshape(-1, trees, 12)
            code = side @ (1 << np.arange(12))
            for t in range(trees):
                yield pa.RecordBatch.from_arrays([batch["id"], batch["shard"], batch["vector"], pa.array(np.full(batch.num_rows, t)), pa.array(code[:, t].astype(np.int64))], ["id", "shard", "vector", "tree", "code"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours in the order of codes, 256 at a time."""
        for batch in batches:
            group = batch["shard"].to_numpy() * trees + batch["tree"].to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if batch.num_rows else np.array([0])
            members = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.StructArray.from_arrays([batch["id"], batch["vector"]], ["id", "vector"]))
            yield from _introduce(width, degree)(iter([pa.RecordBatch.from_arrays([batch["shard"].take(pa.array(edges[:-1])), members], ["shard", "members"])]))

    ordered = vectors.mapInArrow(sides, "id long, shard long, vector binary, tree long, code long").repartitionByRange("shard", "tree", "code", "id").sortWithinPartitions("shard", "tree", "code", "id")
    graph = stage(_merged(ordered.mapInArrow(chunks, GRAPH), degree), "graph")
    for _ in range(rounds):
        met = both_ways(graph, degree).join(vectors.select(F.col("id").alias("other"), "vector"), "other")
        lists = met.groupBy("id", "shard").agg(F.collect_list(F.struct(F.col("other").alias("id"), "vector")).alias("members")).select("shard", "members")
        graph = stage(_merged(lists.mapInArrow(_introduce(width, degree // 2), GRAPH).unionByName(graph), degree), "graph")
    return graph


def both_ways(graph: DataFrame, degree: int) -> DataFrame:
    """Each vector with its neighbours, and with up to ``degree`` of those whose neighbour it is."""
    out = graph.select("id", "shard", F.explode("near").alias("other"))
    back = out.select(F.col("other").alias("id"), "shard", F.col("id").alias("other"))
    nth = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("other")))
    return out.unionByName(back.withColumn("nth", nth).where(F.col("nth") <= degree).drop("nth")).distinct()


def walk(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int = 160, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search: (places, products) of the best ``beam`` vectors that each query met.

    graph: places of each vector's neighbours, filled up with its own. Each step
    visits the neighbours of the ``step`` best ones not yet left.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors)), dtype=bool)
    place = np.tile(start, (n, 1))
    seen[rows, place] = True
    product, left = queries @ vectors[start].T, np.zeros(place.shape, dtype=bool)
    while True:
        open_ = np.where(left, -np.inf, product)
        pick = np.argsort(-open_, axis=1)[:, :step]
        live = np.take_along_axis(open_, pick, axis=1) > -np.inf
        if not live.any():
            return place, product
        np.put_along_axis(left, pick, True, axis=1)
        new = np.sort(graph[np.take_along_axis(place, pick, axis=1)].reshape(n, -1), axis=1)
        fresh = ~seen[rows, new] & np.repeat(live.any(axis=1)[:, None], new.shape[1], axis=1)
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        value = np.where(fresh, np.einsum("qd,qkd->qk", queries, vectors[new]), -np.inf).astype(np.float32)
        place, product, left = np.concatenate([place, new], axis=1), np.concatenate([product, value], axis=1), np.concatenate([left, ~fresh], axis=1)
        best = np.argsort(-product, axis=1, kind="stable")[:, :beam]
        place, product, left = (np.take_along_axis(x, best, axis=1) for x in (place, product, left))


def nearest(vectors: DataFrame, queries: Column, most: int = 20, degree: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` vectors with the largest inner product for each row that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id, score (in double precision). A row is
    not its own neighbour; ties go to the smaller id. Rows without an id and
    vectors that are null, zero, of another than the most common size or hold
    null or non-finite components take no part. Equal vectors are one point of
    the graph. The search is approximate; a graph holds about 12,000 vectors, and
    each query walks them all.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).where("id is not null")
    common = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 1
    rows = stage(rows.where(valid(F.col("v"), width)), "vectors")
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    copies = stage(rows.select("id", "v", nth.alias("nth")).where(F.col("nth") <= most + 1), "copies")
    points = copies.where("nth = 1")
    n, longest = points.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = 1 + n // SHARD

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.asarray(batch["v"].flatten()).reshape(-1, width)
            more = np.sqrt(np.maximum(0, longest - (v * v).sum(axis=1)))
            wide = (np.column_stack([v, more]) / np.sqrt(longest)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["shard"], pa.array([x.tobytes() for x in wide], pa.binary()), pa.array([x.tobytes() for x in v], pa.binary())], ["id", "shard", "vector", "exact"])

    points = stage(points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).select("id", "shard", "v").mapInArrow(widen, "id long, shard long, vector binary, exact binary"), "points")
    graph = build_graph(points.select("id", "shard", "vector"), width + 1, degree)
    linked = both_ways(graph, degree).groupBy("id").agg(F.collect_list("other").alias("near"))
    whole = points.select("id", "shard", "exact").join(linked, "id", "left").groupBy("shard").agg(F.collect_list(F.struct("id", "exact", "near")).alias("points"))
    # The stated queries meet every graph, a block of them at a time.
    asked = rows.where("asks").select("id", "v").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(1 + rows.where("asks").count() // QUERIES)))
    asked = asked.groupBy("part").agg(F.collect_list(F.struct("id", "v")).alias("queries")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, queries = batch["points"][i].values, batch["queries"][i].values
                ids, exact = own.field("id").to_numpy(), _lists(own.field("exact"), width, np.float64)
                order = np.argsort(ids)
                lists = own.field("near")
                sizes = np.diff(lists.offsets.to_numpy())
                near = np.tile(np.arange(len(ids))[:, None], (1, 2 * degree))
                near[np.repeat(np.arange(len(ids)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = order[np.searchsorted(ids[order], lists.flatten().to_numpy())]
                asks = np.asarray(queries.field("v").flatten()).reshape(-1, width)
                start = np.random.default_rng(3).permutation(len(ids))[:128]
                place, _ = walk(near, exact.astype(np.float32), asks.astype(np.float32), start)
                score = np.einsum("qd,qkd->qk", asks, exact[place])
                best = np.lexsort((ids[place], -score), axis=1)[:, : most + 1]
                place, score = np.take_along_axis(place, best, axis=1), np.take_along_axis(score, best, axis=1)
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(queries.field("id").to_numpy(), best.shape[1]), "point": ids[place].ravel(), "score": score.ravel()})

    met = whole.join(asked, "shard").select("points", "queries").mapInArrow(search, "query_id long, point long, score double")
    first = copies.where("nth = 1").select(F.col("id").alias("point"), "v")
    members = copies.select(F.col("id").alias("vec_id"), "v").join(first, "v").select("point", "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = met.distinct().join(members, "point").where("vec_id != query_id").withColumn("rank", rank)
    return found.where(F.col("rank") <= most).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
