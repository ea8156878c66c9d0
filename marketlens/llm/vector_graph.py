"""Find the nearest vectors of others by walking a graph of neighbours.

Distinct vectors are dealt to shards by hash, and each shard gets a directed
graph. Vectors join it in growing batches: a greedy search from fixed entry
points proposes neighbours, and pruning keeps those that no kept neighbour is
much closer to, so edges lead in many directions. The new vector is also
offered to its neighbours, which prune theirs again.

A query walks the graph of every shard with a beam of the best vectors so far,
looks at the neighbours of the best ones that it hasn't yet looked at, and
stops when none are left. The best of all shards are its answer.

Nearness is the largest inner product. To search for that with distances, each
vector gets one more component that brings all of a shard to the same length.

Defined results: vectors that are null, zero or hold a null or non-finite
component take no part, neither as queries nor as answers. Queries are
compared with vectors of their own dimension. Equal vectors are indexed once,
and each of them can be an answer; ties go to smaller ids. Rows that repeat an
id count one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

ENTRIES = 32
GRAPH_SCHEMA = "dim int, shard int, place int, ids array<long>, vector array<double>, level float, edges array<int>"

GRAPH_TYPES = pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("place", pa.int32()), ("ids", pa.list_(pa.int64())),
                         ("vector", pa.list_(pa.float64())), ("level", pa.float32()), ("edges", pa.list_(pa.int32()))])


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int,
                at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``width`` best points found for each query and their products, best first; -1 where there are fewer.

    ``edges``: the neighbours of each point, filled up with ``len(edges)``.
    """
    n, rows = len(edges), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, entries] = seen[:, n] = True
    found = np.tile(entries, (len(queries), 1))
    near = queries @ points[entries].T
    walked = np.zeros(found.shape, dtype=bool)
    while True:
        order = np.argsort(-near, axis=1)[:, :width]
        found, near, walked = (np.take_along_axis(x, order, axis=1) for x in (found, near, walked))
        open_ = ~walked & (near > -np.inf)
        going = np.flatnonzero(open_.any(axis=1))
        if not len(going):
            return np.where(near > -np.inf, found, -1), near
        turn = open_ & (np.cumsum(open_, axis=1) <= at_once)
        row, column = np.nonzero(turn)
        walked |= turn
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        next_ = np.full((len(queries), at_once, edges.shape[1]), n, dtype=edges.dtype)
        next_[row, nth] = edges[found[row, column]]
        next_ = next_.reshape(len(queries), -1)
        new = ~seen[rows, next_]
        seen[rows, next_] = True
        row, column = np.nonzero(new)
        to = next_[row, column]
        product = np.full(next_.shape, -np.inf, dtype=np.float32)
        product[row, column] = np.einsum("ij,ij->i", points[to], queries[row])
        if at_once > 1:  # two neighbours may share one of their own
            order = np.argsort(next_, axis=1, kind="stable")
            same = np.zeros(next_.shape, dtype=bool)
            ordered = np.take_along_axis(next_, order, axis=1)
            same[:, 1:] = ordered[:, 1:] == ordered[:, :-1]
            np.put_along_axis(product, order, np.where(same, -np.inf, np.take_along_axis(product, order, axis=1)), axis=1)
        found = np.concatenate([found, next_], axis=1)
        near = np.concatenate([near, product], axis=1)
        walked = np.concatenate([walked, np.zeros(next_.shape, dtype=bool)], axis=1)


def robust_prune(points: np.ndarray, own: np.ndarray, options: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` of each row's ``options`` (places, filled up with the number of points) as neighbours of ``own``.

    The nearest option stays, and drops those that are ``slack`` times closer to it than to the point itself; and so on.
    """
    n = len(points) - 1
    radius = float(points[0] @ points[0])
    near = np.einsum("bcd,bd->bc", points[options], points[own])
    near[(options == n) | (options == own[:, None])] = -np.inf
    order = np.argsort(-near, axis=1)
    options, near = np.take_along_axis(options, order, axis=1), np.take_along_axis(near, order, axis=1)
    vectors = points[options]
    apart = 2 * (radius - vectors @ vectors.transpose(0, 2, 1))
    away = 2 * (radius - near)
    stays, kept = near > -np.inf, np.zeros(options.shape, dtype=bool)
    for k in range(options.shape[1]):
        kept[:, k] = stays[:, k] & (kept.sum(axis=1) < degree)
        stays &= ~(kept[:, k, None] & (slack * slack * apart[:, k] <= away))
    rank = np.where(kept, np.cumsum(kept, axis=1) - 1, degree)
    made = np.full((len(own), degree + 1), n, dtype=options.dtype)
    np.put_along_axis(made, rank, np.where(kept, options, n), axis=1)
    return made[:, :degree]


def build_graph(points: np.ndarray, degree: int, width: int, slack: float, batch: int = 1024) -> np.ndarray:
    """Neighbours of each point, by place; rows are filled up with ``len(points)``. Points come in random order.

    A point takes up to half as many neighbours again as ``degree`` before it prunes them.
    """
    n, most = len(points), degree + degree // 2
    padded = np.vstack([points, np.zeros((1, points.shape[1]), dtype=points.dtype)])
    edges = np.full((n, most), n, dtype=np.int32)
    done = min(n, ENTRIES)
    everyone = np.tile(np.arange(done, dtype=np.int32), (done, 1))
    edges[:done, :degree] = robust_prune(padded, np.arange(done), everyone, degree, slack)
    while done < n:
        new = np.arange(done, min(n, done + min(batch, done)))
        found, _ = beam_search(padded, edges, np.arange(min(done, ENTRIES)), points[new], width)
        chosen = robust_prune(padded, new, np.where(found < 0, n, found).astype(np.int32), degree, slack)
        edges[new, :degree] = chosen
        row, column = np.nonzero(chosen < n)
        target, source = chosen[row, column], new[row]
        near = np.einsum("ij,ij->i", points[target], points[source])
        order = np.lexsort((-near, target))
        target, source = target[order], source[order]
        asked, first, times = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, times)
        held = (edges[asked] < n).sum(axis=1)
        fits = np.repeat(held + times <= most, times)
        edges[target[fits], (np.repeat(held, times) + nth)[fits]] = source[fits]
        full = np.flatnonzero(held + times > most)
        offers = np.full((len(asked), degree), n, dtype=np.int32)
        some = ~fits & (nth < degree)
        offers[np.repeat(np.arange(len(asked)), times)[some], nth[some]] = source[some]
        for a in range(0, len(full), batch):
            part = full[a:a + batch]
            options = np.concatenate([edges[asked[part]], offers[part]], axis=1)
            edges[asked[part]] = n
            edges[asked[part], :degree] = robust_prune(padded, asked[part], options, degree, slack)
        done += len(new)
    return edges


def _unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled so that the longest has length one."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()


def _graph(degree: int, width: int, slack: float) -> Callable:
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key").combine_chunks()
        vectors = shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        short = _unit(vectors)
        level = np.sqrt(np.maximum(0, 1 - (short * short).sum(axis=1)))
        points = np.column_stack([short, level]).astype(np.float32)
        edges = build_graph(points, degree, width, slack)
        cuts = pa.array(np.arange(len(shard) + 1, dtype=np.int32) * edges.shape[1])
        return pa.table({"dim": shard["dim"], "shard": shard["shard"], "place": pa.array(np.arange(len(shard), dtype=np.int32)), "ids": shard["ids"],
                         "vector": shard["vector"], "level": pa.array(level.astype(np.float32)),
                         "edges": pa.ListArray.from_arrays(cuts, pa.array(edges.reshape(-1)))}).cast(GRAPH_TYPES)
    return run


def _answers(k: int, width: int, batch: int = 1024) -> Callable:
    """The ``k`` nearest vectors that each query finds in a shard."""
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        made = []
        if len(shard) and len(queries):
            shard = shard.sort_by("place").combine_chunks()
            vectors, edges = (shard[c].combine_chunks().flatten().to_numpy().reshape(len(shard), -1) for c in ("vector", "edges"))
            points = np.column_stack([_unit(vectors), shard["level"].to_numpy()]).astype(np.float32)
            points = np.vstack([points, np.zeros_like(points[:1])])
            ids = shard["ids"].combine_chunks()
            counts, firsts, members = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()[:-1], ids.values.to_numpy()
            asked = queries.combine_chunks()["query"].combine_chunks().flatten().to_numpy().reshape(len(queries), -1)
            names, keys = queries["query_id"].to_numpy(), queries["query_key"].to_numpy()
            entries = np.arange(min(len(shard), ENTRIES))
            for a in range(0, len(asked), batch):
                own = asked[a:a + batch]
                short = np.column_stack([own / np.abs(own).max(axis=1, keepdims=True), np.zeros(len(own))]).astype(np.float32)
                row, column = np.nonzero((found := beam_search(points, edges, entries, short, width)[0]) >= 0)
                place = found[row, column]
                score = np.einsum("ij,ij->i", vectors[place], own[row])
                times = counts[place]
                member = members[np.repeat(firsts[place], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
                row, score = np.repeat(row, times) + a, np.repeat(score, times)
                order = np.lexsort((member, -score, row))
                order = order[member[order] != names[row[order]]]
                order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
                made.append((names[row[order]], keys[row[order]], member[order], score[order]))
        columns = [np.concatenate(c) for c in zip(*made)] or [np.empty(0, np.int64)] * 3 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "query_key", "vec_id", "score"), map(pa.array, columns))))
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector, dim, key) that can be compared: finite components, not all of them zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .select("vec_id", "vector", F.size("vector").alias("dim"), F.xxhash64("vector").alias("key")))


def index_vectors(vectors: DataFrame, k: int, degree: int = 32, width: int = 48, slack: float = 1.4, shard_vectors: int = 16384) -> DataFrame:
    """The graphs: a row for each distinct vector with its neighbours' places and the ``k + 1`` smallest ids that have it."""
    copy = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    distinct = materialize(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1)
                           .groupBy("key", "vector", "dim").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    sizes = distinct.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("shards"))
    tasks = 2 * (sizes.agg(F.sum("shards")).first()[0] or 1)  # a shard is small but takes long, so few of them share a task
    return materialize(distinct.join(sizes, "dim").withColumn("shard", F.pmod("key", "shards").cast("int")).drop("shards")
                       .repartition(tasks, "dim", "shard").groupBy("dim", "shard").applyInArrow(_graph(degree, width, slack), GRAPH_SCHEMA))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, search_width: int = 128, query_block: int = 8192,
                    **graph: float) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) found for each row of ``queries``, which has the same columns.

    Returns query_id, rank, vec_id and score, the inner product in double
    precision. A query is no answer to itself. ``search_width``: how many
    vectors a walk keeps in view; more find more of the true neighbours.
    """
    index = index_vectors(vectors, k, **graph)
    asked = materialize(usable(queries).distinct())
    blocks = max(1, -(-asked.count() // query_block))
    shards = index.select("dim", "shard").distinct()
    sent = asked.join(shards, "dim").select(
        F.col("dim").alias("of_dim"), F.col("shard").alias("of_shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("of_block"),
        F.col("vec_id").alias("query_id"), F.col("key").alias("query_key"), F.col("vector").alias("query"))
    found = (index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("dim", "shard", "block")
             .cogroup(sent.groupBy("of_dim", "of_shard", "of_block"))
             .applyInArrow(_answers(k, search_width), "query_id long, query_key long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
