"""Exact top-k inner-product search with ball trees.

Vectors are dealt to shards of bounded size. In each shard a tree of balls holds
them; a ball with centre c and radius r can't score above ``q.c + |q| r`` for query
q. Nodes are visited by that bound, highest first, until it falls below the k-th
best score. A first pass over each query's own shard finds a k-th score to start
from, which every shard then shares.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
LEAF_ROWS = 128


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Order of the rows, ball centres, radii, and per node (first row, end row, left child or 0)."""
    order = np.arange(len(vectors))
    nodes, todo = [(0, len(vectors), 0)], [0]
    while todo:
        at = todo.pop()
        first, end, _ = nodes[at]
        if end - first <= LEAF_ROWS:
            continue
        part = vectors[order[first:end]]
        far = part[((part - part.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        away = part[((part - far) ** 2).sum(axis=1).argmax()]
        middle = first + (end - first) // 2
        order[first:end] = order[first:end][np.argsort(part @ (away - far), kind="stable")]
        nodes[at] = (first, end, len(nodes))
        todo += [len(nodes), len(nodes) + 1]
        nodes += [(first, middle, 0), (middle, end, 0)]
    centres = np.stack([vectors[order[a:b]].mean(axis=0) for a, b, _ in nodes])
    radii = np.array([np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b, _), c in zip(nodes, centres)])
    return order, centres, radii, nodes


def search_tree(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """The k best ``(score, -id)`` of each query, without its own id, among scores of at least its floor."""
    order, centres, radii, nodes = build_tree(vectors)
    vectors, ids = vectors[order], ids[order]
    bounds = queries @ centres.T + np.sqrt((queries**2).sum(axis=1))[:, None] * radii
    bounds = bounds + 1e-9 * np.abs(bounds) + 1e-3
    out = []
    for query, me, floor, bound in zip(queries, own.tolist(), floors.tolist(), bounds):
        best: list[tuple[int, int]] = []
        open_ = [(-bound[0], 0)]
        while open_:
            most, at = heapq.heappop(open_)
            if -most < floor:
                break
            first, end, child = nodes[at]
            if child:
                heapq.heappush(open_, (-bound[child], child))
                heapq.heappush(open_, (-bound[child + 1], child + 1))
                continue
            scores = vectors[first:end] @ query
            for place in np.flatnonzero(scores >= floor).tolist():
                if ids[first + place] != me:
                    entry = (int(scores[place]), -int(ids[first + place]))
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        out.append(sorted(best, reverse=True))
    return out


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in column.chunks)]).astype(float).reshape(-1, dims)


def top_inner_products(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """``(query_id, rank, key, score)``: the k highest scores of every query among all other rows.

    A component x counts as the whole number floor(256 x). Ties go to the smaller
    key. Vectors that are NULL or empty, or hold a NULL, NaN or infinite component,
    take no part; vectors of different lengths aren't compared. Keys are whole numbers.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where(usable & (F.size(F.col(f"`{vector}`")) > 0) & F.col(f"`{key}`").isNotNull())
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("id"), whole.alias("vector"), F.size(f"`{vector}`").alias("dims"), is_query.alias("asks"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    spread = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    held = rows.withColumn("shard", spread(shards, 1))
    queries = held.where("asks").withColumn("block", spread(blocks, 2)).select("id", "vector", "dims", "shard", "block")

    def best(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(vectors) and len(asking):
            dims = vectors["dims"][0].as_py()
            own = asking["id"].to_numpy()
            results = search_tree(_matrix(vectors["vector"], dims), vectors["id"].to_numpy(), _matrix(asking["vector"], dims), own, asking["floor"].to_numpy(), k)
            found = [(int(q), -i, s) for q, result in zip(own, results) for s, i in result]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "found", "score"), columns)})

    def search(asking: DataFrame) -> DataFrame:
        blocked = held.select("id", "vector", "dims", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        by = ("dims", "shard", "block")
        asking = asking.select(*(F.col(c).alias(c) for c in asking.columns))
        return blocked.groupBy(*by).cogroup(asking.groupBy(*by)).applyInArrow(best, "query_id long, found long, score long")

    start = search(queries.withColumn("floor", F.lit(float("-inf"))))
    floors = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    asking = queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left")
    asking = asking.select("id", "vector", "dims", "block", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = search(asking).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")
