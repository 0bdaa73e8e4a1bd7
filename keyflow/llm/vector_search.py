"""Exact nearest neighbours by inner product.

Queries and vectors are dealt into tiles as large as a task can hold, since
every query tile is copied to every vector tile.  Where two tiles meet, they are
multiplied as matrices, a block of rows at a time, and each query keeps its best
few.  These short lists are then merged in two steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import ship_package

#: Components of a tile, and rows of the blocks in which two tiles are multiplied.
TILE, BLOCK = 8_000_000, 2048


def _matrix(table: pa.Table, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order and the scaled, rounded vectors of length ``dims`` without gaps."""
    table = table.filter(pc.equal(pc.list_value_length(table["embedding"]), dims))
    flat = pa.concat_arrays([c.flatten() for c in table["embedding"].chunks]) if len(table) else pa.array([], "float")
    x = np.floor(flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims) * scale)
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    order = order[np.isfinite(x[order]).all(1)]
    return ids[order], x[order]


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that holds them all."""
    largest = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * q.shape[1]
    if largest < 2 ** 53:
        return q @ v.T
    if largest < 2 ** 62:
        return (q.astype("i8") @ v.astype("i8").T).astype(object)
    q, v = (np.array([[int(c) for c in row] for row in x], object) for x in (q, v))
    return q @ v.T


def _best(q_ids: np.ndarray, q: np.ndarray, v_ids: np.ndarray, v: np.ndarray, k: int) -> np.ndarray:
    """Query, row and score of each query's ``k`` best rows of one block.

    Raises OverflowError if one of these scores does not fit 64 bits.
    """
    scores = _products(q, v)
    own = q_ids[:, None] == v_ids if len(np.intersect1d(q_ids, v_ids)) else np.zeros((1, 1), bool)
    scores = np.where(own, -np.inf, scores)
    rows, out = np.arange(len(q)), []
    for _ in range(min(k, len(v))):
        at = scores.argmax(1)  # the first of equal ones, so the smallest id
        top = scores[rows, at]
        real = top > -np.inf
        out.append(np.stack([q_ids[real], v_ids[at[real]], top[real].astype("i8")]))
        scores[rows, at] = -np.inf
    return np.concatenate(out, axis=1).astype("i8")


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k`` best of what several blocks found."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    new = np.r_[True, found[0, 1:] != found[0, :-1]] if found.shape[1] else np.zeros(0, bool)
    place = np.arange(found.shape[1])
    return found[:, place - np.maximum.accumulate(np.where(new, place, 0)) < k]


def best_matches(queries: pa.Table, vectors: pa.Table, k: int, scale: float, block: int = BLOCK) -> pa.Table:
    """Each query's ``k`` best rows of one vector tile, ties to the smaller id."""
    best = np.empty((3, 0), "i8")
    lengths = pc.unique(pc.list_value_length(queries["embedding"])).to_pylist() if len(vectors) else []
    for dims in lengths:
        q_ids, q = _matrix(queries, dims, scale)
        for start in range(0, len(vectors), block):
            v_ids, v = _matrix(vectors.slice(start, block), dims, scale)
            if not len(v):
                continue
            found = [_best(q_ids[i:i + block], q[i:i + block], v_ids, v, k) for i in range(0, len(q), block)]
            best = _first(np.concatenate([best, *found], axis=1), k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), best)))


def _merge(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``queries`` is the condition
    that picks the query rows.  Components are scaled and rounded down to
    integers, so scores are exact.  Returns ``query_id, rank, vec_id, score``;
    equal scores go by the smaller ``vec_id``.  A query never finds rows with
    its own id, and finds fewer than ``k`` rows if there are no more.  Rows with
    a null id, no embedding, or a component that is null or not finite take no
    part, and vectors are compared with those of their own length only.
    Repeated query rows count once, repeated vectors each.  A score beyond 64
    bits is an error.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null and size(embedding) > 0")
    asked = rows.where(queries).dropDuplicates(["vec_id"])
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dims")).first()
    most = max(TILE // (size["dims"] or 1), 1)
    wanted = asked.count()
    tiles = wanted // most + 1
    # more shards than memory asks for, while the queries' copies stay fewer than the vectors'
    shards = max(size["rows"] // most, min(size["rows"] * tiles // max(wanted, 1), size["rows"] // BLOCK)) + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = (asked.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
             .withColumn("shard", every(shards)))
    # dealt by position, so that vectors sharing an id still spread
    rows = (rows.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int"))
            .withColumn("tile", every(tiles)))

    def score(q: pa.Table, v: pa.Table) -> pa.Table:
        found = best_matches(q, v, k, scale)
        part = v["shard"][0].as_py() // 64 if len(v) else 0
        return found.append_column("part", pa.array([part] * len(found), pa.int32()))

    found = (asked.groupBy("tile", "shard").cogroup(rows.groupBy("tile", "shard"))
             .applyInArrow(score, "query_id long, vec_id long, score long, part int"))
    merged = _merge(_merge(found, k, "query_id", "part"), k, "query_id")
    return merged.select("query_id", "rank", "vec_id", "score")
