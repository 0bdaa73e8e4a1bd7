"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Sums and centred products are formed in Spark; only the covariance, whose size
depends on the number of dimensions, reaches Spark's driver.  There the leading
eigenvalues are found by slicing the spectrum: the signs of the pivots of a
shifted covariance tell how many eigenvalues lie above the shift.  Such counts
isolate each eigenvalue, Rayleigh quotient iteration then finds it to full
precision, and the counts around it certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import column, saved
from keyflow.session import ship_package

#: Partial sums of this many tasks are added in one group.
FAN = 256
_PIVOT = (1 + 17 ** 0.5) / 8


def _swap(a: np.ndarray, i: int, j: int) -> None:
    a[[i, j]] = a[[j, i]]
    a[:, [i, j]] = a[:, [j, i]]


def count_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``a`` are greater than ``shift``.

    The shifted matrix is factored into LDLᵀ with pivots of one or two rows, each
    large against its column; by Sylvester's law, D has as many positive eigenvalues.
    """
    a, above = a - shift * np.eye(len(a)), 0
    while len(a):
        below = np.abs(a[1:, 0])
        r = int(below.argmax()) + 1 if len(below) else 0
        most, size = (below[r - 1], 1) if r else (0.0, 1)
        if abs(a[0, 0]) < _PIVOT * most:
            beside = np.abs(np.delete(a[r], r)).max()
            if abs(a[0, 0]) * beside < _PIVOT * most ** 2:
                size = 1 if abs(a[r, r]) >= _PIVOT * beside else 2
                _swap(a, size - 1, r)
        across, rest = a[:size, size:], a[size:, size:]
        if size == 2:  # such a pair has one eigenvalue of either sign
            above += 1
            rest -= across.T @ np.linalg.solve(a[:2, :2], across)
        elif a[0, 0]:
            above += int(a[0, 0] > 0)
            rest -= np.outer(across[0] / a[0, 0], across[0])
        a = rest
    return above


def _refined(a: np.ndarray, shift: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, by Rayleigh quotient iteration."""
    others = np.array(found).reshape(-1, len(a))
    vector = np.random.default_rng(len(found)).standard_normal(len(a))
    for _ in range(25):
        try:
            vector = np.linalg.solve(a - shift * np.eye(len(a)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift *= 1 + 1e-15
            continue
        for _ in range(2):
            vector = vector - others.T @ (others @ vector)
            vector = vector / np.linalg.norm(vector)
        next_shift = float(vector @ a @ vector)
        if abs(next_shift - shift) <= 4e-16 * abs(shift):
            break
        shift = next_shift
    return float(vector @ a @ vector), vector


def leading_eigenpairs(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues of a covariance in falling order, and their vectors as rows."""
    top = float(np.abs(a).sum(1).max(initial=0)) * (1 + 1e-12)
    tiny = top * len(a) * 1e-15
    known = {tiny: count_above(a, tiny), top: 0} if top else {}
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for k in range(1, min(most, known.get(tiny, 0)) + 1):
        while True:
            low, high = max(x for x, n in known.items() if n >= k), min(x for x, n in known.items() if n < k)
            close = high - low <= 4 * tiny  # equal eigenvalues: any of their directions will do
            if close or (known[low], known[high]) == (k, k - 1):
                value, vector = _refined(a, (low + high) / 2, vectors)
                if close or low <= value <= high:
                    break
            known[(low + high) / 2] = count_above(a, (low + high) / 2)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(a))


def _matrix(values: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dims`` finite numbers, and these vectors."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(values), dims), False).to_numpy(zero_copy_only=False)
    flat = values.filter(pa.array(fits)).flatten()
    x = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)  # a null is not finite
    finite = np.isfinite(x).all(1)
    return np.flatnonzero(fits)[finite], x[finite]


def _added(df: DataFrame, vector: str, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` (a table of numbers) over all batches of vectors.

    Tasks add up their own batches.  Their tables are then added row by row, in
    groups of :data:`FAN` tasks first, so no group grows with the input.
    """
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(column(b, vector), dims)[1]) for b in batches), np.zeros((1, 1), dtype))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * len(total), pa.int64()), pa.array(range(len(total)), pa.int64()),
                                              pa.array(list(total))], names=["task", "i", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.array(table["sums"].to_pylist(), dtype).sum(0)
        return pa.table({"task": table["task"][:1], "i": table["i"][:1], "sums": pa.array([sums])})

    schema = f"task long, i long, sums array<{kind}>"
    parts = df.select(vector).mapInArrow(partial, schema).withColumn("task", F.expr(f"task div {FAN}"))
    parts = parts.groupBy("task", "i").applyInArrow(add, schema).groupBy("i").applyInArrow(add, schema)
    return np.array([r["sums"] for r in parts.orderBy("i").collect()], dtype)  # one row per row of the table


class Whitening(NamedTuple):
    """``n`` vectors with the per-dimension ``sums``, and the leading components of their covariance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    scale: float
    shift: int

    def whole(self, x: np.ndarray) -> np.ndarray:
        """Vectors as whole numbers, in which sums are exact."""
        return np.floor(x * self.scale).astype(np.int64) + self.shift

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * self.whole(x) - self.sums) / self.n


def _length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater of equally common ones."""
    most = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return most["dims"] if most else 0


def fit_whitening(vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 100_000, vector: str = "embedding") -> Whitening:
    """The leading components of all ``vectors``.

    Entries are scaled and rounded down to whole numbers.  Vectors that are null,
    hold nulls or numbers that are not finite, or differ in length from most
    others, take no part.  There are fewer components where the vectors span fewer
    dimensions, none without vectors.
    """
    ship_package(vectors.sparkSession)
    dims = _length(vectors, vector)
    model = Whitening(0, np.zeros(dims, np.int64), np.empty(0), np.empty((0, dims)), 0.0, scale, shift)
    if not dims:
        return model
    whole = model.whole
    sums = _added(vectors, vector, dims, lambda x: np.append(whole(x).sum(0), len(x))[None], "long")
    if not len(sums):
        return model
    model = model._replace(n=int(sums[0, -1]), sums=sums[0, :-1])
    centred = model.centred
    products = _added(vectors, vector, dims, lambda x: centred(x).T @ centred(x), "double")
    covariance = products / model.n if len(products) else np.zeros((dims, dims))
    values, own = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return model._replace(values=values, vectors=own, trace=float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``whitened`` (one number per component) and ``deviation`` of every vector that can take part.

    ``deviation`` is the exact squared distance from the centre in units of
    ``1/n``, null where that exceeds 64 bits.  Repeated rows and rows without an
    id stay; other columns are ignored.
    """
    dims, weights = len(model.sums), model.vectors.T / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, x = _matrix(column(batch, vector), dims)
            apart = model.n * model.whole(x) - model.sums
            far = (apart.astype(float) ** 2).sum(1) > 9.2e18
            yield pa.RecordBatch.from_arrays([column(batch, "vec_id").take(pa.array(own)), pa.array(list(model.centred(x) @ weights), pa.list_(pa.float64())),
                                              pa.array((apart ** 2).sum(1), mask=far)], names=["vec_id", "whitened", "deviation"])

    ship_package(vectors.sparkSession)
    return vectors.select("vec_id", vector).where(F.lit(dims > 0)).mapInArrow(project, "vec_id long, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, in its worst entry."""
    if not components:
        return 0.0
    ship_package(whitened.sparkSession)
    sums = _added(whitened, "whitened", components, lambda x: np.append(x.sum(0), len(x))[None], "double")
    n, centre = sums[0, -1], sums[0, :-1] / sums[0, -1]
    products = _added(whitened, "whitened", components, lambda x: (x - centre).T @ (x - centre), "double")
    return float(np.abs(products / n - np.eye(components)).max())


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's place along each leading component, one row per vector and component.

    Columns: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``; see :func:`fit_whitening` and :func:`whiten`.
    ``explained`` is the component's share of the variance.
    """
    model = fit_whitening(vectors, components)
    rows = saved(whiten(vectors, model), "whitened")
    error = identity_error(rows, len(model.values))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values]) if len(model.values) else F.array().cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("i", "c"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), F.lit(error).alias("identity_error")))
