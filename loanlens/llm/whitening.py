"""Whitening of embeddings: their largest principal components, each scaled to variance one.

The components come from the distinct vectors alone, so a vector that occurs a million times pulls them no more
than any other. Blocks of centred rows are reduced to small triangles by QR, triangles are joined until one is
left, and its singular values and directions are those of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.batches import slices
from loanlens.llm.bidiagonal import EPS, principal_directions
from loanlens.llm.vectors import as_matrix, with_whole_vectors
from loanlens.session import stored

COMPONENTS = 4
BLOCK_ROWS = 4096
# Triangles joined in one task.
JOINED = 16


class Whitening(NamedTuple):
    """What the distinct vectors say: their number and sums, variance and direction of each component."""

    count: int
    sums: list[int]
    variances: np.ndarray
    shares: np.ndarray
    directions: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values, one column for each component; zero where a component has no variance."""
        deviations = np.sqrt(self.variances)
        scaled = self.directions / np.where(deviations > 0, deviations, np.inf)
        return (x - np.array(self.sums, float) / self.count) @ scaled


def _triangles(dims: int, means: np.ndarray, column: str):
    """Reduce the rows of a task to one triangle with the same singular values and right directions."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, dims))
        for part in slices(batches, BLOCK_ROWS if column == "x" else 1):
            rows = as_matrix(part["x"], dims) - means if column == "x" else np.frombuffer(part[column][0].as_py()).reshape(-1, dims)
            triangle = np.linalg.qr(np.vstack([triangle, rows]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    return run


def fit_whitening(distinct: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of stored distinct vectors ``x``; none without vectors or dimensions."""
    count = distinct.count()
    if not count or not dims:
        return None
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"))
    sums = [row.total for row in totals.orderBy("pos").collect()]
    parts = distinct.mapInArrow(_triangles(dims, np.array(sums, float) / count, "x"), "triangle binary").checkpoint()
    while (number := parts.count()) > 1:
        parts = parts.repartition(-(-number // JOINED)).mapInArrow(_triangles(dims, np.zeros(dims), "triangle"), "triangle binary").checkpoint()
    rows = np.frombuffer(parts.first().triangle).reshape(-1, dims)
    triangle = np.vstack([rows, np.zeros((dims - len(rows), dims))])
    squares, directions = principal_directions(triangle, min(components, dims))
    # Rounding alone leaves this much where the vectors do not vary.
    squares = np.where(squares > squares[0] * (dims * EPS) ** 2, squares, 0.0)
    total = float((triangle**2).sum())
    return Whitening(count, sums, squares / count, squares / (total or 1.0), directions)


def _identity_error(distinct: DataFrame, fitted: Whitening, dims: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over components with variance."""
    used = np.flatnonzero(fitted.variances > 0)
    names = [f"w{i}" for i in used]
    if not names:
        return 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_ROWS):
            values = fitted.project(as_matrix(part["x"], dims))
            yield pa.RecordBatch.from_arrays([pa.array(values[:, i]) for i in used], names)

    values = distinct.mapInArrow(run, ", ".join(f"{name} double" for name in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = values.agg(*[F.covar_pop(a, b) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs, strict=True))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per usable vector and component.

    Vectors are taken as ``floor(256 c)``. ``n`` is the number of distinct ones, ``deviation`` the sum of
    ``(n x - sum)²`` over the dimensions, exact and as large as it gets. ``explained`` is the component's share of
    all variance. Rows that are null or hold a null or non-finite entry are left out; a shorter vector counts as
    ending in zeros. Rows that repeat an id or lack one are all returned. ``whitened`` is null for a component
    without variance. There are no more components than dimensions. Other columns play no part.
    """
    rows, dims = with_whole_vectors(vectors, vec_col)
    rows = rows.select(F.col(id_col).alias("vec_id"), "x")
    schema = StructType(rows.schema.fields[:1]).add("component", "integer").add("n", "long").add("deviation", "decimal(38,0)")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, dims, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = _identity_error(distinct, fitted, dims)
    n, total, kinds = fitted.count, sum(s * s for s in fitted.sums), len(fitted.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_ROWS):
            x = as_matrix(part["x"], dims)
            # The sums may be so large that products with them need Python's whole numbers.
            small = dims * np.abs(x).max(initial=0) * max(map(abs, fitted.sums)) < 2**62
            along = x @ np.array(fitted.sums, np.int64 if small else object)
            deviations = [Decimal(n * n * int(xx) - 2 * n * int(xs) + total) for xx, xs in zip((x * x).sum(axis=1), along, strict=True)]
            places = pa.array(np.repeat(np.arange(part.num_rows), kinds))
            which = np.tile(np.arange(kinds), part.num_rows)
            values = np.where(fitted.variances > 0, fitted.project(x), np.nan).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    part["vec_id"].take(places),
                    pa.array(which + 1, pa.int32()),
                    pa.array(np.full(len(places), n)),
                    pa.array(deviations, pa.decimal128(38, 0)).take(places),
                    pa.array(values, from_pandas=True),
                    pa.array(fitted.shares[which]),
                    pa.array(np.full(len(places), error)),
                ],
                schema.names,
            )

    return rows.mapInArrow(run, schema)
