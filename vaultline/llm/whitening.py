"""Whitening of embeddings by spectral divide and conquer.

The covariance of all distinct vectors is shifted by its mean eigenvalue. The orthogonal polar factor
of the result has eigenvalue 1 above the shift and -1 below, so it gives the projector on the subspace of
the larger eigenvalues. The covariance is restricted to that subspace and to its complement, and
both are divided again until single components are left. Polar factors come from the QDWH iteration (Nakatsukasa
and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms", 2013), which uses only QR
decompositions and products. The matrix has the size of one vector squared, whatever the number of rows; the sums
behind it and the projection of the rows are spread over the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written

#: Eigenvalues below this share of the largest are rounding errors of zero.
RANK_TOLERANCE = 1e-12
#: Largest sum that 64-bit integers are trusted with.
SAFE = float(1 << 62)


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with the given sums per dimension; one column a component."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n * x - sum`` for rows of integers, exactly."""
        wide = float(np.abs(rows).max(initial=0)) * self.n + max(map(abs, self.sums), default=0) > SAFE
        return rows.astype(object if wide else np.int64) * self.n - np.array(self.sums, object if wide else np.int64)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of integer rows."""
        return (self.deviations(rows) / self.n).astype(float) @ self.components / np.sqrt(self.eigenvalues)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix that has an inverse, by the QDWH iteration."""
    x, eye = a / np.linalg.norm(a), np.eye(len(a))
    least = np.finfo(float).eps / len(a)  # bound of the smallest singular value of x
    for _ in range(20):
        square = least * least
        g = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + g)
        p = root + np.sqrt(8 - 4 * g + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        top, low = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0], 2)
        new = q / r * x + (p - q / r) / np.sqrt(r) * top @ low.T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, least = new, min(1 - np.finfo(float).eps, least * (p + q * square) / (1 + r * square))
        if moved < 1e-14 * len(a):
            break
    return x


def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below the mean eigenvalue of a symmetric
    matrix; None if all its eigenvalues are equal."""
    n, eye = len(a), np.eye(len(a))
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * eye)
    if spread <= 4 * np.finfo(float).eps * np.linalg.norm(a):
        return None
    probe = np.random.default_rng(n).standard_normal((n, n))
    for attempt in range(20):
        # A shift that meets an eigenvalue gives no projector. The next one lies a little beside it.
        sign = polar_factor(a - (mean + attempt * 1e-3 * spread / n) * eye)
        projector = (sign + eye) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            basis = np.linalg.qr(projector @ probe[:, :above], mode="complete")[0]
            basis = np.linalg.qr(np.hstack([projector @ basis[:, :above], basis[:, above:]]))[0]
            return basis[:, :above], basis[:, above:]
    return None


def leading_components(a: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues of a symmetric matrix, largest first, as columns."""
    parts = divide(a) if len(a) > 1 else None
    if parts is None:
        return np.eye(len(a))[:, :count]
    above, below = parts
    found = above @ leading_components(above.T @ a @ above, count)
    left = count - found.shape[1]
    return np.hstack([found, below @ leading_components(below.T @ a @ below, left)]) if left else found


def second_moments(rows: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of outer products of ``project(vector)``, which has ``width`` components, over all rows."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                values = project(np.stack(frame.vector.to_list()))
                total += values.T @ values
        yield pd.DataFrame({"line": np.arange(width), "sums": list(total)})

    lines = rows.select("vector").mapInPandas(partial, "line int, sums array<double>")
    sums = lines.groupBy("line").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    return np.array([r.sums for r in sorted(sums.collect())]).reshape(width, width)


def learn(vectors: DataFrame, count: int) -> tuple[Whitening, float] | None:
    """The whitening to up to ``count`` components of ``vectors(vector)``, arrays of long of one length, and how far
    the covariance of its results is from the identity at most.

    Every distinct vector counts once. Directions in which the vectors do not vary give no component;
    None if there is no other.
    """
    fit = written(vectors.select("vector").distinct(), "distinct-vectors")
    width = fit.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    wide = [F.sum(F.col("vector")[i].cast("decimal(20,0)")) for i in range(width)]
    n, *sums = fit.agg(F.count("*"), *wide).first()
    model = Whitening(n, [int(s) for s in sums], np.eye(width), np.ones(width), np.ones(width))
    covariance = second_moments(fit, width, model.project) / n
    basis = leading_components(covariance, count)
    basis = basis * np.where(np.take_along_axis(basis, np.abs(basis).argmax(0)[None], 0) < 0, -1, 1)
    values = np.einsum("ij,ij->j", basis, covariance @ basis)
    real = np.flatnonzero(values > RANK_TOLERANCE * max(values.max(), 0))
    real = real[np.argsort(-values[real], kind="stable")]
    if not len(real):
        return None
    model = Whitening(n, model.sums, basis[:, real], values[real], values[real] / np.trace(covariance))
    after = second_moments(fit, len(real), model.project) / n
    return model, float(np.abs(after - np.eye(len(real))).max())


def whiten(vectors: DataFrame, count: int) -> DataFrame:
    """Whitened components of ``vectors(vec_id, vector)``, arrays of long.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``: one row for each row and
    component, numbered from 1 by falling variance. ``deviation`` is the exact squared distance
    ``sum((n * x - sum) ** 2)`` from the mean of the ``n`` distinct vectors. Repeated rows are whitened each, as are null
    ids. Null and empty vectors are left out, and so are vectors of another length than most (of equally
    many, the shorter). Equal vectors throughout, or none, give an empty result.
    """
    rows = written(vectors.select("vec_id", "vector").where("size(vector) > 0"), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").select("length").first()
    rows = rows.where(F.size("vector") == (common.length if common else 0))
    learned = learn(rows, count)
    vec_id = rows.schema["vec_id"].dataType.simpleString()
    if learned is None:
        return rows.sparkSession.createDataFrame([], (
            f"vec_id {vec_id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        ))
    shared = rows.sparkSession.sparkContext.broadcast(learned[0])

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        batch, model = np.stack(column.to_list()), shared.value
        away = model.deviations(batch)
        if float(np.abs(away).max()) ** 2 * away.shape[1] > SAFE:
            away = away.astype(object)
        return pd.DataFrame({"deviation": map(Decimal, (away * away).sum(1).tolist()), "whitened": list(model.project(batch))})

    model, error = learned
    found = rows.select("vec_id", project("vector").alias("found"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
