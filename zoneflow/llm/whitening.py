"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix. Each step
sends one direction v through the rows and gets back Xᵀ(Xv), both products in
one pass, summed by Spark. The left vectors are as long as the table, so they
are not kept: each is X times a short vector, which is all that full
reorthogonalisation needs. The singular values and vectors of the small
bidiagonal matrix then give the components and deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import staged
from zoneflow.llm.vectors import is_finite, matrix

_BLOCK = 4096
_SHIFT = 100_000
_LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """Exact sums over ``count`` vectors, and the leading components of their covariance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def scales(self) -> np.ndarray:
        """What to multiply a projection by; null components have no scale."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)


def _grid(vectors: pa.Array, width: int) -> np.ndarray:
    return np.floor(matrix(vectors, width) * 1024).astype(np.int64) + _SHIFT


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The integer vectors of up to 4,096 rows as the bytes of one matrix."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                rows = _grid(batch.column("embedding").slice(start, _BLOCK), width)
                yield pa.RecordBatch.from_pydict({"rows": pa.array([rows.tobytes()], pa.binary())})

    return staged(vectors.select("embedding").mapInArrow(pack, "rows binary"), "blocks")


def _summed(blocks: DataFrame, width: int, measure, kind: str = "double") -> list:
    """Sums over all blocks of the numbers that ``measure`` finds in each; one set per task is shuffled."""

    def sums(batches):
        total = None
        for batch in batches:
            for rows in batch.column("rows"):
                found = measure(np.frombuffer(rows.as_py(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            columns = {"at": pa.array(range(len(total)), pa.int32()), "value": pa.array(total.tolist())}
            yield pa.RecordBatch.from_pydict(columns)

    held = "bigint" if kind.startswith("decimal") else kind
    parts = blocks.mapInArrow(sums, f"at int, value {held}")
    found = parts.groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    return [row.value for row in sorted(found)]


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(product, width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V and upper bidiagonal B with XV = UB for orthonormal U.

    ``product(v)`` returns Xᵀ(Xv). A left vector is kept as the pair (w, Xᵀu)
    with u = Xw, so its inner products are those of short vectors. When the
    reached space is exhausted, a new direction orthogonal to it is started.
    """
    random = np.random.default_rng(7)
    rights, lefts = [], []
    matrix_b = np.zeros((steps, steps))
    right, beta, largest = random.standard_normal(width), 0.0, 0.0
    right /= np.linalg.norm(right)
    for step in range(steps):
        rights.append(right)
        if step:
            matrix_b[step - 1, step] = beta
        weights, image = right.copy(), product(right)
        for _ in range(2):
            for other, other_image in lefts:
                share = other @ image
                weights, image = weights - share * other, image - share * other_image
        alpha = np.sqrt(max(weights @ image, 0.0))
        largest = max(largest, alpha)
        if alpha > 1e-8 * largest:
            weights, image = weights / alpha, image / alpha
            lefts.append((weights, image))
            matrix_b[step, step] = alpha
        else:
            image = np.zeros(width)
        if step + 1 == steps:
            break
        right = _orthogonal(image, rights)
        beta = np.linalg.norm(right)
        if beta <= 1e-12 * largest or not beta:
            beta, right = 0.0, _orthogonal(random.standard_normal(width), rights)
            right /= np.linalg.norm(right)
        else:
            right = right / beta
    return np.array(rights).T, matrix_b


def train_whitening(vectors: DataFrame, components: int = 8, steps: int | None = None) -> Whitening | None:
    """Leading components of the vectors' covariance, to double precision; None without vectors.

    ``vectors`` holds finite ``embedding`` values. One pass is made per step, as
    many as the vectors have components unless ``steps`` says fewer; fewer do
    for wide vectors whose variance falls off quickly. The driver gets one short
    vector per pass.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None
    blocks = _blocks(vectors, width)
    count, *sums = map(int, _summed(blocks, width, lambda x: np.append(len(x), x.sum(0)), "decimal(38,0)"))
    mean = np.array([total / count for total in sums])

    def product(v: np.ndarray) -> np.ndarray:
        def both(rows):
            centred = rows - mean
            return (centred @ v) @ centred

        return np.array(_summed(blocks, width, both))

    total = _summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / count
    steps = min(width, max(steps or width, components))
    rights, small = bidiagonalise(product, width, steps)
    _, deviations, turned = np.linalg.svd(small)
    kept = min(components, width)
    variances = deviations[:kept] ** 2 / count
    variances[variances <= 1e-14 * max(total, 0)] = 0
    found = Whitening(count, sums, rights @ turned[:kept].T, variances, total)
    scaled = (found.components * found.scales)[:, variances > 0]

    def covariance(rows):
        white = (rows - mean) @ scaled
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    if not scaled.shape[1]:
        return found
    moments = np.array(_summed(blocks, width, covariance)) / count
    means, squares = moments[: scaled.shape[1]], moments[scaled.shape[1] :].reshape(scaled.shape[1], -1)
    error = np.abs(squares - np.outer(means, means) - np.eye(len(means))).max()
    return Whitening(count, sums, found.components, variances, total, float(error))


def _deviations(rows: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact squared distances between ``count`` times a row and the sums; None beyond 64 bits."""
    rough = (((rows - np.array([total / count for total in sums])) * count) ** 2).sum(1)
    if rough.max(initial=0) < 2**61 and max(map(abs, sums), default=0) < 2**61 and np.abs(rows).max(initial=0) * count < 2**61:
        return ((count * rows - np.array(sums)) ** 2).sum(1).tolist()
    exact = [sum((count * x - total) ** 2 for x, total in zip(row, sums, strict=True)) for row in rows.tolist()]
    return [value if value < 2**63 else None for value in exact]


def whitened_vectors(vectors: DataFrame, components: int = 8, steps: int | None = None) -> DataFrame:
    """Every vector projected on the leading components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A
    component c counts as floor(1024 * c) + 100000. Vectors that are null or
    hold null, non-finite or huge (2**40 and more) components are left out, and
    missing trailing components are 0. Repeated rows count as often as they
    occur. Returns one row per vector and component: ``vec_id``, ``component``
    from 1, ``n`` vectors in all, ``deviation`` (squared distance of n times the
    vector from the sums, null beyond 64 bits), ``whitened`` (null along
    directions without variance), ``explained`` share of the variance, and
    ``identity_error``, how far the whitened covariance is from the identity.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    sound = vectors.where(is_finite()).where(~F.exists("embedding", lambda x: F.abs(x) >= _LARGEST)).select("vec_id", "embedding")
    model = train_whitening(sound, components, steps)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    kept = len(model.variances)
    shares = model.variances / model.total_variance if model.total_variance else np.zeros(kept)

    def project(batches):
        for batch in batches:
            rows = _grid(batch.column("embedding"), len(model.sums))
            white = (rows - model.mean) @ model.components * model.scales
            deviations = pa.array(_deviations(rows, model.count, model.sums), pa.int64())
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), model.count)),
                    deviations.take(each),
                    pa.array(white.ravel(), pa.float64(), from_pandas=True),
                    pa.array(np.tile(shares, len(rows))),
                    pa.array(np.full(len(each), model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return sound.mapInArrow(project, schema)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """All embeddings on the eight leading components of their covariance."""
    return whitened_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
