"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the ``support`` fraction of a group's vectors whose
covariance has the smallest determinant. It is computed with concentration steps (C-steps): select
the vectors nearest to the current estimate and refit, which never increases the determinant
(Rousseeuw and Van Driessen, 1999).

Each group is hash-partitioned into blocks, and each block is fitted within one task. For
single-block groups that result is final. Larger groups start from their best block estimate and
run distributed C-steps over all their vectors: moments are aggregated by distance bin, and the
nearest bins produce the next estimate.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, sqrt, struct

from caseloom.llm.batches import map_chunks
from caseloom.operators.joins import look_up
from caseloom.session import materialize, ship_package

BLOCK_ROWS = 2_000
# Convergence threshold: stop once the log-determinant decreases by less than this.
TOLERANCE = 0.002

_BINS_PER_DOUBLING = 32
_ESTIMATE_SCHEMA = "center array<double>, whitening array<double>, log_det double"


@dataclass(frozen=True)
class CovarianceEstimate:
    """A center and covariance; ``whitening`` is the inverse Cholesky factor in row-major order."""

    center: np.ndarray
    whitening: np.ndarray
    log_det: float

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        whitening = np.reshape(self.whitening, (len(self.center), -1))
        return np.square((vectors - self.center) @ whitening.T).sum(axis=1)


def mahalanobis_distance(vector_column: str, n_dimensions: int) -> Column:
    """Return the Mahalanobis distance of an array column from the estimate in the same row."""
    centred = [f"({vector_column}[{k}] - center[{k}])" for k in range(n_dimensions)]
    whitened = (
        " + ".join(
            f"whitening[{row * n_dimensions + k}] * {centred[k]}"
            for k in range(row + 1)
        )
        for row in range(n_dimensions)
    )
    return sqrt(expr(" + ".join(f"pow({term}, 2)" for term in whitened)))


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums as one matrix that is additive over rows."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return augmented.T @ augmented


@dataclass(frozen=True)
class ConcentrationStep:
    """Parameters and numerical routines for the C-step.

    The squares of ``min_spreads`` are added to the variances as regularization. Otherwise, a
    dimension in which most vectors are equal would put all other vectors at infinite distance.
    """

    min_spreads: tuple[float, ...]
    support: float = 0.75

    def __post_init__(self) -> None:
        if not 0.5 <= self.support <= 1 or min(self.min_spreads) <= 0:
            raise ValueError(
                "The support must be from 0.5 to 1, and every spread positive"
            )

    @cached_property
    def _consistency(self) -> float:
        """Correction factor for variance lost by trimming a normal distribution to ``support``."""
        n_dimensions = len(self.min_spreads)
        radii = np.linspace(0, math.sqrt(n_dimensions) + 8, 4096)
        density = radii ** (n_dimensions - 1) * np.exp(-(radii**2) / 2)
        in_support = np.cumsum(density) <= self.support * density.sum()
        return n_dimensions / np.average(
            radii[in_support] ** 2, weights=density[in_support]
        )

    def _from_moments(self, moments: np.ndarray) -> CovarianceEstimate:
        center = moments[0, 1:] / moments[0, 0]
        trimmed_covariance = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        return self._from_covariance(center, self._consistency * trimmed_covariance)

    def _from_covariance(
        self, center: np.ndarray, covariance: np.ndarray
    ) -> CovarianceEstimate:
        factor = np.linalg.cholesky(covariance + np.diag(np.square(self.min_spreads)))
        return CovarianceEstimate(
            center, np.linalg.inv(factor).ravel(), 2 * np.log(factor.diagonal()).sum()
        )

    def of_block(self, vectors: np.ndarray) -> CovarianceEstimate:
        """Fit from median/MAD and classical starts; return the fit with the lower determinant."""
        median = np.median(vectors, axis=0)
        scaled_mad = 1.4826 * np.median(np.abs(vectors - median), axis=0)
        robust_start = self._from_covariance(median, np.diag(scaled_mad**2))
        starts = robust_start, self._from_moments(_compute_moments(vectors))
        return min(
            (self._converge(vectors, start) for start in starts),
            key=lambda fit: fit.log_det,
        )

    def _converge(
        self, vectors: np.ndarray, estimate: CovarianceEstimate
    ) -> CovarianceEstimate:
        n_nearest = math.ceil(self.support * len(vectors))
        prev_log_det = math.inf
        while True:
            order = np.argpartition(estimate.squared_distances(vectors), n_nearest - 1)
            estimate = self._from_moments(_compute_moments(vectors[order[:n_nearest]]))
            if prev_log_det - estimate.log_det < TOLERANCE:
                return estimate
            prev_log_det = estimate.log_det

    def of_bins(self, moments: np.ndarray) -> CovarianceEstimate:
        """Run one C-step on per-bin moments, nearest first; the cutoff bin gets partial weight."""
        counts = moments[:, 0, 0]
        remaining_support = self.support * counts.sum() - (np.cumsum(counts) - counts)
        return self._from_moments(
            np.tensordot(np.clip(remaining_support / counts, 0, 1), moments, 1)
        )


def _estimate_to_table(estimate: CovarianceEstimate, **columns: object) -> pa.Table:
    return pa.Table.from_pylist([columns | vars(estimate)])


def estimate_group_covariances(
    vectors: DataFrame,
    group_sizes: DataFrame,
    c_step: ConcentrationStep,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Estimate ``center``, ``whitening`` and ``log_det`` per ``group`` from all of its vectors.

    ``vectors`` has a long ``group``, a finite ``vector`` and a ``row_hash`` that varies within a
    group. ``group_sizes`` lists the groups to estimate and their ``n_rows``. Both should be cheap
    to read.
    """
    n_dimensions = len(c_step.min_spreads)

    def fit_block(block: pa.Table) -> pa.Table:
        flat = block.sort_by("row_hash")["vector"].combine_chunks().flatten().to_numpy()
        key = {name: block[name][0].as_py() for name in ("group", "block", "n_blocks")}
        estimate = c_step.of_block(flat.reshape(-1, n_dimensions))
        return _estimate_to_table(
            estimate, **key, vectors=flat.tobytes() if key["n_blocks"] > 1 else b""
        )

    ship_package(vectors.sparkSession)
    blocks = materialize(
        look_up(
            vectors.select("group", "row_hash", "vector"),
            group_sizes,
            "group",
            "row_hash",
            "inner",
        )
        .withColumn("n_blocks", ceil(col("n_rows") / block_rows))
        .withColumn("block", pmod("row_hash", "n_blocks"))
        .groupBy("group", "block", "n_blocks")
        .applyInArrow(
            fit_block,
            f"group long, block long, n_blocks long, vectors binary, {_ESTIMATE_SCHEMA}",
        )
    )
    columns = "group", "center", "whitening", "log_det"
    converged = blocks.filter("n_blocks = 1").select(*columns)
    multi_block = blocks.filter("n_blocks > 1")

    best_fits = multi_block.groupBy("group").agg(
        F.min(struct("log_det", "center", "whitening")).alias("e")
    )
    unconverged = materialize(
        best_fits.selectExpr(
            "group", "e.center", "e.whitening", "double('inf') AS log_det"
        )
    )
    while not unconverged.isEmpty():
        updated = materialize(_run_concentration_step(multi_block, unconverged, c_step))
        converged = converged.union(
            updated.filter(f"gain < {TOLERANCE}").select(*columns)
        )
        unconverged = updated.filter(f"gain >= {TOLERANCE}").select(*columns)
    return converged


def _run_concentration_step(
    blocks: DataFrame, estimates: DataFrame, c_step: ConcentrationStep
) -> DataFrame:
    """Run one distributed C-step per group in ``estimates``; ``gain`` is the ``log_det`` drop."""
    n_dimensions = len(c_step.min_spreads)
    matrix_dim = n_dimensions + 1

    def compute_bin_moments(chunk: pa.RecordBatch) -> list[tuple]:
        rows = []
        for block in chunk.to_pylist():
            vectors = np.frombuffer(block["vectors"]).reshape(-1, n_dimensions)
            estimate = CovarianceEstimate(
                np.array(block["center"]), block["whitening"], block["log_det"]
            )
            bins = np.floor(
                np.log2(1 + estimate.squared_distances(vectors)) * _BINS_PER_DOUBLING
            )
            rows += [
                (
                    block["group"],
                    estimate.log_det,
                    bin_id,
                    _compute_moments(vectors[bins == bin_id]).ravel(),
                )
                for bin_id in np.unique(bins)
            ]
        return rows

    def update_estimate(bins: pa.Table) -> pa.Table:
        flat = bins.sort_by("bin")["moments"].combine_chunks().flatten().to_numpy()
        estimate = c_step.of_bins(flat.reshape(-1, matrix_dim, matrix_dim))
        gain = bins["before"][0].as_py() - estimate.log_det
        return _estimate_to_table(estimate, group=bins["group"][0].as_py(), gain=gain)

    block_vectors = blocks.select("group", "block", "vectors")
    blocks_with_estimates = look_up(block_vectors, estimates, "group", "block", "inner")
    schema = "group long, before double, bin double, moments array<double>"
    sum_exprs = ", ".join(f"sum(moments[{k}])" for k in range(matrix_dim * matrix_dim))
    return (
        map_chunks(
            blocks_with_estimates, compute_bin_moments, schema, payload="vectors"
        )
        .groupBy("group", "before", "bin")
        .agg(expr(f"array({sum_exprs}) AS moments"))
        .groupBy("group")
        .applyInArrow(update_estimate, f"group long, gain double, {_ESTIMATE_SCHEMA}")
    )
