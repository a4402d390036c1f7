"""Fit a penalised natural cubic spline to any number of points.

The curve is a cubic between adjacent knots, so the fit needs only a few sufficient statistics per
interval. Spark computes the knots and those statistics, leaving a 10x10 problem for the driver.
The smoothing penalty is chosen by restricted maximum likelihood (Wood 2011).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit

from starsift.functions.statistics import moment_aggregates, sums
from starsift.functions.vectors import array_of, sql_double
from starsift.operators.curves import CURVE_POINTS, build_curve_df, build_empty_curve_df
from starsift.operators.describe import compute_exact_quantiles
from starsift.storage.scratch import materialize, release, row_count

NUM_KNOTS = 10
_Z_SCORE_95 = 1.96


def _evaluate_cubic_basis(t):
    """Evaluate the four basis functions of a spline segment at `t` in [0, 1], a Column or array.

    The last two vanish at both endpoints. Unlike a monomial basis, they therefore lose no precision
    when one hot key makes the last interval millions of times wider than the others.
    """
    return [1 - t, t, t * (1 - t) * (t - 2), t * (1 - t) * (-t - 1)]


@dataclass(frozen=True)
class _Basis:
    """A natural cubic spline basis, parameterised by the spline's values at the knots."""

    knots: np.ndarray
    # For each interval, maps the knot values to the coefficients of the four basis functions.
    pieces: np.ndarray
    # Maps the knot values to a vector whose squared norm is the integral of f''(x)^2.
    roughness: np.ndarray

    @classmethod
    def on(cls, knots: np.ndarray) -> "_Basis":
        widths = np.diff(knots)
        identity = np.eye(len(knots))
        second_diffs = np.diff(np.diff(identity, axis=0) / widths[:, None], axis=0)
        off_diagonal = np.diag(widths[1:-1] / 6, 1)
        tridiagonal = (
            np.diag((widths[:-1] + widths[1:]) / 3) + off_diagonal + off_diagonal.T
        )
        curvature = np.pad(np.linalg.solve(tridiagonal, second_diffs), ((1, 1), (0, 0)))
        left, right = (
            side * widths[:, None] ** 2 / 6 for side in (curvature[:-1], curvature[1:])
        )
        pieces = np.stack([identity[:-1], identity[1:], left, right], axis=1)
        roughness = np.linalg.solve(np.linalg.cholesky(tridiagonal), second_diffs)
        return cls(knots, pieces, roughness)

    def at(self, x: np.ndarray) -> np.ndarray:
        interval = np.searchsorted(self.knots[1:-1], x)
        t = (x - self.knots[interval]) / np.diff(self.knots)[interval]
        return np.einsum(
            "sn,nsk->nk", np.array(_evaluate_cubic_basis(t)), self.pieces[interval]
        )


@dataclass(frozen=True)
class _NormalEquations:
    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float


def fit_spline_trend(
    df: DataFrame, x: str, y: str, n_points: int = CURVE_POINTS
) -> DataFrame:
    """Fit the trend of `y` over `x`, with a 95% confidence band.

    The result is empty unless `x` has more distinct values than there are knots. Knots are placed
    at evenly spaced quantiles of the distinct `x` values. ``se`` is the posterior standard
    deviation of the curve.
    """
    x_value = col(x).cast("double").alias("value")
    moments_df = materialize(
        df.dropna(subset=[x, y]).groupBy(x_value).agg(*moment_aggregates(y))
    )
    if row_count(moments_df) <= NUM_KNOTS:
        return build_empty_curve_df(df.sparkSession)
    basis = _Basis.on(_compute_knots(moments_df))
    coefficients, covariance_root = _fit(
        basis, _build_normal_equations(moments_df, basis)
    )
    release(moments_df)

    grid = np.linspace(basis.knots[0], basis.knots[-1], n_points)
    design_matrix = basis.at(grid)
    se = np.linalg.norm(design_matrix @ covariance_root, axis=1)
    return build_curve_df(
        df.sparkSession, grid, design_matrix @ coefficients, se, _Z_SCORE_95
    )


def _compute_knots(moments_df: DataFrame) -> np.ndarray:
    probabilities = {f"knot_{i}": i / (NUM_KNOTS - 1) for i in range(NUM_KNOTS)}
    distinct_df = moments_df.select("value", lit(1).alias("n"))
    return np.array(compute_exact_quantiles(distinct_df, [], probabilities).first())


def _build_normal_equations(moments_df: DataFrame, basis: _Basis) -> _NormalEquations:
    interval = expr(
        " + ".join(f"int(value > {sql_double(knot)})" for knot in basis.knots[1:-1])
    )
    knots = array_of(map(sql_double, basis.knots))
    start = get(knots, "interval")
    end = get(knots, col("interval") + 1)
    xtx_exprs = (
        f"sum(n * shape[{i}] * shape[{j}])" for i in range(4) for j in range(4)
    )
    interval_stats = (
        moments_df.withColumn("interval", interval)
        .withColumn("t", (col("value") - start) / (end - start))
        .withColumn("shape", array(*_evaluate_cubic_basis(col("t"))))
        .groupBy("interval")
        .agg(
            array_of(xtx_exprs).alias("xtx"),
            array_of(f"sum(total * shape[{i}])" for i in range(4)).alias("xty"),
            *sums("n", "squares"),
        )
        .collect()
    )
    segments = [(basis.pieces[row.interval], row) for row in interval_stats]
    return _NormalEquations(
        n=sum(row.n for row in interval_stats),
        xtx=sum(
            piece.T @ np.reshape(row.xtx, (4, 4)) @ piece for piece, row in segments
        ),
        xty=sum(piece.T @ row.xty for piece, row in segments),
        yty=sum(row.squares for row in interval_stats),
    )


def _fit(basis: _Basis, equations: _NormalEquations) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted values at the knots and a square root of their covariance matrix.

    The fit uses a basis that is orthonormal on the data and diagonalises the penalty. A penalty
    then only scales each coordinate, so the likelihood of each candidate is cheap to evaluate.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(equations.xtx)).T
    _, singular_values, rotation = np.linalg.svd(basis.roughness @ whitening)
    eigenvectors = whitening @ rotation.T
    eigenvalues = singular_values**2
    projected_y = eigenvectors.T @ equations.xty
    penalty_rank = len(eigenvalues)
    unpenalised_rss = max(equations.yty - projected_y @ projected_y, 1e-30)
    residual_dof = equations.n - (NUM_KNOTS - penalty_rank)

    def compute_penalised_rss_increase(penalty):
        return (penalty * eigenvalues / (1 + penalty * eigenvalues)) @ projected_y[
            :penalty_rank
        ] ** 2

    # Grid-search the log penalty from no smoothing to a linear fit, refining around the best value.
    low = -np.log(eigenvalues[0]) - 25
    high = -np.log(eigenvalues[-1]) + 25
    for _ in range(3):
        log_penalties, step = np.linspace(low, high, 2001, retstep=True)
        penalties = np.exp(log_penalties)[:, None]
        deviance = residual_dof * np.log1p(
            compute_penalised_rss_increase(penalties) / unpenalised_rss
        )
        deviance += np.log1p(1 / (penalties * eigenvalues)).sum(axis=1)
        best_log_penalty = log_penalties[np.argmin(deviance)]
        low = best_log_penalty - step
        high = best_log_penalty + step

    shrinkage = np.concatenate(
        [
            1 / (1 + np.exp(best_log_penalty) * eigenvalues),
            np.ones(NUM_KNOTS - penalty_rank),
        ]
    )
    noise_variance = (
        unpenalised_rss + compute_penalised_rss_increase(np.exp(best_log_penalty))
    ) / residual_dof
    return eigenvectors @ (shrinkage * projected_y), eigenvectors * np.sqrt(
        shrinkage * noise_variance
    )
