import numpy as np
import pytest
from starsift.operators.spline import fit_spline_trend
from starsift.plans import profiling, profiling_sql
from tests.support import run_sql, table


def make_points_df(spark, x, y):
    return table(spark, [*zip(x, y), (None, 1.0), (1.0, None)], "x double, y double")


def trend_to_array(trend_df) -> np.ndarray:
    rows = trend_df.orderBy("point_no").collect()
    assert [row.point_no for row in rows] == list(range(1, 81))
    return np.array(rows)[:, 1:].T


def fit_reference_spline(x, y) -> np.ndarray:
    """Fit a reference penalized spline to all points using a truncated power basis.

    The penalty is integrated numerically and its weight is selected by grid search.
    """
    x_min, x_range = x.min(), np.ptp(x)
    knots = (np.quantile(np.unique(x), np.linspace(0, 1, 10)) - x_min) / x_range

    def truncated_power_terms(t, power):
        terms = np.clip(t[:, None] - knots[:-1], 0, None) ** power / (1 - knots[:-1])
        return terms[:, :-1] - terms[:, -1:]

    def build_basis(t):
        return np.column_stack([np.ones(len(t)), t, truncated_power_terms(t, 3)])

    midpoints = (np.arange(200_000) + 0.5) / 200_000
    penalty_root = np.pad(
        np.linalg.qr(
            6 * truncated_power_terms(midpoints, 1) / len(midpoints) ** 0.5, "r"
        ),
        ((0, 0), (2, 0)),
    )
    design = build_basis((x - x_min) / x_range)
    target = np.pad(y, (0, 8))

    def fit_with_penalty(log_penalty):
        q, r = np.linalg.qr(np.vstack([design, np.exp(log_penalty / 2) * penalty_root]))
        deviance = np.sum((target - q @ (q.T @ target)) ** 2)
        score = (len(y) - 2) * np.log(deviance) + 2 * np.log(np.abs(np.diag(r))).sum()
        return score - 8 * log_penalty, np.linalg.solve(r, q.T @ target), r, deviance

    _, beta, r, deviance = min(
        map(fit_with_penalty, np.arange(-22, 14, 0.02)), key=lambda fit: fit[0]
    )
    grid = np.linspace(0, 1, 80)
    fit = build_basis(grid) @ beta
    se = np.linalg.norm(build_basis(grid) @ np.linalg.inv(r), axis=1) * np.sqrt(
        deviance / (len(y) - 2)
    )
    return np.array([x_min + x_range * grid, fit, se, fit - 1.96 * se, fit + 1.96 * se])


@pytest.mark.parametrize("bend", [0.0, 1.0], ids=["line", "wave"])
def test_spline_matches_reference_fit(spark, bend):
    rng = np.random.default_rng(3)
    x = np.floor(rng.exponential(40, 500))
    y = 3 + x / 300 + bend * np.sin(x / 25) + rng.normal(0, 0.4, len(x))
    actual = trend_to_array(fit_spline_trend(make_points_df(spark, x, y), "x", "y"))
    np.testing.assert_allclose(actual, fit_reference_spline(x, y), atol=2e-3)


@pytest.mark.parametrize(
    ("summary", "data"),
    [
        pytest.param(
            sql,
            data,
            id=f"{query.__name__}-{data}",
            marks=pytest.mark.runs(query, data),
        )
        for query, sql in [
            (profiling.spline_trend_user, profiling_sql.USER_SUMMARY),
            (profiling.spline_trend_movie, profiling_sql.MOVIE_SUMMARY),
        ]
        for data in ("odd_dir", "small_dir")
    ],
)
def test_activity_trends_match_reference_fit(request, result, summary, data):
    group_stats = run_sql(summary, request.getfixturevalue(data))
    expected = fit_reference_spline(
        group_stats["n"].to_numpy() * 1.0, group_stats["mean_rating"].to_numpy()
    )
    np.testing.assert_allclose(trend_to_array(result), expected, atol=2e-3)


def test_spline_fits_extreme_x_outlier(spark):
    x = np.append(np.arange(1.0, 400), 1e12)
    y = np.append(
        3 + np.sin(x[:-1] / 40) + np.random.default_rng(1).normal(0, 0.1, 399), 4.5
    )
    _, fit, se, *_ = trend_to_array(
        fit_spline_trend(make_points_df(spark, x, y), "x", "y")
    )
    assert (fit[0], fit[-1]) == (
        pytest.approx(3, abs=0.1),
        pytest.approx(4.5, abs=1e-6),
    )
    assert se[-1] == pytest.approx(0.1, abs=0.02)


def test_spline_is_flat_for_constant_y(spark):
    _, fit, se, *_ = trend_to_array(
        fit_spline_trend(make_points_df(spark, np.arange(11.0), [4.0] * 11), "x", "y")
    )
    np.testing.assert_allclose([fit - 4, se], 0, atol=1e-6)
