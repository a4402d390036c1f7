"""Check named queries against plain Python implementations independent of the reference SQL."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, stdev

import numpy as np
import pytest

from starsift.plans import evaluation, loading, profiling, splitting
from tests import brute_force
from tests.samples import (
    make_clustered_movies,
    make_edge_case_tables,
    make_clustered_ratings,
)
from tests.support import assert_same_rows

TABLES = make_edge_case_tables()
CATALOGUE = {movie: (title, genres) for movie, title, genres in TABLES["movies"]}
ROWS = [(*row, *CATALOGUE.get(row[1], (None, None))) for row in TABLES["ratings"]]
TRAIN, VALIDATION = brute_force.split(ROWS)
USER, MOVIE, RATING, TS, TITLE, GENRES = range(6)
EVENTS = {
    event: (*row, *CATALOGUE.get(row[MOVIE], (None, None)))
    for event, *row, _ in sorted(TABLES["rating_feed"], key=lambda row: row[0])
    if None not in row and 2 * row[RATING] in range(1, 11)
}
FACTORS = {
    "movie_id": lambda row: row[MOVIE],
    "user_id": lambda row: row[USER],
    "release_year": lambda row: parse_release_year(row[TITLE]),
    "genres": lambda row: row[GENRES],
}


def run_on_edge_case_tables(query):
    return pytest.mark.runs(query, "odd_dir")


def parse_release_year(title: str | None) -> int | None:
    text = (title or "")[:-1][-4:].strip(" ")
    return int(text) if text.removeprefix("-").isdigit() else None


def parse_genres(genres: str | None) -> set[str]:
    return {name.strip(" ") for name in (genres or "").split("|")} - {""}


def to_date(ts: int) -> date:
    return date(1970, 1, 1) + timedelta(ts // 86_400)


def to_year_month(ts: int | None) -> tuple:
    return (None, None) if ts is None else (to_date(ts).year, to_date(ts).month)


def nulls_last_key(value) -> tuple:
    return value is None, value


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def summary(rows) -> tuple:
    ratings = [row[RATING] for row in rows]
    return len(ratings), fmean(ratings), stdev(ratings) if ratings[1:] else None


def summarize_groups(rows, key) -> list[tuple]:
    return [(value, *summary(group)) for value, group in group_rows(rows, key).items()]


def compute_regularized_means(rows, key, value_fn, lam: float = 5) -> dict:
    return {
        k: sum(map(value_fn, group)) / (len(group) + lam)
        for k, group in group_rows(rows, key).items()
    }


def fit_movie_user_effects(
    rows, movie_lam: float = 5, user_lam: float = 5
) -> tuple[float, dict, dict]:
    mean = fmean(row[RATING] for row in rows)
    movie_effects = compute_regularized_means(
        rows, lambda r: r[MOVIE], lambda r: r[RATING] - mean, movie_lam
    )
    user_effects = compute_regularized_means(
        rows,
        lambda r: r[USER],
        lambda r: r[RATING] - mean - movie_effects[r[MOVIE]],
        user_lam,
    )
    return mean, movie_effects, user_effects


def fit_full_model(rows, lam: float = 5) -> tuple[float, dict[str, dict]]:
    mean = fmean(row[RATING] for row in rows)
    effects = {}

    def residual(row: tuple) -> float:
        return (
            row[RATING]
            - mean
            - sum(by_level[FACTORS[name](row)] for name, by_level in effects.items())
        )

    for name, key in FACTORS.items():
        effects[name] = compute_regularized_means(rows, key, residual, lam)
    return mean, effects


def compute_prediction_errors(train, rows, lam: float = 5) -> np.ndarray:
    """Return the full model's prediction minus the actual rating for each row."""
    train, rows = (
        [
            (r[RATING], r[MOVIE], r[USER], parse_release_year(r[TITLE]), r[GENRES])
            for r in dataset
        ]
        for dataset in (train, rows)
    )
    return brute_force.predictions(train, rows, lam)[-1] - [row[0] for row in rows]


def drop_cold_start_rows(train, rows) -> list:
    users, movies = ({row[column] for row in train} for column in (USER, MOVIE))
    return [row for row in rows if row[USER] in users and row[MOVIE] in movies]


def root_mean_square(errors) -> float | None:
    return math.sqrt(fmean(np.square(errors))) if len(errors) else None


@run_on_edge_case_tables(loading.audit_rating_tables)
def test_audit_rating_tables(result):
    years = [
        (to_year_month(row[TS])[0], parse_release_year(row[TITLE])) for row in ROWS
    ]
    rating_checks = {
        "repeated_row": len(ROWS) - len(set(ROWS)),
        "repeated_pair": len(ROWS) - len({row[:2] for row in ROWS}),
        "missing_ts": sum(row[TS] is None for row in ROWS),
        "unlisted_movie": sum(row[MOVIE] not in CATALOGUE for row in ROWS),
        "rated_before_release": sum(
            None not in pair and pair[0] < pair[1] for pair in years
        ),
    }
    movie_checks = {
        "unrated_movie": len(CATALOGUE.keys() - {row[MOVIE] for row in ROWS}),
        "no_release_year": sum(
            parse_release_year(title) is None for title, _ in CATALOGUE.values()
        ),
        "no_genres": sum(not genres for _, genres in CATALOGUE.values()),
    }
    expected = [(*check, len(ROWS)) for check in rating_checks.items()]
    expected += [(*check, len(CATALOGUE)) for check in movie_checks.items()]
    assert all(n for _, n, _ in expected)
    assert_same_rows(result, expected)


@run_on_edge_case_tables(profiling.activity_density_grid)
def test_activity_density_grid(result):
    bin_edges = [math.isqrt(2**step - 1) + 1 for step in range(30)]
    points = [
        (
            name,
            max(edge for edge in bin_edges if edge <= n),
            math.floor(4 * mean) / 4,
            n,
        )
        for name in ("user_id", "movie_id")
        for _, n, mean, _ in summarize_groups(ROWS, FACTORS[name])
    ]
    cells = group_rows(points, lambda point: point[:3])
    expected = [
        (*cell, len(group), sum(point[3] for point in group))
        for cell, group in cells.items()
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(profiling.rating_frequency)
def test_rating_frequency(result):
    counts = Counter(row[RATING] for row in ROWS)
    by_frequency = sorted(counts, key=lambda rating: (counts[rating], rating))
    expected = [
        (rating, f"{rating:g}", level, counts[rating], by_frequency.index(rating) + 1)
        for level, rating in enumerate(sorted(counts), 1)
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(profiling.rating_overview)
def test_rating_overview(result):
    n, mean, _ = summary(ROWS)
    n_users, n_movies = (len({row[column] for row in ROWS}) for column in (USER, MOVIE))
    assert_same_rows(result, [(n, n_users, n_movies, mean, n / n_users, n / n_movies)])


@run_on_edge_case_tables(profiling.release_year_summary)
def test_release_year_summary(result):
    years = sorted(
        summarize_groups(ROWS, lambda row: parse_release_year(row[TITLE])),
        key=lambda s: nulls_last_key(s[0]),
    )
    assert years[0][0] == -12 and years[-1][0] is None
    assert_same_rows(
        result, [(year, rank, *stats) for rank, (year, *stats) in enumerate(years, 1)]
    )


@run_on_edge_case_tables(profiling.genre_summary)
def test_genre_summary(result):
    assert_same_rows(result, summarize_groups(ROWS, lambda row: row[GENRES]))


@run_on_edge_case_tables(profiling.genre_rankings)
def test_genre_rankings(result):
    groups = sorted(
        summarize_groups(ROWS, lambda row: row[GENRES]),
        key=lambda s: nulls_last_key(s[0]),
    )
    sort_orders = {
        "most_rated": (1, -1),
        "least_rated": (1, 1),
        "best": (2, -1),
        "worst": (2, 1),
    }
    expected = [
        (name, rank, *group)
        for name, (column, sign) in sort_orders.items()
        for rank, group in enumerate(
            sorted(groups, key=lambda s: sign * s[column])[:10], 1
        )
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(profiling.single_genre_summary)
def test_single_genre_summary(result):
    exploded = [(*row, genre) for row in ROWS for genre in parse_genres(row[GENRES])]
    groups = group_rows(exploded, lambda row: row[-1])
    expected = [
        (
            genre,
            *summary(rows),
            *(len({row[column] for row in rows}) for column in (MOVIE, USER)),
        )
        for genre, rows in groups.items()
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(profiling.profile_training_set)
def test_profile_training_set(result):
    keys = {"rating": lambda row: f"{row[RATING]:g}"} | FACTORS
    expected = [
        (name, None if value is None else str(value), *stats)
        for name, key in keys.items()
        for value, *stats in summarize_groups(TRAIN, key)
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(splitting.preview_splits)
def test_preview_splits(result):
    def sort_key(row: tuple) -> tuple:
        return row[USER], row[MOVIE], nulls_last_key(row[TS]), row[RATING]

    expected = [
        (
            name,
            row_no,
            *row[:TS],
            *row[TITLE:],
            *to_year_month(row[TS]),
            parse_release_year(row[TITLE]),
        )
        for name, rows in (("train", TRAIN), ("validation", VALIDATION))
        for row_no, row in enumerate(sorted(rows, key=sort_key)[:6], 1)
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(splitting.cold_start_returns)
def test_cold_start_returns(result):
    flagged = brute_force.assign_holdout(TABLES["ratings"])
    users, movies = (
        {row[column] for row in flagged if not row[-1]} for column in (USER, MOVIE)
    )
    reasons = {(0, 1): "unseen_user", (1, 0): "unseen_movie", (0, 0): "unseen_both"}
    holdout = [row[:4] for row in flagged if row[-1]]
    classified = [
        (*row, reasons.get((row[USER] in users, row[MOVIE] in movies)))
        for row in holdout
    ]
    assert_same_rows(result, [row for row in classified if row[-1]])


@run_on_edge_case_tables(splitting.split_balance)
def test_split_balance(result):
    train_counts, val_counts = (
        Counter(row[RATING] for row in rows) for rows in (TRAIN, VALIDATION)
    )
    expected = [
        (
            r,
            train_counts[r],
            val_counts[r],
            val_counts[r] / (train_counts[r] + val_counts[r]),
        )
        for r in train_counts
    ]
    assert_same_rows(result, expected)


@run_on_edge_case_tables(evaluation.point_in_time_predictions)
def test_point_in_time_predictions(result):
    expected = []
    for row in sorted(
        (row[:4] for row in ROWS if row[TS] is not None), key=lambda row: row[TS]
    ):
        history = [prior for prior in expected if prior[TS] < row[TS]]
        mu = fmean([prior[RATING] for prior in history] or [2.75])
        movie_ratings = [
            prior[RATING] for prior in history if prior[MOVIE] == row[MOVIE]
        ]
        user_residuals = [
            prior[RATING] - prior[-2] for prior in history if prior[USER] == row[USER]
        ]
        estimate = (sum(movie_ratings) + 5 * mu) / (len(movie_ratings) + 5)
        prediction = estimate + sum(user_residuals) / (len(user_residuals) + 5)
        expected.append(
            (*row, mu, len(movie_ratings), len(user_residuals), estimate, prediction)
        )
    assert_same_rows(result, expected)


@run_on_edge_case_tables(evaluation.separate_lambda_grid)
def test_separate_lambda_grid(result):
    rmse_by_lambdas = {}
    for lambdas in (
        (float(a), float(b)) for a in range(0, 11, 2) for b in range(0, 11, 2)
    ):
        mean, movie_effects, user_effects = fit_movie_user_effects(TRAIN, *lambdas)
        errors = [
            mean + movie_effects[r[MOVIE]] + user_effects[r[USER]] - r[RATING]
            for r in VALIDATION
        ]
        rmse_by_lambdas[lambdas] = root_mean_square(errors)
    best = min(rmse_by_lambdas, key=rmse_by_lambdas.get)
    assert_same_rows(
        result, [(*pair, rmse, pair == best) for pair, rmse in rmse_by_lambdas.items()]
    )


@run_on_edge_case_tables(evaluation.tune_and_publish_model)
def test_tune_and_publish_model(result):
    lam = brute_force.leaderboard(TRAIN, VALIDATION)[1]
    mean, effects = fit_full_model(TRAIN, lam)
    expected = [
        (
            name,
            None if value is None else str(value),
            len(group),
            effects[name][value],
            lam,
        )
        for name, key in FACTORS.items()
        for value, group in group_rows(TRAIN, key).items()
    ]
    assert_same_rows(result, [("mu", None, len(TRAIN), mean, lam), *expected])


@run_on_edge_case_tables(evaluation.error_by_support)
def test_error_by_support(result):
    support = [Counter(row[column] for row in TRAIN) for column in (USER, MOVIE)]

    def support_buckets(row: tuple) -> tuple:
        return tuple(
            10 ** (len(str(support[column][row[column]])) - 1)
            for column in (USER, MOVIE)
        )

    expected = []
    for buckets, rows in group_rows(VALIDATION, support_buckets).items():
        errors = [compute_prediction_errors(TRAIN, rows, lam) for lam in (0, 5)]
        expected.append(
            (*buckets, len(rows), *map(root_mean_square, errors), fmean(errors[1]))
        )
    assert_same_rows(result, expected)


@run_on_edge_case_tables(evaluation.prediction_calibration)
def test_prediction_calibration(result):
    ratings = [row[RATING] for row in VALIDATION]
    pairs = zip(compute_prediction_errors(TRAIN, VALIDATION) + ratings, ratings)
    expected = []
    for bucket, group in group_rows(
        pairs, lambda pair: math.floor(4 * round(pair[0], 9)) / 4
    ).items():
        predicted, actual = np.array(group).T
        errors = [
            root_mean_square(estimates - actual)
            for estimates in (predicted, predicted.clip(0.5, 5))
        ]
        expected.append((bucket, len(group), fmean(predicted), fmean(actual), *errors))
    assert_same_rows(result, expected)
