"""Plain Python reference implementations of parsing, splitting and the additive bias models.

Tests compare the Spark implementations against these.
"""

import hashlib
import math
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np


def parse_rating_line(line: str) -> tuple | str:
    """Parse a rating line field by field, returning its values or the rejection reason."""
    fields = [field.strip(" ") for field in line.split("::")]
    if not line.strip(" "):
        return "blank"
    if len(fields) != 4:
        return "field_count"
    patterns = {
        "user_id": "[0-9]{1,18}",
        "movie_id": "[0-9]{1,18}",
        "rating": r"[0-9]+(\.[0-9]+)?",
    }
    for field, (name, pattern) in zip(fields, patterns.items()):
        if not re.fullmatch(pattern, field):
            return f"bad_{name}"
    if 2 * Fraction(fields[2]) not in range(1, 11):
        return "off_scale"
    ts = int(fields[3]) if re.fullmatch("-?[0-9]{1,10}", fields[3]) else None
    return int(fields[0]), int(fields[1]), float(fields[2]), ts


def parse_movie_line(line: str) -> tuple | None:
    """Parse a movie line, returning None if its id is invalid."""
    movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
    return (
        (int(movie_id), title, genres)
        if re.fullmatch(" *[0-9]{1,18} *", movie_id)
        else None
    )


def assign_holdout(rows: list[tuple], share: str = "0.1", seed: int = 1) -> list[tuple]:
    """Append a stratum and a holdout flag to each ``(user, movie, rating, ts, *text)`` row."""
    ratings = [row[2] for row in rows]
    cut_points = set(np.quantile(ratings, [0.25, 0.5, 0.75, 1])) - {min(ratings)}

    def sort_key(row: tuple) -> tuple:
        hash_input = "|".join(
            str(part) for part in (seed, row[0], row[1], row[3]) if part is not None
        )
        tiebreakers = [(value is None, value) for value in row[4:]]
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2], tiebreakers

    strata = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        strata[sum(1 for cut_point in cut_points if cut_point < row[2])].append(row)
    return [
        (*row, stratum, rank < math.ceil(Fraction(share) * len(stratum_rows)))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(stratum_rows)
    ]


def split(rows: list[tuple], share: str = "0.1", seed: int = 1) -> tuple[list, list]:
    """Split rows into training and validation sets."""
    flagged_rows = assign_holdout(rows, share, seed)
    train_users, train_movies = (
        {row[i] for row in flagged_rows if not row[-1]} for i in (0, 1)
    )
    splits = ([], [])
    for row in flagged_rows:
        splits[row[-1] and row[0] in train_users and row[1] in train_movies].append(
            row[:-2]
        )
    return splits


def predictions(
    train: list, rows: list, reg_param: float, chained: bool = True
) -> list[np.ndarray]:
    """Predict ``(rating, movie, user, year, genres)`` rows using the first 0 to 4 bias terms."""
    global_mean = np.mean([row[0] for row in train])
    residuals = [row[0] - global_mean for row in train]
    stage_predictions = [np.full(len(rows), global_mean)]
    for factor in (1, 2, 3, 4):
        groups = defaultdict(list)
        for row, residual in zip(train, residuals):
            groups[row[factor]].append(residual)
        biases = {
            key: sum(values) / (len(values) + reg_param)
            for key, values in groups.items()
        }
        if chained or factor < 3:
            residuals = [
                residual - biases[row[factor]]
                for row, residual in zip(train, residuals)
            ]
        stage_predictions.append(
            stage_predictions[-1] + [biases.get(row[factor], 0.0) for row in rows]
        )
    return stage_predictions


def leaderboard(train: list, validation: list) -> tuple[list[float], float]:
    """Return the validation RMSE of the six models and the best regularization parameter.

    Input rows are ``(user, movie, rating, ts, title, genres)``.
    """

    def extract_features(row: tuple) -> tuple:
        year = (row[4] or "")[:-1][-4:].strip(" ")
        is_integer = (
            year.isascii() and (year[1:] if year[:1] in "+-" else year).isdigit()
        )
        return row[2], row[1], row[0], int(year) if is_integer else None, row[5]

    def compute_rmse(predicted: np.ndarray) -> float:
        return math.sqrt(np.mean((predicted - [row[0] for row in validation]) ** 2))

    train, validation = list(map(extract_features, train)), list(
        map(extract_features, validation)
    )
    grid_results = [
        (compute_rmse(predictions(train, validation, step / 4)[-1]), step / 4)
        for step in range(41)
    ]
    best_rmse, best_reg_param = min(grid_results)
    return [
        *map(compute_rmse, predictions(train, validation, 0, chained=False)),
        best_rmse,
    ], best_reg_param
