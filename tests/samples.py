"""Synthetic test data, including deliberately malformed text and corrupt archives."""

import random
import zipfile
from datetime import datetime

import numpy as np

from tests.support import zip_bytes

RECEIVED_AT = datetime(2025, 1, 1)
EPOCH_SECONDS_2020 = 1_577_836_800
SECONDS_PER_YEAR = 31_557_600

EDGE_CASE_MOVIES = [
    (1, "Quiet Harbour, The (1994)", "Saga|Courtship"),
    (2, '"Quoted" Tale, A (1998)', "Courtship|Saga"),
    (3, None, None),
    (4, "", ""),
    (5, "3456", "saga"),
    (6, "Late (1995) ", " Saga | Chase |Saga|"),
    (7, "Λυρ🎞 (2001)", "Épopée"),
    (8, "No Year", "|"),
    (9, "Signed (-12 )", "🎞"),
    (10, "Tabbed (\t999)", "Ｚ"),
    (99, "Never Rated (2000)", "Chase"),
]

EDGE_CASE_RATING_LINES = [
    "7::1::4.5::1400000000",
    "7::1::4.5::1400000000",
    " 007 :: 2 :: 02.50 :: -1 ",
    "8::500::5::1400000000000",
    "8::2::3::",
    "8::2::3:::",
    "",
    "   ",
    "user::film::stars::time",
    "7::1::4",
    "7::1::4::5::web",
    "7\t::1::4::5",
    "7::４２::4::5",
    "1234567890123456789::1::4::5",
    "7::1::3,5::5",
    "7::1::.5::5",
    "7::1::4.25::5",
    "7::1::0::5",
]

EDGE_CASE_MOVIE_LINES = [
    "1::Quiet Harbour, The (1994)::Saga|Courtship",
    '2::"Unclosed (1998)::Saga',
    "2::A::B (1999)::Farce",
    "3::::",
    "4",
    " 200 ::Colon (2019):::Saga",
    "",
    "id::name::kinds",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables, with ratings skewed to one movie, one user and one duplicated row."""
    rng = random.Random(7)
    genres = ["Chase", "Farce", "Chase|Farce"]
    movies = EDGE_CASE_MOVIES + [
        (movie, f"Film {movie} ({1960 + 3 * movie})", rng.choice(genres))
        for movie in range(11, 25)
    ]

    def sample_rating() -> float:
        return rng.randint(1, 10) / 2

    def sample_ts() -> int | None:
        valid_ts = EPOCH_SECONDS_2020 + rng.randrange(3 * SECONDS_PER_YEAR)
        return rng.choices(
            [valid_ts, None, 0, -1, EPOCH_SECONDS_2020 - 1], [40, 2, 1, 1, 1]
        )[0]

    users = [*range(1, 25), 2**40, 2**62 + 1]
    ratings = [
        (rng.choice(users), rng.randint(1, 27), sample_rating(), sample_ts())
        for _ in range(500)
    ]
    ratings += [(100 + user, 1, sample_rating(), sample_ts()) for user in range(200)]
    ratings += [
        (5, rng.randint(1, 90), sample_rating(), sample_ts()) for _ in range(200)
    ]
    ratings += [(50, movie, 3.0, sample_ts()) for movie in range(1, 26)]
    ratings += [(600 + i, 600 + i, sample_rating(), sample_ts()) for i in range(30)]
    ratings += [(6, 2, 4.0, EPOCH_SECONDS_2020 + 5)] * 300 + ratings[:20]

    def make_event(event_id: int) -> tuple:
        user = rng.choices([rng.choice(users), 900 + event_id % 5, None], [16, 3, 1])[0]
        movie = rng.choices([rng.randint(1, 27), 1, 950, None], [12, 6, 1, 1])[0]
        rating = rng.choices(
            [sample_rating(), None, float("nan"), 7.0, 3.3], [30, 1, 1, 1, 1]
        )[0]
        valid_ts = (
            EPOCH_SECONDS_2020
            + 5 * SECONDS_PER_YEAR
            + 86_400 * rng.randrange(5)
            + 900 * rng.randrange(12)
        )
        ts = rng.choices(
            [valid_ts, valid_ts + 1, None, -1, sample_ts()], [20, 8, 1, 1, 3]
        )[0]
        return event_id, user, movie, rating, ts, RECEIVED_AT

    feed = [make_event(event_id) for event_id in range(400)]
    for event_id, (user, movie, _, ts) in enumerate(ratings[:9], start=1000):
        feed.append((event_id, user, movie, 1.5, ts, RECEIVED_AT))
    pairs = [
        (1, 1),
        (1, 1),
        (None, 1),
        (1, None),
        (None, None),
        (1, 99),
        (777, 3),
        (2, 26),
        (2, 3),
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": [
            (i, f"r{i % 2}.dat", line) for i, line in enumerate(EDGE_CASE_RATING_LINES)
        ],
        "movie_lines": [
            (i, f"m{i % 2}.dat", line) for i, line in enumerate(EDGE_CASE_MOVIE_LINES)
        ],
        "rating_archives": [
            (i, f"{i}.zip", data) for i, data in make_edge_case_archives().items()
        ],
        "rating_feed": feed + feed[:30] + [feed[3]] * 200,
        "score_requests": [
            (request_id, *pair) for request_id, pair in enumerate(pairs)
        ],
    }


def make_edge_case_archives() -> dict[int, bytes | None]:
    """Build two valid archives and one invalid archive per failure mode."""
    valid_entries = {
        "drop/ratings.dat": "1::10::4::100\r\n1::10::4::100\r\n\r\n2::11::9::100\r\n2::12::3.5::x",
        "drop/movies.dat": "10::Première (1999)::Saga\n10::Second (2000)::Chase\nid::name::kinds\n",
        "drop/old_ratings.dat": "9::9::1::1\n",
        "drop/Movies.dat": "9::Ignored::\n",
    }
    uncompressed = zip_bytes(valid_entries, zipfile.ZIP_STORED)
    return {
        1: zip_bytes(valid_entries),
        2: zip_bytes({"ratings.dat": "3::10::5::200\n", "movies.dat": ""}),
        3: zip_bytes({"ratings.dat": "4::10::5::200\n"}),
        4: zip_bytes(
            {"a/ratings.dat": "a\n", "b/ratings.dat": "\n", "movies.dat": "m"}
        ),
        5: None,
        6: b"not a zip",
        7: uncompressed[: len(uncompressed) // 2],
        8: uncompressed.replace(b"Ignored", b"Damaged"),
    }


def make_clustered_ratings(
    users: int = 300, movies: int = 60, seed: int = 1
) -> list[tuple]:
    """Generate ratings for three user clusters, each rating its own movies higher and more often."""
    rng = np.random.default_rng(seed)
    movie_bias = rng.normal(0, 0.4, movies)
    rows = []
    for user in range(users):
        in_cluster = np.arange(movies) % 3 == user % 3
        weights = np.where(in_cluster, 8.0, 1.0)
        user_bias = rng.normal(0, 0.3)
        for movie in rng.choice(
            movies, rng.integers(2, 26), False, weights / weights.sum()
        ):
            raw_rating = (
                2.6
                + movie_bias[movie]
                + user_bias
                + 1.2 * in_cluster[movie]
                + rng.normal(0, 0.4)
            )
            rating = float(np.clip(round(2 * raw_rating) / 2, 0.5, 5))
            rows.append(
                (
                    3 * 2**33 + user,
                    int(movie),
                    rating,
                    EPOCH_SECONDS_2020 + 9973 * len(rows),
                )
            )
    return rows + rows[:10] + [(*rows[0][:3], None)]


def make_clustered_movies(movies: int = 60) -> list[tuple]:
    """Build the movie catalogue for `make_clustered_ratings`, omitting movie 0."""
    genres = ("Chase", "Saga|Courtship", "Farce")
    return [
        (movie, f"Film ({1950 + movie})", genres[movie % 3])
        for movie in range(1, movies)
    ]
