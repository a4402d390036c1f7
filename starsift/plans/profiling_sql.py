"""Reference SQL for `starsift.plans.profiling`."""

from starsift.plans.common_sql import (
    FEATURES_CTE,
    MOVIE_GENRES_CTE,
    SPLIT_CTES,
    SUMMARY_AGGREGATES,
    build_column_profile_sql,
)

_LABEL = r"regexp_replace(CAST(rating AS VARCHAR), '\.0$', '')"

RATING_OVERVIEW = """
SELECT count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, n / nullif(n_users, 0) AS ratings_per_user,
       n / nullif(n_movies, 0) AS ratings_per_movie
FROM ratings"""

RATING_FREQUENCY = f"""
SELECT rating, {_LABEL} AS label, CAST(row_number() OVER (ORDER BY rating) AS INTEGER) AS level,
       count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*), rating) AS INTEGER) AS frequency_rank
FROM ratings GROUP BY rating"""

USER_SUMMARY = f"SELECT user_id, {SUMMARY_AGGREGATES} FROM ratings GROUP BY user_id"

MOVIE_SUMMARY = f"SELECT movie_id, {SUMMARY_AGGREGATES} FROM ratings GROUP BY movie_id"

RELEASE_YEAR_SUMMARY = f"""
WITH {FEATURES_CTE}
SELECT release_year,
       CAST(row_number() OVER (ORDER BY release_year NULLS LAST) AS INTEGER) AS series_no, {SUMMARY_AGGREGATES}
FROM featured GROUP BY release_year"""

GENRE_SUMMARY = f"WITH {FEATURES_CTE} SELECT genres, {SUMMARY_AGGREGATES} FROM featured GROUP BY genres"

SINGLE_GENRE_SUMMARY = f"""
WITH {MOVIE_GENRES_CTE}
SELECT genre, {SUMMARY_AGGREGATES}, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM ratings JOIN movie_genres USING (movie_id) GROUP BY genre"""

MOVIE_AGE_PROFILE = f"""
WITH {FEATURES_CTE}
SELECT rating_year - release_year AS age_years, {SUMMARY_AGGREGATES}, count(DISTINCT movie_id) AS n_movies
FROM featured GROUP BY age_years"""

MONTHLY_RATING_TREND = f"""
WITH {FEATURES_CTE},
dated AS (
    SELECT *, ts = min(ts) OVER (PARTITION BY user_id) AS is_first
    FROM featured WHERE ts IS NOT NULL)
SELECT rating_year, rating_month, {SUMMARY_AGGREGATES}, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_first) AS new_users,
       CAST(sum(count(*)) OVER (ORDER BY rating_year, rating_month) AS BIGINT) AS running_n
FROM dated GROUP BY rating_year, rating_month"""

_SUMMARY_KEYS = {
    "user_summary": "user_id",
    "movie_summary": "movie_id",
    "release_year_summary": "release_year",
    "genre_summary": "genres",
}
_SUMMARIES = ", ".join(
    f"{table} AS (SELECT {key}, {SUMMARY_AGGREGATES} FROM featured GROUP BY {key})"
    for table, key in _SUMMARY_KEYS.items()
)
_PROFILES = " UNION ALL ".join(
    build_column_profile_sql(table, column)
    for table, key in _SUMMARY_KEYS.items()
    for column in (key, "n", "mean_rating", "sd_rating")
)
DESCRIBE_GROUP_SUMMARIES = f"""
WITH {FEATURES_CTE}, {_SUMMARIES}
SELECT table_name AS summary_name, * EXCLUDE (table_name, kind) FROM ({_PROFILES})"""

_ENTITIES = """entities AS (
    SELECT 'user_id' AS dimension, user_id AS id, count(*) AS n, sum(rating) AS total
    FROM ratings GROUP BY user_id
    UNION ALL SELECT 'movie_id', movie_id, count(*), sum(rating) FROM ratings GROUP BY movie_id)"""

ACTIVITY_LOG_HISTOGRAMS = f"""
WITH {_ENTITIES},
widths AS (
    SELECT dimension, (log10(max(n)) - log10(min(n))) / 19 AS w, min(n) AS fewest
    FROM entities GROUP BY dimension),
binned AS (
    SELECT dimension,
           CASE WHEN w = 0 THEN 0 ELSE CAST(ceil(log10(n) / w - 0.5 - 1e-11) AS INTEGER) END AS bin
    FROM entities JOIN widths USING (dimension)),
bins AS (
    SELECT dimension, CAST(unnest(generate_series(min(bin), max(bin))) AS INTEGER) AS bin
    FROM binned GROUP BY dimension)
SELECT dimension, bin,
       CASE WHEN w = 0 THEN fewest ELSE pow(10, (bin - 0.5) * w) END AS lower_edge,
       CASE WHEN w = 0 THEN fewest ELSE pow(10, (bin + 0.5) * w) END AS upper_edge,
       (SELECT count(*) FROM binned b WHERE b.dimension = bins.dimension AND b.bin = bins.bin) AS n
FROM bins JOIN widths USING (dimension)"""

ACTIVITY_DENSITY_GRID = f"""
WITH {_ENTITIES}
SELECT dimension, CAST(ceil(sqrt(pow(2, length(bin(n * n)) - 1))) AS BIGINT) AS n_from,
       floor(4 * total / n) / 4 AS mean_from, count(*) AS n_keys,
       CAST(sum(n) AS BIGINT) AS n_ratings
FROM entities GROUP BY ALL"""

POPULARITY_DECILES = f"""
WITH {_ENTITIES},
placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY dimension ORDER BY n DESC, id) - 1)
                  // count(*) OVER (PARTITION BY dimension) + 1 AS decile
    FROM entities)
SELECT dimension, CAST(decile AS INTEGER) AS decile, count(*) AS n_keys,
       CAST(sum(n) AS BIGINT) AS n, sum(total) / sum(n) AS mean_rating,
       sum(sum(n)) OVER (PARTITION BY dimension ORDER BY decile)
           / sum(sum(n)) OVER (PARTITION BY dimension) AS running_share
FROM placed GROUP BY dimension, decile"""


def _build_top_ten_sql(summary_sql: str, key: str, **orderings: str) -> str:
    rankings_sql = " UNION ALL ".join(f"""SELECT '{name}' AS ranking,
                   (row_number() OVER (ORDER BY {order_by}, {key} NULLS LAST))::INTEGER AS rank, *
            FROM summary QUALIFY rank <= 10""" for name, order_by in orderings.items())
    return f"WITH summary AS ({summary_sql}) {rankings_sql}"


USER_ACTIVITY_RANKINGS = _build_top_ten_sql(
    USER_SUMMARY, "user_id", most="n DESC", least="n"
)

MOVIE_POPULARITY_RANKINGS = _build_top_ten_sql(
    MOVIE_SUMMARY, "movie_id", most="n DESC", least="n"
)

GENRE_RANKINGS = _build_top_ten_sql(
    GENRE_SUMMARY,
    "genres",
    most_rated="n DESC",
    least_rated="n",
    best="mean_rating DESC",
    worst="mean_rating",
)

EXACT_DISTINCT_RATERS = f"""
WITH {FEATURES_CTE}
SELECT ['genres_year', 'genres', 'year', 'all'][1 + grouping(genres, rating_year)] AS scope,
       genres, rating_year, count(*) AS n, count(DISTINCT user_id) AS users
FROM featured GROUP BY CUBE (genres, rating_year)"""

_KEYS_AS_TEXT = {"rating": _LABEL} | {
    key: f"{key}::VARCHAR" for key in _SUMMARY_KEYS.values()
}
PROFILE_TRAINING_SET = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"SELECT '{key}' AS dimension, {key_expr} AS group_key, {SUMMARY_AGGREGATES} FROM train GROUP BY {key}"
    for key, key_expr in _KEYS_AS_TEXT.items()
)
