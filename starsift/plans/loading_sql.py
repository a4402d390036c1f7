"""Reference SQL for `starsift.plans.loading`."""

from starsift.plans.common_sql import FEATURES_CTE, RATING_DATE, RELEASE_YEAR

VALIDATED_RATING_LINES_CTE = r"""judged_rating_lines AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_movie_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN coalesce(TRY_CAST(f[3] AS DOUBLE), 0) NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
            THEN 'off_scale' END AS reason
    FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, '::')] AS f FROM rating_lines))"""

QUARANTINE_RATING_LINES = f"""
WITH {VALIDATED_RATING_LINES_CTE}
SELECT line_id, file_name, line, reason FROM judged_rating_lines WHERE reason IS NOT NULL"""

RATING_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT user_id, movie_id, rating, title, genres, {RATING_DATE} AS rating_date,
       rating_year, rating_month, release_year
FROM featured"""

_DATA_QUALITY_CHECKS = {
    "repeated_row": (
        "count(*) - count(DISTINCT (user_id, movie_id, rating, ts))",
        "ratings",
    ),
    "repeated_pair": ("count(*) - count(DISTINCT (user_id, movie_id))", "ratings"),
    "missing_ts": ("count(*) - count(ts)", "ratings"),
    "unlisted_movie": (
        "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))",
        "ratings",
    ),
    "rated_before_release": (
        "count(*) FILTER (rating_year < release_year)",
        "featured",
    ),
    "unrated_movie": (
        "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings))",
        "movies",
    ),
    "no_release_year": (f"count(*) - count({RELEASE_YEAR})", "movies"),
    "no_genres": ("count(*) FILTER (coalesce(genres, '') = '')", "movies"),
}
AUDIT_RATING_TABLES = f"WITH {FEATURES_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, {count_sql} AS n, count(*) AS n_total FROM {table}"
    for name, (count_sql, table) in _DATA_QUALITY_CHECKS.items()
)

UNUSUAL_RATERS = """
WITH compared AS (
    SELECT user_id, rating,
           (sum(rating) OVER movie - sum(rating) OVER pair)
               / nullif(count(*) OVER movie - count(*) OVER pair, 0) AS consensus
    FROM ratings
    WINDOW movie AS (PARTITION BY movie_id), pair AS (PARTITION BY movie_id, user_id)),
users AS (
    SELECT user_id, count(*) AS n, sqrt(avg(pow(rating - consensus, 2))) AS rms_gap,
           CASE WHEN min(rating) < max(rating) AND min(consensus) < max(consensus)
                THEN corr(rating, consensus) END AS agreement,
           min(rating) = max(rating) AS is_constant
    FROM compared WHERE consensus IS NOT NULL GROUP BY user_id HAVING count(*) >= 20)
SELECT user_id, n, rms_gap, agreement,
       CASE WHEN is_constant THEN 'constant' WHEN round(agreement, 9) < 0 THEN 'contrary'
            ELSE 'ordinary' END AS verdict
FROM users"""

MERGE_DUPLICATE_MOVIES = r"""
WITH entries AS (
    SELECT movie_id, count(rating) AS n_before, sum(rating) AS total,
           CASE WHEN regexp_matches(trim(title, ' '), '\([0-9]{4}\)\z')
                THEN translate(trim(title, ' '),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                ELSE movie_id::VARCHAR END AS name
    FROM movies LEFT JOIN ratings USING (movie_id)
    GROUP BY movie_id, title
)
SELECT movie_id, first(movie_id) OVER (same ORDER BY n_before DESC, movie_id) AS kept_id,
       count(*) OVER same AS n_entries, n_before, (sum(n_before) OVER same)::BIGINT AS n,
       sum(total) OVER same / sum(n_before) OVER same AS mean_rating
FROM entries
WINDOW same AS (PARTITION BY name)
"""

EXPORT_RATING_ARCHIVES = r"""
WITH numbered AS (
    SELECT dense_rank() OVER by_user AS user_no, rank() OVER by_user - 1 AS earlier,
           movie_id, rating, ts
    FROM ratings
    WHERE movie_id BETWEEN 0 AND 999999999999999999
    WINDOW by_user AS (ORDER BY user_id)
), written AS (
    SELECT movie_id,
           rtrim(regexp_replace(regexp_replace(coalesce(title, ''), '[\r\n]', ' ', 'g'),
                                ':+', ':', 'g'), ':') AS title,
           regexp_replace(coalesce(genres, ''), '[\r\n]', ' ', 'g') AS genres
    FROM movies
)
SELECT (earlier // 1000000 + 1) || '.zip' AS file_name, user_no, movie_id, rating, ts, title, genres
FROM numbered LEFT JOIN written USING (movie_id)
"""
