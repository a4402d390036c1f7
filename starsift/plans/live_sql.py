"""Reference SQL for `starsift.plans.live`: final results, computed in batch over the full feed."""

from starsift.plans.common_sql import (
    FEATURES_CTE,
    FEATURES,
    RATING_DATE,
    SUMMARY_AGGREGATES,
    VALID_EVENTS_CTE,
    build_model_ctes,
    build_predictions_sql,
    build_rmse_sql,
)

STREAM_INGEST_RATINGS = f"""
WITH {VALID_EVENTS_CTE}
SELECT event_id, user_id, movie_id, rating, {FEATURES}
FROM valid_events LEFT JOIN movies USING (movie_id)"""

STREAM_UPSERT_CURRENT_RATINGS = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, movie_id, rating, ts, event_id
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM valid_events)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""

STREAM_MOVIE_SUMMARY = f"""
WITH {VALID_EVENTS_CTE}
SELECT movie_id, {SUMMARY_AGGREGATES},
       n * (mean_rating - (SELECT avg(rating) FROM valid_events)) / (n + 5) AS b_movie
FROM valid_events GROUP BY movie_id"""

STREAM_TRENDING_MOVIES = f"""
WITH {VALID_EVENTS_CTE},
windows AS (
    SELECT {RATING_DATE} - CAST(range AS INTEGER) AS window_start, movie_id, count(*) AS n,
           avg(rating) AS mean_rating
    FROM valid_events, range(3) GROUP BY ALL)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, n, mean_rating
FROM windows QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""
WITH {VALID_EVENTS_CTE},
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS after_break
    FROM valid_events),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM paused)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session_no"""

_SCORED_EVENTS_CTES = f"""
{FEATURES_CTE}, {build_model_ctes("featured")}, {VALID_EVENTS_CTE},
featured_events AS (
    SELECT user_id, movie_id, rating, ts, {FEATURES}
    FROM valid_events LEFT JOIN movies USING (movie_id)),
scored_events AS ({build_predictions_sql("featured_events")})"""

STREAM_MODEL_MONITOR = f"""
WITH {_SCORED_EVENTS_CTES}
SELECT {RATING_DATE} AS rating_date, count(*) AS n, count(prediction) AS n_scored,
       {build_rmse_sql()} AS rmse, avg(prediction - rating) AS bias
FROM scored_events GROUP BY rating_date"""

STREAM_USER_EFFECTS = f"""
WITH {_SCORED_EVENTS_CTES},
residuals AS (
    SELECT user_id, false AS is_new, rating - mu - b_movie AS e FROM with_movie
    UNION ALL
    SELECT user_id, true, rating - mu - b_movie FROM scored_events WHERE b_movie IS NOT NULL)
SELECT user_id, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_new,
       sum(e) / (count(*) + 5) AS b_user
FROM residuals GROUP BY user_id HAVING n_new > 0"""
