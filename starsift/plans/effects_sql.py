"""Reference SQL for `starsift.plans.effects`."""

from starsift.plans.common_sql import (
    EFFECT_ROWS,
    FEATURES_CTE,
    FEATURES,
    MOVIE_GENRES_CTE,
    RELEASE_YEAR,
    VALID_EVENTS_CTE,
    build_model_ctes,
    build_predictions_sql,
)

_UNREGULARIZED_MODEL_CTES = (
    f"{FEATURES_CTE}, {build_model_ctes('featured', 'SELECT 0 AS lam', chained=False)}"
)
_REGULARIZED_MODEL_CTES = f"{FEATURES_CTE}, {build_model_ctes('featured')}"

MOVIE_EFFECTS = f"WITH {_UNREGULARIZED_MODEL_CTES} SELECT movie_id, n_movie AS n, b_movie FROM movie_fit"

USER_EFFECTS = f"WITH {_UNREGULARIZED_MODEL_CTES} SELECT user_id, n_user AS n, b_user FROM user_fit"

YEAR_AND_GENRE_EFFECTS = f"""
WITH {_UNREGULARIZED_MODEL_CTES}
SELECT * EXCLUDE (lam) FROM ({EFFECT_ROWS}) WHERE factor IN ('release_year', 'genres')"""

REGULARIZED_EFFECTS = (
    f"WITH {_REGULARIZED_MODEL_CTES} SELECT * EXCLUDE (lam) FROM ({EFFECT_ROWS})"
)

RATING_MONTH_EFFECTS = f"""
WITH {_REGULARIZED_MODEL_CTES}
SELECT rating_year, rating_month, count(*) AS n,
       sum(rating - mu - b_movie - b_user) / (count(*) + 5) AS b_month
FROM with_user GROUP BY ALL"""

USER_GENRE_AFFINITY = f"""
WITH {_REGULARIZED_MODEL_CTES}, {MOVIE_GENRES_CTE}
SELECT user_id, genre, count(*) AS n,
       sum(rating - mu - b_movie - b_user) / (count(*) + 5) AS affinity
FROM with_user JOIN movie_genres USING (movie_id) GROUP BY ALL"""

SCORE_REQUESTED_PAIRS = f"""
WITH {_REGULARIZED_MODEL_CTES},
requests AS (
    SELECT *, {RELEASE_YEAR} AS release_year FROM score_requests LEFT JOIN movies USING (movie_id))
SELECT request_id, user_id, movie_id,
       CASE WHEN n_user IS NULL AND n_movie IS NULL THEN 'unseen_both'
            WHEN n_user IS NULL THEN 'unseen_user'
            WHEN n_movie IS NULL THEN 'unseen_movie' ELSE 'ok' END AS status,
       prediction
FROM ({build_predictions_sql("requests")})"""

REFRESH_MODEL_WITH_FEED = f"""
WITH {_REGULARIZED_MODEL_CTES}, {VALID_EVENTS_CTE},
together AS (
    SELECT * FROM featured UNION ALL
    SELECT user_id, movie_id, rating, ts, {FEATURES}
    FROM valid_events LEFT JOIN movies USING (movie_id)),
{build_model_ctes("together", prefix="new_")}
SELECT 'movie_id' AS factor, movie_id AS entity_id, coalesce(o.n_movie, 0) AS old_n, f.n_movie AS n,
       o.b_movie AS old_effect, f.b_movie AS effect
FROM new_movie_fit f LEFT JOIN movie_fit o USING (movie_id)
UNION ALL
SELECT 'user_id', user_id, coalesce(o.n_user, 0), f.n_user, o.b_user, f.b_user
FROM new_user_fit f LEFT JOIN user_fit o USING (user_id)"""
