"""Reference SQL for `starsift.plans.recommending`."""

from starsift.plans.common_sql import (
    FEATURES_CTE,
    MOVIE_GENRES_CTE,
    SPLIT_CTES,
    build_model_ctes,
    build_predictions_sql,
)

_CANDIDATES_CTE = """candidates AS (
    SELECT u.user_id, m.movie_id, m.n, m.appeal, m.mu + m.appeal + u.b_user AS prediction
    FROM user_fit u,
         (SELECT movie_id, count(*) AS n, any_value(mu) AS mu,
                 any_value(b_movie + b_year + b_genres) AS appeal FROM fitted GROUP BY movie_id) m
    WHERE NOT EXISTS (
        SELECT 1 FROM fitted f WHERE f.user_id = u.user_id AND f.movie_id = m.movie_id))"""


def _build_top_ten_sql(score_expr: str) -> str:
    return f"""
        SELECT user_id, CAST(place AS INTEGER) AS rank, movie_id, prediction
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {score_expr} DESC, movie_id)
                        AS place FROM candidates)
        WHERE place <= 10"""


RECOMMEND_UNSEEN_MOVIES = f"""
WITH {FEATURES_CTE}, {build_model_ctes("featured")}, {_CANDIDATES_CTE} {_build_top_ten_sql("round(appeal, 9)")}"""

RECOMMENDATION_QUALITY = f"""
WITH {SPLIT_CTES}, {build_model_ctes("train")}, {_CANDIDATES_CTE},
methods AS (SELECT unnest(['model', 'popularity']) AS method),
lists AS (
    SELECT 'model' AS method, * FROM ({_build_top_ten_sql("round(appeal, 9)")})
    UNION ALL SELECT 'popularity', * FROM ({_build_top_ten_sql("n")})),
relevant AS (
    SELECT user_id, movie_id FROM validation WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM train),
users AS (
    SELECT method, user_id, count(*) AS wanted, count(rank) AS hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT * FROM methods, relevant) LEFT JOIN lists USING (method, user_id, movie_id)
    GROUP BY ALL)
SELECT method, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
       avg(hits / wanted) AS recall_at_10,
       avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(wanted, 10))])) AS ndcg_at_10
FROM methods LEFT JOIN users USING (method) GROUP BY method"""

TOP_MOVIES_PER_GENRE = f"""
WITH {MOVIE_GENRES_CTE},
scores AS (
    SELECT movie_id, count(*) AS n,
           (sum(rating) + 5 * (SELECT avg(rating) FROM ratings)) / (count(*) + 5) AS score
    FROM ratings GROUP BY movie_id)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)
            AS INTEGER) AS rank,
       movie_id, title, n, score
FROM scores JOIN movie_genres USING (movie_id) JOIN movies USING (movie_id) QUALIFY rank <= 10"""

_NEIGHBOURS_CTES = """
residuals AS (
    SELECT user_id, movie_id, avg(rating - mu - b_movie - b_user) AS e FROM with_user GROUP BY ALL),
similarities AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.e * b.e) / nullif(sqrt(sum(a.e * a.e) * sum(b.e * b.e)), 0)
               * count(*) / (count(*) + 100) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL),
neighbours AS (
    SELECT movie_id,
           CAST(row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS INTEGER)
               AS rank,
           neighbour_id, n_common, similarity
    FROM similarities WHERE n_common >= 5 AND round(similarity, 9) > 0 QUALIFY rank <= 30)"""

SIMILAR_MOVIES = f"WITH {FEATURES_CTE}, {build_model_ctes('featured')}, {_NEIGHBOURS_CTES} SELECT * FROM neighbours"

NEIGHBOUR_PREDICTIONS = f"""
WITH {SPLIT_CTES}, {build_model_ctes("train")}, {_NEIGHBOURS_CTES},
adjustments AS (
    SELECT v.user_id, v.movie_id, count(*) AS used,
           sum(similarity * e) / (sum(similarity) + 0.5) AS adjustment
    FROM (SELECT DISTINCT user_id, movie_id FROM validation) v
    JOIN neighbours n ON n.movie_id = v.movie_id
    JOIN residuals r ON r.user_id = v.user_id AND r.movie_id = n.neighbour_id
    GROUP BY ALL)
SELECT user_id, movie_id, rating, mu + b_movie + b_user AS baseline,
       CAST(coalesce(used, 0) AS INTEGER) AS n_neighbours,
       mu + b_movie + b_user + coalesce(adjustment, 0) AS prediction
FROM ({build_predictions_sql("validation")}) LEFT JOIN adjustments USING (user_id, movie_id)"""
