"""Reference SQL for `starsift.plans.evaluation`."""

from starsift.models.comparison import MODEL_NAMES
from starsift.plans.common_sql import (
    ALL_LAMBDAS,
    EFFECT_ROWS,
    FEATURES_CTE,
    SPLIT_CTES,
    build_model_ctes,
    build_predictions_sql,
    build_rmse_sql,
    build_split_ctes,
)


def _build_sweep_ctes(prefix: str = "") -> str:
    """Build ``scored``, ``sweep`` and ``best`` CTEs over `build_split_ctes` with this `prefix`."""
    return f"""
    {build_model_ctes(f"{prefix}train", ALL_LAMBDAS, prefix)},
    {prefix}scored AS ({build_predictions_sql(f"{prefix}validation", prefix)}),
    {prefix}sweep AS (
        SELECT lam, count(prediction) AS n_scored, {build_rmse_sql()} AS rmse
        FROM ({ALL_LAMBDAS}) LEFT JOIN {prefix}scored USING (lam) GROUP BY lam),
    {prefix}best AS (
        SELECT * FROM {prefix}sweep WHERE rmse IS NOT NULL ORDER BY round(rmse, 12), lam LIMIT 1)"""


_SWEEP = f"{SPLIT_CTES}, {_build_sweep_ctes()}"

LAMBDA_SWEEP = f"""
WITH {_SWEEP} SELECT lam, rmse, lam IN (SELECT lam FROM best) AS is_best FROM sweep"""

_SIX_PREDICTIONS = f"""
{_SWEEP}, {build_model_ctes("train", "SELECT 0 AS lam", "plain_", chained=False)},
six_predictions AS (
    SELECT user_id, movie_id, rating, mu AS prediction_1, mu + b_movie AS prediction_2,
           mu + b_movie + b_user AS prediction_3, mu + b_movie + b_user + b_year AS prediction_4,
           prediction AS prediction_5, prediction_6
    FROM ({build_predictions_sql("validation", "plain_")})
    JOIN (SELECT DISTINCT user_id, movie_id, prediction AS prediction_6
          FROM scored SEMI JOIN best USING (lam)) USING (user_id, movie_id))"""

VALIDATION_PREDICTIONS = f"WITH {_SIX_PREDICTIONS} SELECT * FROM six_predictions"

MODEL_LEADERBOARD = f"WITH {_SIX_PREDICTIONS} " + " UNION ALL ".join(
    f"SELECT {model_no} AS model_no, '{method}' AS method, {build_rmse_sql(f'prediction_{model_no}')} AS rmse"
    " FROM six_predictions"
    for model_no, method in enumerate(MODEL_NAMES, start=1)
)

TUNE_AND_PUBLISH_MODEL = f"""
WITH {_SWEEP}
SELECT * FROM (
    {EFFECT_ROWS}
    UNION ALL SELECT 'mu', NULL, (SELECT count(*) FROM train), mu, lam FROM mean_fit)
WHERE lam = coalesce((SELECT lam FROM best), 0)"""

NESTED_LAMBDA_TUNING = f"""
WITH {SPLIT_CTES}, {build_split_ctes("train", 2, "inner_")}, {_build_sweep_ctes("inner_")},
{build_model_ctes("train", "SELECT lam FROM inner_best")}
SELECT (SELECT lam FROM inner_best) AS lam, (SELECT rmse FROM inner_best) AS inner_rmse,
       (SELECT {build_rmse_sql()} FROM ({build_predictions_sql("validation")})) AS validation_rmse,
       (SELECT count(*) FROM inner_train) AS inner_train_rows,
       (SELECT count(*) FROM inner_validation) AS inner_validation_rows"""

_FOLD_SWEEPS = ", ".join(
    f"""fold{k}_train AS (SELECT * FROM folded WHERE fold <> {k}),
        fold{k}_validation AS (SELECT * FROM folded WHERE fold = {k}), {_build_sweep_ctes(f"fold{k}_")}"""
    for k in range(5)
)
_FOLD_ERRORS = " UNION ALL ".join(
    f"SELECT {k} AS fold, * FROM fold{k}_sweep" for k in range(5)
)
CROSS_VALIDATED_LAMBDA = f"""
WITH {FEATURES_CTE},
folded AS (
    SELECT *, CAST('0x' || left(md5(user_id || '|' || movie_id), 8) AS BIGINT) % 5 AS fold
    FROM featured),
{_FOLD_SWEEPS}
SELECT *, avg(rmse) OVER (PARTITION BY lam) AS mean_rmse FROM ({_FOLD_ERRORS})"""

SEPARATE_LAMBDA_GRID = f"""
WITH {SPLIT_CTES},
steps AS (SELECT CAST(range AS DOUBLE) * 2 AS lam FROM range(6)),
grid AS (
    SELECT a.lam AS lam_movie, b.lam AS lam_user, (SELECT avg(rating) FROM train) AS mu
    FROM steps a, steps b),
by_movie AS (
    SELECT lam_movie, lam_user, mu, movie_id, sum(rating - mu) / (count(*) + lam_movie) AS b_movie
    FROM train, grid GROUP BY lam_movie, lam_user, mu, movie_id),
by_user AS (
    SELECT lam_movie, lam_user, user_id,
           sum(rating - mu - b_movie) / (count(*) + lam_user) AS b_user
    FROM train JOIN by_movie USING (movie_id) GROUP BY lam_movie, lam_user, user_id),
errors AS (
    SELECT lam_movie, lam_user, {build_rmse_sql("mu + b_movie + b_user")} AS rmse
    FROM validation JOIN by_movie USING (movie_id) JOIN by_user USING (lam_movie, lam_user, user_id)
    GROUP BY ALL)
SELECT lam_movie, lam_user, rmse,
       rmse IS NOT NULL
           AND row_number() OVER (ORDER BY round(rmse, 12), lam_movie, lam_user) = 1 AS is_best
FROM grid LEFT JOIN errors USING (lam_movie, lam_user)"""

ERROR_BY_SUPPORT = f"""
WITH {SPLIT_CTES}, {build_model_ctes("train", "SELECT unnest([0, 5]) AS lam")}
SELECT CAST(pow(10, floor(log10(n_user + 0.5))) AS BIGINT) AS user_band,
       CAST(pow(10, floor(log10(n_movie + 0.5))) AS BIGINT) AS movie_band,
       count(*) FILTER (lam = 0) AS n,
       {build_rmse_sql("if(lam = 0, prediction, NULL)")} AS rmse_plain,
       {build_rmse_sql("if(lam = 5, prediction, NULL)")} AS rmse_shrunk,
       avg(prediction - rating) FILTER (lam = 5) AS bias_shrunk
FROM ({build_predictions_sql("validation")}) GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {SPLIT_CTES}, {build_model_ctes("train")}
SELECT floor(round(prediction, 9) * 4) / 4 AS bucket, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {build_rmse_sql()} AS rmse,
       {build_rmse_sql("least(greatest(prediction, 0.5), 5)")} AS rmse_clipped
FROM ({build_predictions_sql("validation")}) GROUP BY bucket"""

YEARLY_BACKTEST = f"""
WITH {FEATURES_CTE},
years AS (
    SELECT rating_year AS test_year, count(*) AS n_test
    FROM featured WHERE ts IS NOT NULL GROUP BY ALL),
past AS (
    SELECT test_year, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY test_year) AS mu
    FROM years JOIN featured ON rating_year < test_year),
by_movie AS (
    SELECT test_year, movie_id, sum(rating - mu) / (count(*) + 5) AS b_movie
    FROM past GROUP BY ALL),
by_user AS (
    SELECT test_year, user_id, any_value(mu) AS mu,
           sum(rating - mu - b_movie) / (count(*) + 5) AS b_user
    FROM past JOIN by_movie USING (test_year, movie_id) GROUP BY ALL),
errors AS (
    SELECT test_year, count(*) AS n_scored, {build_rmse_sql("mu + b_movie + b_user")} AS rmse,
           {build_rmse_sql("mu")} AS rmse_mean
    FROM (SELECT *, rating_year AS test_year FROM featured)
    JOIN by_movie USING (test_year, movie_id) JOIN by_user USING (test_year, user_id) GROUP BY ALL)
SELECT test_year, (SELECT count(*) FROM past p WHERE p.test_year = years.test_year) AS n_train,
       n_test, coalesce(n_scored, 0) AS n_scored, rmse, rmse_mean
FROM years LEFT JOIN errors USING (test_year)"""
