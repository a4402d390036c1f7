"""Reference SQL for `starsift.plans.splitting`."""

from starsift.operators.features import FEATURE_COLUMNS
from starsift.plans.common_sql import SPLIT_CTES, build_column_profile_sql

STRATIFIED_HOLDOUT = f"""
WITH {SPLIT_CTES} SELECT user_id, movie_id, rating, ts, stratum, held FROM flagged"""

COLD_START_RETURNS = f"""
WITH {SPLIT_CTES},
checked AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM flagged WHERE NOT held) AS new_user,
              movie_id NOT IN (SELECT movie_id FROM flagged WHERE NOT held) AS new_movie
    FROM flagged WHERE held)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN new_user AND new_movie THEN 'unseen_both' WHEN new_user THEN 'unseen_user'
            ELSE 'unseen_movie' END AS reason
FROM checked WHERE new_user OR new_movie"""

PREPARE_TRAIN_VALIDATION = f"WITH {SPLIT_CTES} SELECT * EXCLUDE (ts) FROM labelled"

SPLIT_BALANCE = f"""
WITH {SPLIT_CTES}
SELECT rating, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_validation,
       n_validation / count(*) AS validation_share
FROM labelled GROUP BY rating"""

PREVIEW_SPLITS = f"""
WITH {SPLIT_CTES}
SELECT split,
       CAST(row_number() OVER (PARTITION BY split ORDER BY user_id, movie_id, ts NULLS LAST, rating)
            AS INTEGER) AS row_no,
       * EXCLUDE (split, ts)
FROM labelled QUALIFY row_no <= 6"""

_PROFILES = " UNION ALL ".join(
    build_column_profile_sql(table, column)
    for table in ("train", "validation")
    for column in FEATURE_COLUMNS
)
DESCRIBE_SPLITS = f"""
WITH {SPLIT_CTES} SELECT table_name AS split, * EXCLUDE (table_name) FROM ({_PROFILES})"""
