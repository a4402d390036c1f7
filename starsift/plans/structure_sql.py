"""Reference SQL for `starsift.plans.structure`: the residual matrix used as input to the SVD."""

from starsift.plans.common_sql import FEATURES_CTE, build_model_ctes

PAIR_RESIDUALS = f"""
WITH {FEATURES_CTE}, {build_model_ctes("featured")}
SELECT user_id, movie_id, avg(rating - mu - b_movie - b_user) AS value
FROM with_user GROUP BY ALL"""
