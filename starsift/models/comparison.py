"""Fit and compare six additive models of increasing complexity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, least, lit

from starsift.models.bias import ALL_FACTORS
from starsift.models.fitting import BiasGrid, GridFitResult, ModelConfig
from starsift.models.scoring import fit_and_score
from starsift.models.tuning import (
    LAMBDAS,
    get_best_candidate,
    rmse_if_fully_scored,
    flag_best_candidate,
    get_candidate_value,
)
from starsift.operators.split import Split
from starsift.storage.scratch import materialize

# Display names for models 1 to 6.
MODEL_NAMES = (
    "Just the average",
    "Movie Effect Model",
    "Movie+User Effect Model",
    "Movie+User+Year Effect Model",
    "Movie+User+Year+genres Effect Model",
    "Movie+User+Year+genres Regularized Model",
)
REGULARIZED_MODEL_NO = len(MODEL_NAMES)
PREDICTION_COLUMNS = tuple(f"prediction_{no}" for no in range(1, len(MODEL_NAMES) + 1))

# Models 1 to 5 use the first 0 to 4 effects of this single unregularized fit. It differs from the
# regularized model at lambda = 0 because its genres effect is fitted without the year effect.
_UNREGULARIZED_CONFIG = ModelConfig(0.0, chained=False)
_MODEL_CONFIGS = (*(ModelConfig(lam) for lam in LAMBDAS), _UNREGULARIZED_CONFIG)


@dataclass(frozen=True)
class ModelComparison:
    """The fitted models and their validation error per ``model_no`` and ``lam``."""

    fit: GridFitResult
    validation: DataFrame
    errors: DataFrame

    @property
    def grid(self) -> BiasGrid:
        """The full model grid, including effects for all users."""
        return self.fit.grid

    def leaderboard(self) -> DataFrame:
        """Return ``model_no, method, rmse``, using the best lambda for the regularized model."""
        method = element_at(lit(list(MODEL_NAMES)), col("model_no"))
        best_errors = self.errors.groupBy("model_no").agg(F.min("rmse").alias("rmse"))
        return best_errors.select("model_no", method.alias("method"), "rmse")

    def sweep(self) -> DataFrame:
        """Return ``lam, rmse, is_best`` for the regularized model."""
        regularized_errors = self.errors.filter(col("model_no") == REGULARIZED_MODEL_NO)
        return flag_best_candidate(regularized_errors.select("lam", "rmse"), "lam")

    def unscored_rows(self) -> int:
        """Return the number of validation rows whose user or movie is not in the training set."""
        return self.errors.first().n_unscored

    def predictions(self) -> DataFrame:
        """Return each validation rating with the columns ``prediction_1`` to ``prediction_6``."""
        best = get_best_candidate(self.sweep())
        config_indices = LAMBDAS.index(best.lam) if best else 0, _MODEL_CONFIGS.index(
            _UNREGULARIZED_CONFIG
        )
        grid = self.fit.for_held_out.narrowed(*config_indices)
        prediction_exprs = [*_get_unregularized_predictions(grid), grid.prediction(0)]
        return grid.attach(self.validation).selectExpr(
            "user_id",
            "movie_id",
            "rating",
            *(
                f"{expr} AS {name}"
                for expr, name in zip(prediction_exprs, PREDICTION_COLUMNS)
            ),
        )


def compare_models(split: Split, movies: DataFrame | None = None) -> ModelComparison:
    """Fit all six models together on the training set, and score them on the validation set."""
    unregularized = [
        (_MODEL_CONFIGS.index(_UNREGULARIZED_CONFIG), n_factors)
        for n_factors in range(REGULARIZED_MODEL_NO - 1)
    ]
    regularized = [
        (config_index, len(ALL_FACTORS)) for config_index in range(len(LAMBDAS))
    ]
    fit_result, errors = fit_and_score(
        split, _MODEL_CONFIGS, movies=movies, candidates=unregularized + regularized
    )
    errors = errors.select(
        least(col("candidate") + 1, lit(REGULARIZED_MODEL_NO)).alias("model_no"),
        get_candidate_value([0.0] * len(unregularized) + list(LAMBDAS)).alias("lam"),
        rmse_if_fully_scored(),
        (col("n") - col("n_scored")).alias("n_unscored"),
    )
    return ModelComparison(fit_result, split.validation, materialize(errors))


def _get_unregularized_predictions(grid: BiasGrid) -> list[str]:
    config_index = grid.settings.index(_UNREGULARIZED_CONFIG)
    return [
        grid.prediction(config_index, n_factors)
        for n_factors in range(REGULARIZED_MODEL_NO - 1)
    ]
