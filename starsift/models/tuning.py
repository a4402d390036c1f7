"""Tune the regularization strength of the bias model."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    get,
    isnotnull,
    lit,
    md5,
    row_number,
    substring,
    when,
)

from starsift.functions.statistics import rmse
from starsift.functions.vectors import array_of, sql_double
from starsift.models.bias import ENTITY_FACTORS, BiasModel
from starsift.models.fitting import BiasGrid, ModelConfig, fit_bias_model
from starsift.models.folds import build_folds
from starsift.models.scoring import fit_and_score
from starsift.operators.split import Split, split_ratings
from starsift.storage.scratch import materialize, release, scratch_scope

# Candidate regularization strengths: 0 to 10 in steps of 0.25.
LAMBDAS = tuple(step / 4 for step in range(41))
COARSE_LAMBDAS = (0.0, 2.0, 4.0, 6.0, 8.0, 10.0)


@dataclass(frozen=True)
class LambdaSweep:
    """Four-factor models fitted over a lambda grid, with their ``lam, rmse, is_best`` table."""

    grid: BiasGrid
    errors: DataFrame

    def model(self, lam: float) -> BiasModel:
        """Return the model for a lambda in the grid, without refitting."""
        return self.grid.model(self.grid.settings.index(ModelConfig(lam)))


def sweep_lambdas(
    split: Split, movies: DataFrame | None = None, lambdas: Sequence[float] = LAMBDAS
) -> LambdaSweep:
    """Fit a model per lambda on the training set and score it on the validation set."""
    fit, errors = fit_and_score(
        split, [ModelConfig(lam) for lam in lambdas], movies=movies
    )
    errors = errors.select(
        get_candidate_value(lambdas).alias("lam"), rmse_if_fully_scored()
    )
    return LambdaSweep(fit.grid, flag_best_candidate(errors, "lam"))


def get_candidate_value(values: Sequence[float]) -> Column:
    """Return the element of `values` at the ``candidate`` index of a `BiasGrid.errors` row."""
    return get(array_of(map(sql_double, values)), "candidate")


def rmse_if_fully_scored() -> Column:
    """Return the ``rmse`` of a `BiasGrid.errors` row, or null if any rating was not scored."""
    return when(col("n_scored") == col("n"), col("rmse")).alias("rmse")


def flag_best_candidate(errors: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add an ``is_best`` flag for the candidate with the lowest RMSE, compared to 12 decimals."""
    rmse_window = Window.orderBy(F.round("rmse", 12).asc_nulls_last(), *tie_breakers)
    is_best = (row_number().over(rmse_window) == 1) & isnotnull("rmse")
    return errors.withColumn("is_best", is_best)


def get_best_candidate(errors: DataFrame) -> Row | None:
    """Return the row flagged by `flag_best_candidate`, or None if there was nothing to score."""
    return errors.filter("is_best").first()


def sweep_movie_and_user_lambdas(
    split: Split, lambdas: Sequence[float] = COARSE_LAMBDAS
) -> DataFrame:
    """Return the two-factor model's RMSE for each combination of ``lam_movie`` and ``lam_user``."""
    configs = [
        ModelConfig(lam_movie, lam_user)
        for lam_movie, lam_user in product(lambdas, repeat=2)
    ]
    _, errors = fit_and_score(split, configs, ENTITY_FACTORS)
    grid_errors = errors.select(
        get_candidate_value([config.lam for config in configs]).alias("lam_movie"),
        get_candidate_value([config.user_lam for config in configs]).alias("lam_user"),
        rmse_if_fully_scored(),
    )
    return flag_best_candidate(grid_errors, "lam_movie", "lam_user")


def tune_on_inner_split(
    split: Split, movies: DataFrame, inner_seed: int = 2
) -> DataFrame:
    """Tune ``lam`` within the training set, then refit and score once on the validation set.

    The validation set is held out from tuning, so its RMSE is not optimistically biased.
    """
    inner_split = split_ratings(split.train, seed=inner_seed)
    best = get_best_candidate(sweep_lambdas(inner_split, movies).errors)
    lam = inner_rmse = validation_rmse = None
    if best:
        lam, inner_rmse = best.lam, best.rmse
        predictions = fit_bias_model(split.train, lam, movies=movies).predict(
            split.validation
        )
        validation_rmse = predictions.agg(rmse(col("prediction"))).first()[0]
    metrics = {"lam": lam, "inner_rmse": inner_rmse, "validation_rmse": validation_rmse}
    return inner_split.stacked().agg(
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
        expr("count_if(split = 'train') AS inner_train_rows"),
        expr("count_if(split = 'validation') AS inner_validation_rows"),
    )


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    n_folds: int = 5,
    lambdas: Sequence[float] = LAMBDAS,
) -> DataFrame:
    """Return the RMSE per lambda and fold, with each lambda's ``mean_rmse`` across folds.

    Folds are assigned by hashing the user and movie ids, so duplicate ratings cannot leak between
    training and validation data. Rows whose user or movie occurs in no other fold aren't scored.
    All folds are fitted together.
    """
    digest = md5(concat_ws("|", "user_id", "movie_id"))
    fold_id = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds
    with_fold = ratings.select("user_id", "movie_id", "rating", fold_id.alias("fold"))
    spark = ratings.sparkSession
    fold_ratings = materialize(with_fold, compact=True)
    configs = [ModelConfig(lam) for lam in lambdas]

    with scratch_scope():
        _, errors = fit_and_score(build_folds(fold_ratings, movies, n_folds), configs)
        errors = spark.createDataFrame(materialize(errors).toArrow())
    release(fold_ratings)
    # Generate every (fold, candidate) pair so that empty folds also appear in the output.
    fold_candidates = spark.range(n_folds, numPartitions=1).selectExpr(
        "int(id) AS fold", f"explode(sequence(0, {len(configs) - 1})) AS candidate"
    )
    return fold_candidates.join(errors, ["fold", "candidate"], "left").select(
        "fold",
        get_candidate_value(lambdas).alias("lam"),
        coalesce("n_scored", lit(0)).alias("n_scored"),
        "rmse",
        avg("rmse").over(Window.partitionBy("candidate")).alias("mean_rmse"),
    )
