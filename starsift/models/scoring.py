"""Evaluate a grid of models on holdout ratings during fitting.

Joining the ratings to a fitted grid would shuffle every user's effects for all slots. Instead, the
fit aggregates each rating's residual e after the mean, movie and user effects. The attributes then
add a term a to the prediction, and the sum of (e - a)^2 expands to the sum of e^2 - 2ea + a^2. This
requires only the sum of e per attribute value and a count per combination of values.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.vectors import array_of
from starsift.models.bias import ALL_FACTORS, ENTITY_FACTORS, join_factor_tables
from starsift.models.fitting import (
    BiasGrid,
    GridFitResult,
    ModelConfig,
    fit_grid_with_holdout,
)
from starsift.models.folds import CrossValidationFolds
from starsift.models.histories import FOLD_COLUMN, MODEL_STAGES
from starsift.operators.joins import can_broadcast
from starsift.operators.split import Split
from starsift.session import run_concurrently
from starsift.storage.scratch import materialize

# If the attributes reduce the squared error below this fraction, cancellation loses precision.
_MIN_RESIDUAL_FRACTION = 0.01


def fit_and_score(
    split: Split,
    settings: Sequence[ModelConfig],
    factors: Sequence[str] = ALL_FACTORS,
    movies: DataFrame | None = None,
    candidates: Sequence[tuple[int, int]] | None = None,
) -> tuple[GridFitResult, DataFrame]:
    """Fit a grid on the training set and return it with its validation `BiasGrid.errors`.

    A candidate is a (slot, number of factors) pair; the default is every slot with all factors.
    `CrossValidationFolds` supply their own movies and produce errors per ``fold``. An empty fold
    may be missing from the result.
    """
    tally = split.tally if isinstance(split, CrossValidationFolds) else None
    fit_result = fit_grid_with_holdout(
        split.train, split.validation, settings, factors, movies, tally
    )
    candidates = candidates or [(slot, len(factors)) for slot in range(len(settings))]
    errors_df = (
        None
        if fit_result.held_sums is None
        else _compute_errors_from_sums(
            fit_result.grid, fit_result.held_sums, candidates
        )
    )
    if errors_df is None:
        predictions = list(starmap(fit_result.grid.prediction, candidates))
        errors_df = fit_result.for_held_out.errors(split.validation, predictions)
    return fit_result, errors_df


def _compute_errors_from_sums(
    grid: BiasGrid, sums_df: DataFrame, candidates: Sequence[tuple[int, int]]
) -> DataFrame | None:
    """Compute the candidates' errors from holdout sums, or return None if numerically unstable."""
    spark = sums_df.sparkSession
    factor = col("_factor")
    attributes = list(grid.tables)[len(ENTITY_FACTORS) :]

    def sum_by_fold(df: DataFrame, terms: Iterable[str]) -> np.ndarray:
        """Sum each SQL term, returning one row per fold, or a single row if there are no folds."""
        sum_exprs = [f"coalesce(sum({term}), 0D)" for term in terms]
        result = np.zeros((len(grid.fold_means) or 1, len(sum_exprs)))
        for row in (
            df.groupBy(*grid.by).agg(array_of(sum_exprs).alias("totals")).collect()
        ):
            result[row[FOLD_COLUMN] if grid.by else 0] = row.totals
        return result

    def sum_by_candidate(
        df: DataFrame, build_term: Callable[[int, int], str]
    ) -> np.ndarray:
        return sum_by_fold(df, starmap(build_term, candidates))

    def effect_sum_sql(names: Sequence[str], slot: int, n_factors: int) -> str:
        included = [name for name in list(grid.tables)[:n_factors] if name in names]
        return " + ".join(
            ["0D", *(f"coalesce({name}_effects[{slot}], 0D)" for name in included)]
        )

    def sum_counts_and_base_sse() -> np.ndarray:
        def build_term(slot: int, n_factors: int) -> str:
            return (
                f"if(_factor = '{MODEL_STAGES[: n_factors + 1][-1]}', sums[{slot}], 0D)"
            )

        count_terms = (
            f"if(_factor = '{stage}', n, 0)" for stage in ("mean", "user_id")
        )
        return sum_by_fold(
            sums_df.filter(factor.isin(*MODEL_STAGES)),
            [*count_terms, *starmap(build_term, candidates)],
        )

    def sum_cross_terms(name: str) -> np.ndarray:
        residuals_df = sums_df.filter(factor == name).select(*grid.by, name, "sums")
        residuals_df = join_factor_tables(
            residuals_df, {name: grid.tables[name]}, by=grid.by
        )
        return sum_by_candidate(
            residuals_df,
            lambda slot, n: f"-2 * sums[{slot}] * ({effect_sum_sql([name], slot, n)})",
        )

    def sum_squared_effects() -> np.ndarray:
        # Join the tables that need a shuffle first, while the rows are still narrow.
        join_order = sorted(
            attributes, key=lambda name: can_broadcast(grid.tables[name])
        )
        tables = {name: grid.tables[name] for name in join_order}
        counts_df = sums_df.filter(factor.isNull()).select(*grid.by, *attributes, "n")
        if len(grid.fold_means) > 1:
            # Each block emits its counts once per fold. To use no more memory than a single fold,
            # pre-aggregate them and use a hash join to avoid a sort; the tables' join keys are unique.
            counts_df = materialize(
                counts_df.groupBy(FOLD_COLUMN, *attributes).agg(F.sum("n").alias("n"))
            )
            large_attrs = [
                name for name in join_order if not can_broadcast(tables[name])
            ]
            tables |= {name: tables[name].hint("shuffle_hash") for name in large_attrs}
        counts_df = join_factor_tables(counts_df, tables, by=grid.by)
        return sum_by_candidate(
            counts_df,
            lambda slot, n: f"n * pow({effect_sum_sql(attributes, slot, n)}, 2)",
        )

    jobs = [
        sum_counts_and_base_sse,
        *(partial(sum_cross_terms, name) for name in attributes),
        sum_squared_effects,
    ]
    stage_totals, *sse_deltas = run_concurrently(spark, dict(enumerate(jobs))).values()
    counts = stage_totals[:, :2].astype(np.int64)
    base_sse = stage_totals[:, 2:]
    sse = base_sse + sum(sse_deltas)
    if np.any(sse < _MIN_RESIDUAL_FRACTION * base_sse):
        return None

    fold_idx, candidate_idx = np.indices(sse.shape, np.int32).reshape(2, -1)
    n, n_scored = counts[fold_idx].T
    rmse = pa.array(np.sqrt(sse.ravel() / np.maximum(n_scored, 1)), mask=n_scored == 0)
    columns = {"candidate": candidate_idx, "n": n, "n_scored": n_scored, "rmse": rmse}
    return spark.createDataFrame(
        pa.table(dict.fromkeys(grid.by, fold_idx) | columns)
    ).coalesce(1)
