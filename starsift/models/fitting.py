"""Fit a grid of additive bias models in shared passes over the ratings.

Factors are fitted once each, in order. A value's effect is the sum of its residuals after the mean
and the earlier effects, divided by its row count plus the regularization strength (Koren 2010).

Models that differ only in regularization share every scan, join and shuffle: each one is a slot in
an array of effects. A grid of any size therefore takes three passes over the ratings: one by movie,
one by user and one by all remaining factors together.

On large inputs the second pass groups each user's *history* (their ratings joined with the movie
statistics) and also computes the aggregates of the third. Most users have far fewer ratings than
a wide grid has slots, so their effects are computed on demand from their history rather than stored
or shuffled. Holdout ratings can be included in that pass and scored in their user's partition.
Cross-validation folds share these passes too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from starsift.functions.statistics import sums
from starsift.functions.vectors import array_of, sql_double
from starsift.models.bias import (
    ALL_FACTORS,
    DEFAULT_LAMBDA,
    ENTITY_FACTORS,
    BiasModel,
    join_factor_tables,
)
from starsift.models.folds import aggregate_by_fold
from starsift.models.histories import (
    FOLD_COLUMN,
    HOLDOUT_FLAG_COLUMN,
    UserHistoryAggregator,
    user_effects_from_history,
)
from starsift.models.tally import Tally, aggregate_ratings_by_movie
from starsift.operators.joins import HotKeyDetector, can_broadcast
from starsift.operators.parcels import join_and_group_into_blocks, apply_to_blocks
from starsift.operators.stacking import union_with_label
from starsift.storage.scratch import materialize, release

# With at least this many slots, a user's partial aggregates are larger than their raw ratings.
_WIDE_GRID = 8
# Number of effects that use as much memory as one narrow row.
_SLOTS_PER_ROW = 8


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for one model in a grid.

    `lam` regularizes every effect; `user_lam`, if set, overrides it for users. Unless the model
    is `chained`, the factors after the user are fitted independently of each other.
    """

    lam: float
    user_lam: float | None = None
    chained: bool = True

    def __post_init__(self):
        if min(self.lam, self.user_lam or 0) < 0:
            raise ValueError(f"shrinkage can't be negative: {self}")

    def shrinkage(self, factor: str) -> str:
        """Return a factor's regularization strength as a SQL literal."""
        override = self.user_lam if factor == "user_id" else None
        return sql_double(self.lam if override is None else override)


@dataclass(frozen=True)
class BiasGrid:
    """Bias models fitted together, one per slot of `settings`.

    To stay narrow, the movie table stores only a count and an ``excess`` over the mean, from which
    any slot's effect can be derived. Every other table stores an array of ``effects``, although a
    user may have a short ``history`` instead.

    A grid fitted on `CrossValidationFolds` holds every model once per fold. The means are then in
    `fold_means`, and every table and all rows to be scored have ``fold`` as an additional key.
    """

    mean: float | None
    n: int
    settings: Sequence[ModelConfig]
    tables: Mapping[str, DataFrame]
    fold_means: Sequence[float | None] = ()

    @property
    def by(self) -> list[str]:
        """The key columns that every table has in addition to its factor."""
        return [FOLD_COLUMN] if self.fold_means else []

    def model(self, slot: int) -> BiasModel:
        """Extract one slot as a standalone model."""
        if self.fold_means:
            raise ValueError("a grid with folds has more than one model per slot")
        config = self.settings[slot]
        effect_exprs = dict.fromkeys(self.tables, col("effects")[slot])
        effect_exprs["movie_id"] = expr(
            f"excess / (n + {config.shrinkage('movie_id')})"
        )
        if self._has_histories():
            history_effect = self._recalled("history", [config])[0]
            effect_exprs["user_id"] = coalesce(effect_exprs["user_id"], history_effect)
        intermediate_cols = ("mean", "total", "excess", "effects", "history")
        effects = {
            factor: table.withColumn("effect", effect_exprs[factor]).drop(
                *intermediate_cols
            )
            for factor, table in self.tables.items()
        }
        return BiasModel(self.mean, self.n, config.lam, effects)

    def narrowed(self, *slots: int) -> "BiasGrid":
        """Return a grid with only the given slots, in order, so its tables are cheaper to join."""
        settings = [self.settings[slot] for slot in slots]
        selected_effects = when(
            isnotnull("effects"), array_of(f"effects[{slot}]" for slot in slots)
        )
        tables = {
            factor: (
                table
                if factor == "movie_id"
                else table.withColumn("effects", selected_effects)
            )
            for factor, table in self.tables.items()
        }
        if self._has_histories():
            history_effects = self._recalled("history", settings)
            users_df = tables["user_id"].withColumn(
                "effects", coalesce("effects", history_effects)
            )
            tables["user_id"] = users_df.drop("history")
        return replace(self, settings=settings, tables=tables)

    def attach(self, df: DataFrame, hot: HotKeyDetector | None = None) -> DataFrame:
        """Join the columns that `prediction` references and the row counts ``<factor>_n``.

        Attributes that need a shuffle are joined before the users. Their effects repeat across
        rows and compress well, whereas the user effects would be shuffled at full size.
        """
        hot = hot or HotKeyDetector(df)
        entities = [name for name in self.tables if name in ENTITY_FACTORS]
        attributes = [name for name in self.tables if name not in ENTITY_FACTORS]
        large_attrs = [
            name for name in attributes if not can_broadcast(self.tables[name])
        ]
        row_weight = (
            1 + len(large_attrs) * len(self.settings) / _SLOTS_PER_ROW
            if large_attrs
            else None
        )
        for factor in dict.fromkeys(
            [*entities[:1], *large_attrs, *entities, *attributes]
        ):
            table = {factor: self.tables[factor]}
            df = join_factor_tables(
                df, table, hot, row_weight if factor == "user_id" else None, self.by
            )
        if not self._has_histories():
            return df
        history_effects = self._recalled("user_id_history", self.settings)
        effects = coalesce("user_id_effects", history_effects)
        return df.withColumn("user_id_effects", effects).drop("user_id_history")

    def prediction(self, slot: int, n_factors: int | None = None) -> str:
        """Return SQL for a slot's prediction, using all factors or only the first `n_factors`."""
        terms = ["movie_id_mean"]
        for factor in list(self.tables)[:n_factors]:
            if factor == "movie_id":
                lam = self.settings[slot].shrinkage(factor)
                terms.append(f"movie_id_excess / (movie_id_n + {lam})")
            elif factor == "user_id":
                terms.append(f"user_id_effects[{slot}]")
            else:
                terms.append(f"coalesce({factor}_effects[{slot}], 0D)")
        return f"({' + '.join(terms)})"

    def errors(
        self, df: DataFrame, predictions: Sequence[str] | None = None
    ) -> DataFrame:
        """Evaluate several predictions, by default one per slot, in a single pass.

        Returns one row per prediction, indexed from 0 in ``candidate``. Of the ``n`` input rows,
        ``rmse`` covers the ``n_scored`` whose user and movie are both known.
        """
        predictions = predictions or self.slot_predictions()
        is_known = "movie_id_n IS NOT NULL AND user_id_n IS NOT NULL"
        totals_df = (
            self.attach(df)
            .withColumn("actual", expr(f"if({is_known}, rating, NULL)"))
            .groupBy(*self.by)
            .agg(
                count("*").alias("n"),
                count("actual").alias("n_scored"),
                array_of(f"sum(pow(actual - {p}, 2))" for p in predictions).alias(
                    "squared"
                ),
            )
        )
        rmse = sqrt(try_divide("squared", "n_scored")).alias("rmse")
        return totals_df.select(
            *self.by,
            "n",
            "n_scored",
            posexplode("squared").alias("candidate", "squared"),
        ).select(*self.by, "candidate", "n", "n_scored", rmse)

    def slot_predictions(self) -> list[str]:
        """Return SQL for the full prediction of every slot."""
        return [self.prediction(slot) for slot in range(len(self.settings))]

    def with_table(self, factor: str, table: DataFrame) -> "BiasGrid":
        """Return a copy of the grid with a factor's table added or replaced."""
        return replace(self, tables={**self.tables, factor: table})

    def _has_histories(self) -> bool:
        return "user_id" in self.tables and "history" in self.tables["user_id"].columns

    def _recalled(self, history_col: str, settings: Sequence[ModelConfig]) -> Column:
        fold_means_sql = ", ".join(sql_double(mean or 0.0) for mean in self.fold_means)
        mean_sql = (
            f"array({fold_means_sql})[{FOLD_COLUMN}]"
            if fold_means_sql
            else sql_double(self.mean or 0.0)
        )
        return user_effects_from_history(
            history_col, mean_sql, _get_lambda_pairs(settings)
        )


@dataclass(frozen=True)
class GridFitResult:
    """A fitted `grid` and the holdout results computed while fitting it.

    `for_held_out` gives the same holdout predictions as `grid`, but may omit all other users.
    `held_sums` has the holdout rows of `UserHistoryAggregator.of_block`, if the fit used histories.
    """

    grid: BiasGrid
    for_held_out: BiasGrid
    held_sums: DataFrame | None = None


def fit_bias_model(
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    factors: Sequence[str] = ALL_FACTORS,
    movies: DataFrame | None = None,
    tally: Tally | None = None,
) -> BiasModel:
    """Fit a single model; see `fit_bias_grid`."""
    return fit_bias_grid(ratings, [ModelConfig(lam)], factors, movies, tally).model(0)


def fit_bias_grid(
    ratings: DataFrame,
    settings: Sequence[ModelConfig],
    factors: Sequence[str] = ALL_FACTORS,
    movies: DataFrame | None = None,
    tally: Tally | None = None,
) -> BiasGrid:
    """Fit one model for each config in `settings`.

    `factors` are the movie, then optionally the user, then any other columns of `ratings`. If the
    catalogue is passed as `movies`, release year and genres need not be columns of `ratings`; they
    are then joined once per movie instead of once per rating. A `tally` from an earlier fit on the
    same ratings replaces `movies` and skips both the aggregation by movie and hot key detection.
    """
    tally = tally and tally.undivided()
    return fit_grid_with_holdout(ratings, None, settings, factors, movies, tally).grid


def fit_grid_with_holdout(
    ratings: DataFrame,
    holdout_df: DataFrame | None,
    settings: Sequence[ModelConfig],
    factors: Sequence[str],
    movies: DataFrame | None,
    tally: Tally | None = None,
) -> GridFitResult:
    """Like `fit_bias_grid`, with same-schema holdout ratings that do not affect the fit.

    Pass the train and validation sets of `CrossValidationFolds` together with their `tally`, which
    then replaces `movies`.
    """
    if not factors or tuple(factors[:2]) != ENTITY_FACTORS[: len(factors)]:
        raise ValueError(
            f"factors must start with the movie and then the user, not {factors}"
        )
    tally = tally or aggregate_ratings_by_movie(ratings, movies)
    grid = _fit_movie_effects(tally, settings)
    if len(factors) == 1:
        return GridFitResult(grid, grid)
    hot, attributes = tally.hot, factors[2:]
    is_wide = len(settings) >= _WIDE_GRID
    is_expensive = is_wide or attributes and not can_broadcast(grid.tables["movie_id"])
    if is_expensive and not hot.is_negligible():
        return _fit_from_user_histories(grid, ratings, holdout_df, attributes, tally)
    grid = _fit_user_effects(grid, ratings, hot)
    if not attributes:
        return GridFitResult(grid, grid)
    grouped = grid.attach(ratings, hot).groupBy(*grid.by, *attributes)
    residuals_df = materialize(grouped.agg(*_build_residual_aggregates(grid)))
    grid = _fit_attribute_effects(grid, dict.fromkeys(attributes, residuals_df))
    release(residuals_df)
    return GridFitResult(grid, grid)


def _fit_movie_effects(tally: Tally, settings: Sequence[ModelConfig]) -> BiasGrid:
    def with_excess(movie_stats_df: DataFrame, mean: float | None) -> DataFrame:
        movie_stats_df = movie_stats_df.withColumn("mean", lit(mean).cast("double"))
        return movie_stats_df.withColumn("excess", expr("total - n * mean"))

    fold_dfs = {
        fold: with_excess(tally.movies_without(fold), mean)
        for fold, mean in enumerate(tally.fold_means)
    }
    table = (
        union_with_label(FOLD_COLUMN, fold_dfs)
        if fold_dfs
        else with_excess(tally.movies, tally.mean)
    )
    return BiasGrid(
        tally.mean, tally.n, settings, {"movie_id": table}, tally.fold_means
    )


def _fit_user_effects(
    grid: BiasGrid, ratings: DataFrame, hot: HotKeyDetector
) -> BiasGrid:
    users_df = (
        grid.attach(ratings, hot)
        .groupBy(*grid.by, "user_id")
        .agg(*_build_residual_aggregates(grid))
    )
    return grid.with_table(
        "user_id",
        materialize(_compute_regularized_effects(users_df, "user_id", grid.settings)),
    )


def _fit_from_user_histories(
    grid: BiasGrid,
    ratings: DataFrame,
    holdout_df: DataFrame | None,
    attributes: Sequence[str],
    tally: Tally,
) -> GridFitResult:
    """Fit the user effects and all remaining factors with a single shuffle by user."""
    rating_attrs = [name for name in attributes if name in ratings.columns]
    hot = tally.hot
    df = ratings.select(
        *ENTITY_FACTORS, "rating", *rating_attrs, lit(False).alias(HOLDOUT_FLAG_COLUMN)
    )
    if holdout_df is not None and not grid.fold_means:
        df = df.union(
            holdout_df.select(*ENTITY_FACTORS, "rating", *rating_attrs, lit(True))
        )
        hot = HotKeyDetector(df)

    hot_users_df, hot_user_rows = None, []
    if hot.salts(["user_id"]):
        hot_users_df = _fit_user_effects(
            grid, ratings.filter(hot.is_hot("user_id")), hot
        ).tables["user_id"]
        hot_user_rows = hot_users_df.collect()

    if grid.fold_means:
        # Folds are fitted for their errors, so user rows are recomputed on demand, not materialized.
        agg_df, with_users_df = aggregate_by_fold(
            tally, _get_lambda_pairs(grid.settings), attributes, hot_user_rows
        )
        agg_df = materialize(agg_df, compact=True)
    else:
        agg_df = _aggregate_user_histories(grid, df, attributes, hot, hot_user_rows)
        agg_df = with_users_df = materialize(agg_df, compact=True)
    train_sums_df = agg_df.filter(~col(HOLDOUT_FLAG_COLUMN))
    holdout_sums_df = agg_df.filter(HOLDOUT_FLAG_COLUMN)
    factor = col("_factor")

    def build_user_table(source_df: DataFrame) -> DataFrame:
        users_df = source_df.filter(~col(HOLDOUT_FLAG_COLUMN) & (factor == "user_id"))
        users_df = users_df.select(*grid.by, "user_id", "n", "sums", "history")
        users_df = _compute_regularized_effects(users_df, "user_id", grid.settings)
        return (
            users_df
            if hot_users_df is None
            else users_df.unionByName(hot_users_df, allowMissingColumns=True)
        )

    columns = [*grid.by, *attributes, "n", "sums"]
    residual_dfs = {
        name: train_sums_df.filter(factor.isNull() | (factor == name)).select(columns)
        for name in attributes
    }
    grid = _fit_attribute_effects(
        grid.with_table("user_id", build_user_table(with_users_df)), residual_dfs
    )
    return GridFitResult(
        grid,
        grid.with_table("user_id", build_user_table(with_users_df.filter("has_held"))),
        holdout_sums_df,
    )


def _aggregate_user_histories(
    grid: BiasGrid,
    df: DataFrame,
    attributes: Sequence[str],
    hot: HotKeyDetector,
    busy: Sequence[Row],
) -> DataFrame:
    movies = grid.tables["movie_id"].select(
        "movie_id",
        *(col(name).alias(f"movie_id_{name}") for name in ("n", "total")),
        *(name for name in attributes if name not in df.columns),
    )
    aggregator = UserHistoryAggregator(
        grid.mean or 0.0, _get_lambda_pairs(grid.settings)
    )
    hot_user_effects = {row.user_id: row.effects for row in busy}
    aggregate_block = partial(
        aggregator.of_block, attributes=attributes, busy=hot_user_effects
    )
    schema = aggregator.schema(dict(df.dtypes + movies.dtypes), attributes)
    blocks = join_and_group_into_blocks(df, movies, "movie_id", "user_id", hot)
    return apply_to_blocks(blocks, [(None, aggregate_block)], schema)


def _get_lambda_pairs(settings: Sequence[ModelConfig]) -> list[tuple[float, float]]:
    return [
        (config.lam, config.lam if config.user_lam is None else config.user_lam)
        for config in settings
    ]


def _fit_attribute_effects(
    grid: BiasGrid, residual_dfs: Mapping[str, DataFrame]
) -> BiasGrid:
    """Fit each attribute from its residual ``sums`` and the count ``n`` per attribute combination."""
    fitted_tables = {}

    def residual_sum_sql(slot: int, config: ModelConfig) -> str:
        prior_effects = [
            f"n * {name}_effects[{slot}]" for name in fitted_tables if config.chained
        ]
        terms = (f"coalesce({term}, 0D)" for term in (f"sums[{slot}]", *prior_effects))
        return f"sum({' - '.join(terms)})"

    for factor, df in residual_dfs.items():
        residual_sums = array_of(
            starmap(residual_sum_sql, enumerate(grid.settings))
        ).alias("sums")
        grouped = join_factor_tables(df, fitted_tables, by=grid.by).groupBy(
            *grid.by, factor
        )
        agg_df = grouped.agg(*sums("n"), residual_sums)
        fitted_tables[factor] = materialize(
            _compute_regularized_effects(agg_df, factor, grid.settings)
        )
        grid = grid.with_table(factor, fitted_tables[factor])
    return grid


def _build_residual_aggregates(grid: BiasGrid) -> list[Column]:
    residuals = array_of(
        f"sum(rating - {prediction})" for prediction in grid.slot_predictions()
    )
    return [count("*").alias("n"), residuals.alias("sums")]


def _compute_regularized_effects(
    agg_df: DataFrame, factor: str, settings: Sequence[ModelConfig]
) -> DataFrame:
    """Compute each group's ``effects`` from its count ``n`` and residual ``sums``."""
    lambdas = array_of(config.shrinkage(factor) for config in settings)
    effects = zip_with("sums", lambdas, lambda total, lam: total / (col("n") + lam))
    return agg_df.withColumn("effects", effects).drop("sums")
