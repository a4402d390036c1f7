"""Additive bias model for ratings: the global mean plus one effect per factor."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from starsift.operators.joins import HotKeyDetector, can_broadcast, lookup_join
from starsift.operators.split import get_cold_start_reason
from starsift.operators.stacking import create_single_row_df, union_with_label
from starsift.storage.versions import Version

ENTITY_FACTORS = ("movie_id", "user_id")
ATTRIBUTE_FACTORS = ("release_year", "genres")
ALL_FACTORS = ENTITY_FACTORS + ATTRIBUTE_FACTORS

DEFAULT_LAMBDA = 5.0


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model.

    `effects` maps each factor to a table of ``<factor>, n, effect``, in fitting order. The movie
    table may also include movie attributes, so that rows with only user and movie IDs can be scored.
    """

    mean: float | None
    n: int
    lam: float
    effects: Mapping[str, DataFrame]

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add ``<factor>_n`` and ``<factor>_effect`` for each factor; null for an unseen value."""
        return join_factor_tables(df, self.effects, HotKeyDetector(df))

    def prediction(self) -> Column:
        """Build the unclipped prediction expression from the columns added by `with_effects`.

        The result is null for an unseen user or movie. An unseen year or genres value adds zero.
        """
        total = lit(self.mean).cast("double")
        for factor in self.effects:
            effect = col(f"{factor}_effect")
            total += effect if factor in ENTITY_FACTORS else coalesce(effect, lit(0.0))
        return total

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self._with_terms(df).select(
            *df.columns, self.prediction().alias("prediction")
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``status``, which is either ``ok`` or the cold-start reason."""
        cold_start_reason = get_cold_start_reason(
            isnull("user_id_n"), isnull("movie_id_n")
        )
        return self._with_terms(pairs).select(
            *pairs.columns,
            coalesce(cold_start_reason, lit("ok")).alias("status"),
            self.prediction().alias("prediction"),
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add a ``residual`` column: the rating minus the prediction."""
        residual = (col("rating") - self.prediction()).alias("residual")
        return self._with_terms(ratings).select(*ratings.columns, residual)

    def movie_appeal(self) -> DataFrame:
        """Return ``movie_id, n, appeal``, where ``appeal`` is the sum of all movie-level effects."""
        movie_effects = self.effects["movie_id"]
        attribute_effects = {
            name: table
            for name, table in self.effects.items()
            if name not in ENTITY_FACTORS
        }
        appeal = sum(
            (col(f"{name}_effect") for name in attribute_effects), col("effect")
        )
        return join_factor_tables(movie_effects, attribute_effects).select(
            "movie_id", "n", appeal.alias("appeal")
        )

    def effect_table(self) -> DataFrame:
        """Union all effects into one table of ``factor, factor_key, n, effect`` with string keys."""
        tables = {
            factor: table.select(
                col(factor).cast("string").alias("factor_key"), "n", "effect"
            )
            for factor, table in self.effects.items()
        }
        return union_with_label("factor", tables)

    def adjusted_means(self) -> DataFrame:
        """Return ``factor, entity_id, n, adjusted_mean``: the mean plus each movie or user effect."""
        adjusted_mean = (col("effect") + lit(self.mean)).alias("adjusted_mean")
        tables = {
            factor: self.effects[factor].select(
                col(factor).alias("entity_id"), "n", adjusted_mean
            )
            for factor in ENTITY_FACTORS
        }
        return union_with_label("factor", tables)

    def parameter_table(self) -> DataFrame:
        """Return `effect_table` with the global mean as factor ``mu`` and a ``lam`` column."""
        mean_df = self._header().selectExpr("'mu' AS factor", "n", "mean AS effect")
        parameters = self.effect_table().unionByName(mean_df, allowMissingColumns=True)
        return parameters.withColumn("lam", lit(float(self.lam)))

    def save(self, version: Version) -> None:
        """Write the model as the tables ``bias_model`` and ``<factor>_effects``."""
        tables = {f"{factor}_effects": table for factor, table in self.effects.items()}
        version.write_all({"bias_model": self._header(), **tables})

    @classmethod
    def load(cls, version: Version) -> "BiasModel":
        """Load a model written by `save`."""
        metadata = version.read("bias_model").first()
        effects = version.read_all(f"{factor}_effects" for factor in metadata.factors)
        return cls(
            metadata.mean,
            metadata.n,
            metadata.lam,
            dict(zip(metadata.factors, effects.values())),
        )

    def _with_terms(self, df: DataFrame) -> DataFrame:
        """Add the columns required by `prediction`, plus the movie and user rating counts.

        Attribute tables too large to broadcast are joined to the movie table instead of `df`, so
        the shuffle involves only one row per movie.
        """
        movie_effects = self.effects["movie_id"]
        movie_only_attributes = set(ATTRIBUTE_FACTORS) & set(
            movie_effects.columns
        ) - set(df.columns)
        large_tables = {
            name: table
            for name, table in self.effects.items()
            if name in movie_only_attributes and not can_broadcast(table)
        }
        tables = {
            name: table
            for name, table in self.effects.items()
            if name not in large_tables
        }
        tables["movie_id"] = join_factor_tables(movie_effects, large_tables)
        column_renames = {
            f"movie_id_{name}_effect": f"{name}_effect" for name in large_tables
        }
        return join_factor_tables(df, tables, HotKeyDetector(df)).withColumnsRenamed(
            column_renames
        )

    def _header(self) -> DataFrame:
        return create_single_row_df(
            self.effects["movie_id"].sparkSession,
            mean=lit(self.mean).cast("double"),
            n=lit(self.n).cast("bigint"),
            lam=float(self.lam),
            factors=list(self.effects),
        )


def join_factor_tables(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    hot_keys: HotKeyDetector | None = None,
    weight: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each factor's table to `df`, naming its value columns ``<factor>_<column>``.

    Joins on year and genres are null-safe. Attribute columns in the movie table are passed through
    unprefixed, unless `df` already has them. For `weight`, see `lookup_join`. `by` lists additional
    join keys present in `df` and in every table.
    """
    for factor, table in tables.items():
        join_keys = [*by, factor]
        non_key_cols = [name for name in table.columns if name not in join_keys]
        existing_cols = df.columns
        value_cols = [
            (
                col(name)
                if name in ATTRIBUTE_FACTORS
                else col(name).alias(f"{factor}_{name}")
            )
            for name in non_key_cols
            if not (name in ATTRIBUTE_FACTORS and name in existing_cols)
        ]
        lookup_df = table.select(*join_keys, *value_cols)
        match_nulls = factor not in ENTITY_FACTORS
        df = lookup_join(
            df,
            lookup_df,
            join_keys,
            match_nulls=match_nulls,
            hot=hot_keys,
            weight=weight,
        )
    return df
