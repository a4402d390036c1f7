"""Ridge regression on movie and user statistics, genres, release year and rating time."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    log1p,
)

from starsift.functions.catalogue import split_genres
from starsift.functions.scale import clip_rating
from starsift.models.bias import ENTITY_FACTORS, BiasModel
from starsift.models.fitting import fit_bias_model
from starsift.operators.batches import from_matrix, sum_over_batches, to_matrix
from starsift.storage.versions import Version

_N_STATISTICS = 3 * len(ENTITY_FACTORS)
# Up to this many tags, computing the Gram matrix is cheaper than building a vector per rating.
_MAX_CONDENSED_TAGS = 512


@dataclass(frozen=True)
class FeatureModel:
    """The effect tables used for features, and the regression (None if there was no data)."""

    effects: BiasModel
    regression: PipelineModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clipped to the rating scale, to a feature table."""
        if self.regression is None:
            return self.effects.predict(df)
        scored_df = self.regression.transform(
            _add_model_inputs(df, self.effects, leave_out=False)
        )
        return scored_df.select(
            *df.columns, clip_rating("prediction").alias("prediction")
        )

    def save(self, version: Version) -> None:
        """Save the effect tables and, in MLlib format, the ``regression``."""
        self.effects.save(version)
        if self.regression:
            self.regression.save(f"{version.path}/regression")

    @classmethod
    def load(cls, version: Version) -> "FeatureModel":
        """Load a model written by `save`."""
        path = f"{version.path}/regression"
        regression = PipelineModel.load(path) if version.has("regression") else None
        return cls(BiasModel.load(version), regression)


def fit_feature_model(train: DataFrame, reg_param: float = 0.001) -> FeatureModel:
    """Fit the effects and then the regression on a feature table.

    Every genre and time period in the training data gets its own coefficient.
    """
    effects = fit_bias_model(train, factors=ENTITY_FACTORS)
    if not effects.n:
        return FeatureModel(effects, None)
    tags = _build_vocabulary(train)
    stages = [
        VectorSizeHint(
            inputCol="statistics", size=_N_STATISTICS, handleInvalid="optimistic"
        ),
        CountVectorizerModel.from_vocabulary(tags, "tags", "tag_counts"),
        VectorAssembler(inputCols=["statistics", "tag_counts"], outputCol="features"),
    ]
    inputs_df = _add_model_inputs(train, effects, leave_out=True)
    if len(tags) <= _MAX_CONDENSED_TAGS:
        examples_df = _compress_training_data(inputs_df, tags)
    else:
        examples_df = PipelineModel(stages).transform(inputs_df)
    regression = LinearRegression(labelCol="rating", regParam=reg_param).fit(
        examples_df
    )
    return FeatureModel(effects, PipelineModel([*stages, regression]))


def _build_vocabulary(train: DataFrame) -> list[str]:
    """Return the sorted distinct tags. Genre strings and dates are deduplicated before tokenizing."""
    dates_df = train.select("release_year", "rating_year", "rating_month").distinct()
    genres_df = (
        train.select("genres")
        .distinct()
        .select(explode(_extract_genre_tags()).alias("tag"))
    )
    tags_df = dates_df.select(explode(_extract_period_tags()).alias("tag")).unionByName(
        genres_df
    )
    return sorted(tags_df.distinct().toArrow()["tag"].to_pylist())


def _compress_training_data(inputs_df: DataFrame, tags: list[str]) -> DataFrame:
    """Build a few synthetic ``features, rating`` rows with the input's means and covariances.

    These are sufficient statistics for ridge regression, so the fitted model is the same.
    """
    n_cols = 2 + _N_STATISTICS + len(tags)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(batch), n_cols))
        matrix[:, 0], matrix[:, 1] = 1, batch["rating"].to_numpy()
        matrix[:, 2 : 2 + _N_STATISTICS] = to_matrix(batch["numbers"], _N_STATISTICS)
        tag_idx = pc.index_in(batch["tags"].flatten(), pa.array(tags)).to_numpy()
        matrix[
            batch["tags"].value_parent_indices().to_numpy(), 2 + _N_STATISTICS + tag_idx
        ] = 1
        return matrix.T @ matrix

    gram = sum_over_batches(
        inputs_df.select("rating", "numbers", "tags"),
        compute_gram_matrix,
        (n_cols, n_cols),
    )
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # Rounding error must not give a constant feature variance, which standardization would amplify.
    has_variance = np.diag(covariance) > 1e-12 * np.diag(second_moments)
    offsets = (
        eigenvectors * np.sqrt(eigenvalues.clip(0) * len(means))
    ).T * has_variance
    samples = np.vstack([means + offsets, means - offsets])
    examples = pa.table(
        {
            "rating": samples[:, 0],
            "features": from_matrix((samples * has_variance)[:, 1:]),
        }
    )
    examples_df = inputs_df.sparkSession.createDataFrame(examples).coalesce(1)
    return examples_df.withColumn("features", array_to_vector("features"))


def _add_model_inputs(df: DataFrame, effects: BiasModel, leave_out: bool) -> DataFrame:
    """Add numeric features (array ``numbers``, vector ``statistics``) and categorical ``tags``.

    With `leave_out`, each row's own rating is excluded from its effects and counts (leave-one-out).
    Training rows need this to prevent target leakage through the effects.
    """
    statistics = []
    residual = col("rating") - lit(effects.mean)
    for key in ENTITY_FACTORS:
        n, effect = (coalesce(f"{key}_{name}", lit(0.0)) for name in ("n", "effect"))
        total = effect * (n + effects.lam)
        if leave_out:
            n = n - 1
            total = total - residual
            residual = residual - effect
        # Provide two shrinkage levels so the regression can interpolate between them.
        statistics += [total / (n + 1), total / (n + 2 * effects.lam), log1p(n)]
    input_cols = {
        "numbers": array(*statistics),
        "tags": concat(_extract_period_tags(), _extract_genre_tags()),
    }
    inputs_df = effects.with_effects(df).withColumns(input_cols)
    return inputs_df.withColumn("statistics", array_to_vector("numbers"))


def _extract_genre_tags() -> Column:
    return coalesce(split_genres(), array())


def _extract_period_tags() -> Column:
    """Encode time periods, including nulls, as tags. The ``|`` prevents collisions with genres."""
    periods = {
        "decade": floor(col("release_year") / 10),
        "year": col("rating_year"),
        "month": col("rating_month"),
    }
    return array(
        *(concat_ws("", lit(f"{name}|"), value) for name, value in periods.items())
    )
