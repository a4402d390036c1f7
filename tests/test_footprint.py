"""Tests for the memory usage, shuffle volume and disk usage of the operators."""

import subprocess
import sys
import threading
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from starsift.jobs.prepare import verify_split
from starsift.jobs.profile import build_summary_tables
from starsift.jobs.promotion import _with_holdout_flag
from starsift.models import fitting, regression
from starsift.models.bias import ENTITY_FACTORS
from starsift.models.bootstrap import rmse_intervals
from starsift.models.clusters import _compute_genre_shares
from starsift.models.comparison import PREDICTION_COLUMNS, compare_models
from starsift.models.fitting import ModelConfig, fit_bias_grid, fit_bias_model
from starsift.models.histories import UserHistoryAggregator
from starsift.models.point_in_time import predict_point_in_time
from starsift.models.tuning import sweep_lambdas
from starsift.operators import graph, joins, parcels
from starsift.operators.audit import classify_raters
from starsift.operators.features import feature_table, with_catalogue
from starsift.operators.split import Split
from starsift.operators.summaries import summarize_by_genre, summarize_by_key
from starsift.recommend.implicit import fit_user_segments
from starsift.sources.unzip import unzip_batches
from starsift.storage.scratch import materialize
from tests import samples
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    get_shuffle_file_sizes,
    measure_shuffle_bytes,
    table,
)


def test_materialize_cleans_up_shuffle_files(spark):
    existing_files = get_shuffle_file_sizes(spark).keys()
    materialize(spark.range(10_000).repartition(3))
    deadline = time.monotonic() + 5
    while (
        get_shuffle_file_sizes(spark).keys() - existing_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert not get_shuffle_file_sizes(spark).keys() - existing_files


N_RATINGS = 40_000


@pytest.fixture(scope="module")
def scattered(spark):
    """Return synthetic ratings of 200 movies, with each user's rows spread across partitions."""
    id_exprs = "id % 8000 AS user_id", "pmod(xxhash64(id), 200) AS movie_id"
    value_exprs = (
        "1D + pmod(hash(id), 5) AS rating",
        "bigint(pmod(hash(id, 1), 1000000000)) AS ts",
    )
    return materialize(
        spark.range(N_RATINGS, numPartitions=4).selectExpr(*id_exprs, *value_exprs)
    )


@pytest.fixture(scope="module")
def catalogue(spark):
    def make_genres(movie_id: int) -> str:
        return "|".join(f"Genre {(movie_id + offset) % 9}" for offset in range(6))

    rows = [
        (movie_id, f"Film ({1990 + movie_id % 7})", make_genres(movie_id))
        for movie_id in range(190)
    ]
    return table(spark, [*rows, (190, None, None)], "movies")


def test_wide_grid_stores_short_histories_instead_of_effects(
    request, scattered, catalogue
):
    skewed_user_expr = "if(user_id < 2000, user_id DIV 1990, user_id) AS user_id"
    ratings_df = scattered.selectExpr(skewed_user_expr, "movie_id", "rating")
    configs = [ModelConfig(lam, user_lam=2 * lam) for lam in range(16)]
    single_config_grid = fit_bias_grid(ratings_df, configs[3:4], movies=catalogue)
    expected_effects = single_config_grid.model(0).effect_table().collect()
    expected_errors = single_config_grid.errors(ratings_df).first()

    request.getfixturevalue("no_broadcast")
    grid = fit_bias_grid(ratings_df, configs, movies=catalogue)
    assert grid.tables["user_id"].where("effects IS NOT NULL").count() == 2
    assert_same_rows(grid.model(3).effect_table(), expected_effects)
    assert_same_rows(
        grid.errors(ratings_df).where("candidate = 3"), [(3, *expected_errors[1:])]
    )


def test_history_aggregator_unpickles_without_package_installed():
    unpickle_command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_command,
        input=cloudpickle.dumps(UserHistoryAggregator(3.0, [(1.0, 1.0)])),
        check=True,
    )


def test_point_in_time_predictions_have_bounded_shuffle_size(
    spark, scattered, no_broadcast
):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(predict_point_in_time(scattered))
    )
    assert shuffle_bytes / N_RATINGS < 180


def test_genre_summary_repartitions_to_bound_task_size(
    scattered, catalogue, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", N_RATINGS // 50)
    assert ", 50), REPARTITION_BY_NUM" in get_physical_plan(
        summarize_by_genre(scattered, catalogue)
    )


def test_genre_shares_repartition_to_bound_task_size(spark, scattered, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", N_RATINGS // 50)
    genre_indices_df = table(spark, [(1, 0)], "movie_id bigint, index int")
    assert ", 50), REPARTITION_BY_NUM" in get_physical_plan(
        _compute_genre_shares(scattered, genre_indices_df, 5)
    )


def test_user_segmentation_does_not_shuffle_a_vector_per_rating(
    spark, scattered, no_broadcast
):
    assert (
        measure_shuffle_bytes(spark, lambda: fit_user_segments(scattered)) / N_RATINGS
        < 100
    )


def test_condensed_regression_matches_full_regression(spark, monkeypatch):
    ratings_df = table(spark, samples.make_clustered_ratings(), "ratings")
    movies_df = table(spark, samples.make_clustered_movies(), "movies")
    train_df = materialize(feature_table(with_catalogue(ratings_df, movies_df)))
    condensed_model = regression.fit_feature_model(train_df).regression.stages[-1]
    assert condensed_model.summary.numInstances == 2 * (condensed_model.numFeatures + 1)
    monkeypatch.setattr(regression, "_MAX_CONDENSED_TAGS", 0)
    full_model = regression.fit_feature_model(train_df).regression.stages[-1]
    actual, expected = (
        [model.intercept, *model.coefficients]
        for model in (condensed_model, full_model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_k_core_pruning_uses_bounded_chunks():
    batches = pa.table({"pair": range(1050)}).to_batches(max_chunksize=100)
    assert [len(chunk) for chunk in graph._chunk_batches(iter(batches), 300)] == [
        300,
        300,
        300,
        150,
    ]


def test_unzip_copies_one_archive_at_a_time():
    # Synthetic corrupt archives, each holding 1 MB of zeros.
    archive = {
        "archive_id": 1,
        "file_name": "1.zip",
        "zip_bytes": bytes(10**6),
        "uri": None,
    }
    batch = pa.RecordBatch.from_pylist([archive] * 30)
    tracemalloc.start()
    try:
        assert sum(map(len, unzip_batches([batch]))) == 30
        assert tracemalloc.get_traced_memory()[1] < 10**7
    finally:
        tracemalloc.stop()


def test_partition_count_scales_with_edge_count(spark, monkeypatch):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = set()

    def materialize_spy(df):
        partition_counts.add(spark.conf.get(conf_key, None))
        return materialize(df)

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    star_graph_df = table(
        spark, [(user_id, 7, 3.0) for user_id in range(40)], "ratings"
    )
    assert_same_rows(graph.connected_components(star_graph_df), [(7, 40, 1, 40)])
    assert partition_counts == {"20"} and spark.conf.get(conf_key, None) is None


def test_classify_raters_shuffles_ratings_instead_of_partial_aggregates(
    scattered, no_broadcast
):
    plan_lines = get_physical_plan(classify_raters(scattered)).splitlines()
    assert (
        "partial_"
        in plan_lines[
            next(i for i, line in enumerate(plan_lines) if "Aggregate" in line) + 1
        ]
    )


@pytest.fixture
def fit_shuffles(no_broadcast, monkeypatch) -> list[set[str]]:
    """Record `get_shuffled_columns` for every DataFrame materialized during a fit."""
    shuffled_columns = []

    def materialize_spy(df, **kwargs):
        shuffled_columns.extend(get_shuffled_columns(df))
        return materialize(df, **kwargs)

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    return shuffled_columns


def test_fit_shuffles_few_bytes_per_rating(spark, scattered, catalogue, fit_shuffles):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fit_bias_model(scattered, movies=catalogue)
    )
    assert shuffle_bytes / N_RATINGS < 16
    assert fit_shuffles and not any("rating" in columns for columns in fit_shuffles)


def test_fit_does_not_materialize_sums_per_attribute_combination(
    scattered, no_broadcast, monkeypatch
):
    ratings_df = scattered.selectExpr("*", "ts % 50 AS x", "nullif(ts % 47, 0) AS y")
    row_counts = []

    def materialize_spy(df, **kwargs):
        if "sums" in (df := materialize(df, **kwargs)).columns:
            row_counts.append(df.where("sums IS NOT NULL").count())
        return df

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    model = fit_bias_model(ratings_df, 2.0, [*ENTITY_FACTORS, "x", "y"])
    assert sum(row_counts) < 9000
    ratings_pdf = ratings_df.toPandas().fillna(0)
    residuals = ratings_pdf.rating - ratings_pdf.rating.mean()
    for factor, effects_df in model.effects.items():
        groups = residuals.groupby(ratings_pdf[factor])
        expected = groups.sum() / (groups.size() + 2.0)
        actual = [row.effect for row in effects_df.orderBy(factor).collect()]
        np.testing.assert_allclose(actual, expected, atol=1e-12)
        residuals -= ratings_pdf[factor].map(expected)


def test_block_serialization_is_chunked_and_lossless(monkeypatch):
    monkeypatch.setattr(parcels, "_ROWS_PER_STEP", 4)
    ids = [2**63 - 1, None, -(2**63), 7, 7] * 2
    texts = ["", None, "é", "a", "a"] * 2
    input_table = pa.table(
        {"_block": pa.array([0, 1] * 5, pa.int32()), "id": ids, "text": texts}
    )
    serialized = pa.Table.from_batches(
        parcels._serialize_blocks(input_table.to_batches(max_chunksize=2), ["id"])
    )
    assert serialized["_block"].to_pylist() == [0, 1] * 3
    actual = [
        {"_block": i % 2, **row}
        for i in range(len(serialized))
        for batch in parcels._deserialize_batches(serialized.slice(i, 1))
        for row in batch.to_pylist()
    ]
    assert sorted(actual, key=repr) == sorted(input_table.to_pylist(), key=repr)


@pytest.mark.parametrize("n, newest", [(0, []), (20, [14, 17]), (21, [14, 17, 20])])
def test_holdout_is_latest_ten_percent_rounded_up(spark, n, newest):
    value_exprs = "1L AS user_id", "1L AS movie_id", "3D AS rating", "1000000000L AS ts"
    received_at_expr = (
        "make_timestamp_ntz(2021, 3, 14, 2, int(id % 3), 0) AS received_at"
    )
    feed_df = spark.range(n).selectExpr(
        "id AS event_id", *value_exprs, received_at_expr
    )
    events = _with_holdout_flag(feed_df.union(feed_df)).collect()
    assert len(events) == n
    assert sorted(row.event_id for row in events if row.is_trial) == newest


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffled_columns = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
    return shuffled_columns


def test_scoring_does_not_shuffle_ratings_with_user_effects(
    request, scattered, catalogue
):
    grid = fit_bias_grid(scattered, [ModelConfig(0), ModelConfig(2)], movies=catalogue)
    expected = grid.errors(scattered).collect()
    request.getfixturevalue("no_broadcast")
    errors_df = grid.errors(scattered)
    assert not any(
        {"rating", "user_id_effects"} <= columns
        for columns in get_shuffled_columns(errors_df)
    )
    assert_same_rows(errors_df, expected)


def test_verify_split_does_not_shuffle_per_user_checksums(spark, scattered):
    split = Split(scattered, scattered.limit(0))
    assert (
        measure_shuffle_bytes(spark, lambda: verify_split(scattered, split)) / N_RATINGS
        < 5
    )


def test_movie_summaries_share_one_scan_of_ratings(scattered, catalogue):
    tables = build_summary_tables(scattered, catalogue)
    for name in ("movie_summary", "release_year_summary", "genre_summary"):
        assert not set(tables[name].inputFiles()) & set(scattered.inputFiles())
    expected = summarize_by_key(scattered, "genres", catalogue).collect()
    assert_same_rows(tables["genre_summary"], expected)


@pytest.fixture(scope="module")
def compared(scattered, catalogue):
    """Fit six models on a mix of long and short user histories and score 10% of the ratings."""
    user_expr = "if(user_id < 7000, user_id DIV 4, user_id) AS user_id"
    ratings_df = scattered.selectExpr(user_expr, "movie_id", "rating", "ts")
    with session_settings(
        ratings_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ):
        return compare_models(
            Split(ratings_df, ratings_df.where("ts % 10 = 0")), catalogue
        )


def test_predictions_shuffle_only_required_effects(spark, compared, no_broadcast):
    rmse_exprs = (f"sqrt(avg(pow(rating - {name}, 2)))" for name in PREDICTION_COLUMNS)
    actual_df = compared.predictions().selectExpr(*rmse_exprs)
    assert measure_shuffle_bytes(spark, actual_df.collect) / N_RATINGS < 15
    expected = [
        row.rmse for row in compared.leaderboard().orderBy("model_no").collect()
    ]
    np.testing.assert_allclose(actual_df.collect()[0], expected)


def test_rmse_intervals_do_not_shuffle_full_effects_grid(spark, compared, no_broadcast):
    intervals_df = rmse_intervals(
        compared.predictions(), PREDICTION_COLUMNS, resamples=20
    )
    assert measure_shuffle_bytes(spark, intervals_df.collect) / N_RATINGS < 20
    interval_rmses = [(row.model_no, row.rmse) for row in intervals_df.collect()]
    assert_same_rows(compared.leaderboard().select("model_no", "rmse"), interval_rmses)


@pytest.fixture(scope="module")
def long_histories(scattered):
    """Return a split with 20 ratings per user and validation rows from every fourth user."""
    ratings_df = scattered.selectExpr(
        "user_id DIV 4 AS user_id", "movie_id", "rating", "ts"
    )
    return Split(ratings_df, ratings_df.where("ts % 5 = 0 AND user_id % 4 = 0"))


def test_model_comparison_does_not_shuffle_user_effects(
    spark, long_histories, catalogue, no_broadcast
):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compare_models(long_histories, catalogue)
    )
    assert shuffle_bytes / N_RATINGS < 10


def test_predictions_look_up_only_users_with_held_out_ratings(compared, no_broadcast):
    validation_users = compared.validation.select("user_id").distinct().collect()
    assert_same_rows(
        compared.fit.for_held_out.tables["user_id"].select("user_id"), validation_users
    )
    assert compared.grid.tables["user_id"].count() == 2750 > len(validation_users)


def test_lambda_sweep_does_not_shuffle_user_effects(
    spark, long_histories, catalogue, no_broadcast
):
    def run_sweep():
        return sweep_lambdas(long_histories, catalogue).errors.collect()

    assert measure_shuffle_bytes(spark, run_sweep) / N_RATINGS < 10


def test_predict_shuffles_ratings_only_by_movie_and_user(request, scattered, catalogue):
    model = fit_bias_model(
        scattered.where("movie_id > 0 AND user_id > 0"), movies=catalogue
    )
    ratings_df = scattered.where("user_id < 300")
    expected = model.score(ratings_df).collect()
    assert {"ok", "unseen_user", "unseen_movie"} <= {row.status for row in expected}
    request.getfixturevalue("no_broadcast")
    assert (
        sum(
            "rating" in columns
            for columns in get_shuffled_columns(model.predict(ratings_df))
        )
        == 2
    )
    assert_same_rows(model.score(ratings_df), expected)
