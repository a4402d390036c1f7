from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starsift.functions.scale import RATING_VALUES
from starsift.operators import holdout
from starsift.operators.holdout import (
    sample_stratified_holdout,
    compute_stratum_boundaries,
)
from starsift.operators.split import split_ratings
from starsift.sources.tables import SCHEMAS, read_ratings
from tests import brute_force
from tests.samples import make_edge_case_tables
from tests.support import assert_same_rows, get_physical_plan, read_rows, table


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.sampled_from(RATING_VALUES), min_size=1, max_size=40))
def test_stratum_boundaries_are_distinct_quartiles_above_minimum(ratings):
    quartiles = set(np.quantile(ratings, [0.25, 0.5, 0.75, 1]))
    assert compute_stratum_boundaries(Counter(ratings)) == sorted(
        quartiles - {min(ratings)}
    )


def test_strata_are_closed_on_the_right(spark):
    ratings_df = table(
        spark, [(user, 1, float(user), 0) for user in range(1, 6)], "ratings"
    )
    flagged = sample_stratified_holdout(ratings_df).flagged.orderBy("rating").collect()
    assert [row.stratum for row in flagged] == [0, 0, 1, 2, 3]
    assert sum(row.held for row in flagged) == 4


def test_sample_ignores_order_and_partitioning_and_needs_no_shuffle(spark):
    rows = make_edge_case_tables()["ratings"]
    expected = brute_force.assign_holdout(rows, "0.35", seed=9)
    shuffled_df = table(spark, rows[::-1], "ratings").repartition(7)
    for ratings_df in (table(spark, rows, "ratings"), shuffled_df):
        flagged_df = sample_stratified_holdout(ratings_df, 0.35, seed=9).flagged
        assert "Exchange" not in get_physical_plan(flagged_df)
        assert_same_rows(flagged_df, expected)


def test_sample_is_unchanged_when_cutoff_ranges_are_narrowed(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(holdout, "MAX_RANKED_ROWS", 1)
    flagged_df = sample_stratified_holdout(read_ratings(spark, small_dir)).flagged
    assert_same_rows(
        flagged_df, brute_force.assign_holdout(read_rows(small_dir, "ratings"))
    )


@pytest.mark.parametrize("share", ["0.1", "0.3", "0.5", "0.7", "0.95"])
def test_sample_handles_ties_and_duplicates_at_cutoff(spark, share):
    entries = [
        ("b", "x"),
        ("b", None),
        ("🎞", "x"),
        ("Ｚ", "x"),
        (None, "x"),
        (None, None),
    ]
    rows = [(1, 1, 4.0, None, *entry) for entry in entries] * 5
    ratings_df = table(
        spark, rows, f"{SCHEMAS['ratings']}, title string, genres string"
    )
    assert_same_rows(
        sample_stratified_holdout(ratings_df, float(share)).flagged,
        brute_force.assign_holdout(rows, share),
    )


def test_split_moves_cold_start_rows_to_train_exactly_once(spark, no_broadcast):
    rows = make_edge_case_tables()["ratings"]
    train, validation = brute_force.split(rows, "0.4", seed=3)
    split = split_ratings(table(spark, rows, "ratings"), 0.4, seed=3)
    assert len(validation) < 0.38 * len(rows)
    assert_same_rows(split.train, train)
    assert_same_rows(split.validation, validation)


def test_empty_input_produces_empty_splits(spark):
    assert split_ratings(table(spark, [], "ratings")).stacked().isEmpty()


def test_rejects_invalid_input(spark):
    with pytest.raises(ValueError, match="share"):
        sample_stratified_holdout(table(spark, [(1, 1, 4.0)], "ratings"), share=1)
    with pytest.raises(ValueError, match="2 ratings"):
        sample_stratified_holdout(
            table(spark, [(1, 1, 4.0), (1, 2, 4.2), (1, 3, None)], "ratings")
        )
