import random

import numpy as np
import pytest

from starsift.models.traits import estimate_ratings_from_attributes
from starsift.operators import ridge
from starsift.operators.ridge import fit_ridge_effects
from tests.support import assert_same_rows, table

TAGGED_SCHEMA = "tags array<string>, weight double, target double"


def make_tagged_rows(n_rare: int) -> list[tuple]:
    """Generate rows with skewed tags: one in every tagged row, a few common and `n_rare` rare.

    One row contains all the rare tags.
    """
    rng = random.Random(3)
    rare_tags = [f"rare {number}" for number in range(n_rare)]
    tag_sets = [
        ["all", *rng.sample("abcde", 2), *rng.sample(rare_tags, 1)] for _ in range(300)
    ]
    rows = [(tags, rng.random(), ("a" in tags) + rng.gauss(0, 1)) for tags in tag_sets]
    return [
        *rows,
        *rows[:20],
        (["all", *rare_tags], 0.5, 3.0),
        ([], 1.0, 9.0),
        (None, 1.0, 9.0),
    ]


def solve_dense_ridge(rows: list[tuple], lam: float) -> list[tuple]:
    tag_sets, weights, targets = zip(
        *((set(tags or ()), *rest) for tags, *rest in rows)
    )
    vocabulary = sorted(set().union(*tag_sets))
    design = np.array([[tag in tags for tag in vocabulary] for tags in tag_sets], float)
    weighted = design.T * weights
    effects = np.linalg.solve(
        weighted @ design + lam * np.eye(len(vocabulary)), weighted @ targets
    )
    return list(zip(vocabulary, effects))


@pytest.fixture
def steps(monkeypatch) -> list:
    """Return a list that records each multiplication by the full normal-equations matrix."""
    calls = []
    original_multiply = ridge._NormalEquations.multiply

    def spy_multiply(equations, vectors):
        calls.append(vectors)
        return original_multiply(equations, vectors)

    monkeypatch.setattr(ridge._NormalEquations, "multiply", spy_multiply)
    return calls


def test_converges_in_one_iteration_when_vocabulary_fits_in_head_tags(
    spark, no_broadcast, steps
):
    rows = make_tagged_rows(n_rare=40)
    assert_same_rows(
        fit_ridge_effects(table(spark, rows, TAGGED_SCHEMA), 0.1),
        solve_dense_ridge(rows, 0.1),
    )
    assert len(steps) == 1


def test_long_tail_tag_effects_match_dense_solution(spark, steps):
    rows = make_tagged_rows(n_rare=1500)
    effects_df = fit_ridge_effects(table(spark, rows, TAGGED_SCHEMA), 5.0, head_tags=6)
    assert_same_rows(effects_df, solve_dense_ridge(rows, 5.0), 1e-7)
    assert 1 < len(steps) < 20


@pytest.mark.parametrize("settings", [{"lam": 0.0}, {"lam": 1.0, "head_tags": 0}])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        fit_ridge_effects(table(spark, [], TAGGED_SCHEMA), **settings)


@pytest.mark.parametrize(
    ("ratings", "estimate"),
    [([], None), ([(1, 99, 4.0)], 4.0)],
    ids=["none", "only_unlisted"],
)
def test_attributes_without_ratings_have_no_effect(spark, ratings, estimate):
    movies_df = table(
        spark, [(1, "Film (2000)", "Saga|Chase"), (2, None, None)], "movies"
    )
    actual = estimate_ratings_from_attributes(
        table(spark, ratings, "ratings"), movies_df
    )
    assert actual.dtypes == [
        ("movie_id", "bigint"),
        ("n", "bigint"),
        ("estimate", "double"),
    ]
    assert_same_rows(actual, [(1, 0, estimate), (2, 0, estimate)])
