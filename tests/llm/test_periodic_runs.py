import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.lyndon import lyndon_groups, maximal_runs
from starsift.llm.periodic_runs import collapse_runs
from starsift.llm.queries import build_periodic_run_report
from tests.llm.plain import find_periodic_runs, collapsed, build_run_report_row
from tests.llm.support import documents, generate_random_words
from tests.support import assert_same_rows, get_physical_plan

sequences = st.integers(1, 4).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=70)
)


@given(sequences)
@settings(deadline=None, max_examples=400)
def test_groups_match_longest_lyndon_words(symbols):
    def is_lyndon(word: list) -> bool:
        return all(word < word[start:] for start in range(1, len(word)))

    ends = range(len(symbols), 0, -1)
    words = [
        next(filter(is_lyndon, (symbols[i:e] for e in ends)))
        for i in range(len(symbols))
    ]
    lengths, groups = lyndon_groups(np.array(symbols, np.int32))
    assert lengths.tolist() == list(map(len, words))
    assert [a == b for a in groups for b in groups] == [
        a == b for a in words for b in words
    ]


@given(sequences, st.integers(2, 9), st.integers(2, 4))
@settings(deadline=None, max_examples=400)
def test_maximal_runs_match_brute_force(symbols, min_length, min_exponent):
    actual = maximal_runs(np.array(symbols, np.int32), min_length, min_exponent)
    expected = find_periodic_runs(symbols, min_length, min_exponent)
    assert [(start, length, period) for start, period, length in actual] == expected


def make_periodic_corpus() -> list[tuple]:
    """Build a synthetic corpus with nested, overlapping, borderline and nearly periodic runs."""
    rng = random.Random(2)
    fibonacci = [["a"], ["a", "b"]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        fibonacci[-1],
        (["x"] * 30 + ["y"]) * 4,
        ["la"] * 23,
        ["la"] * 24,
        ["la", "La"] * 12,
    ]
    texts += [["la"] * 12] * 3 + [["a", "b"] * 12 + ["stop"] + ["c", "d"] * 12]
    for _ in range(60):
        phrase = generate_random_words(rng, rng.randint(1, 12))
        run = (phrase * 40)[: max(24, 3 * len(phrase)) + rng.randint(-2, 9)]
        texts.append(
            generate_random_words(rng, rng.randrange(3))
            + run
            + generate_random_words(rng, 1)
            + run[1:]
        )
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    return [
        *enumerate([*texts, None, "", " \n", "one"]),
        (0, texts[0]),
        (None, texts[1]),
    ]


def test_report_matches_reference(spark, small_texts):
    rows = make_periodic_corpus() + small_texts
    assert_same_rows(
        build_periodic_run_report(documents(spark, rows)),
        [build_run_report_row(*row) for row in rows],
    )


@pytest.mark.parametrize("limits", [(2, 2), (7, 4)])
def test_collapse_runs_with_custom_thresholds(spark, limits):
    rows = make_periodic_corpus()
    actual = collapse_runs(documents(spark, rows), *limits).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = (dict(rows)[row.doc_id] or "").split()
        runs = find_periodic_runs(words, *limits)
        collapsed_words = collapsed(words, runs)
        assert row[1:] == (
            len(words),
            runs,
            len(words) - len(collapsed_words),
            " ".join(collapsed_words),
        )


def test_collapses_runs_in_very_long_text(spark):
    rng = random.Random(3)
    prefix = generate_random_words(rng, 300_000)
    phrase = generate_random_words(rng, 30_000)
    text = " ".join(prefix + ["so"] * 100_000 + phrase * 3)
    row = collapse_runs(documents(spark, [(1, text)])).first()
    assert row.runs == [(300_000, 100_000, 1), (400_000, 90_000, 30_000)]
    assert row.text == " ".join([*prefix, "so", *phrase])


def test_report_handles_empty_table_and_avoids_shuffle(spark, small_dir):
    assert build_periodic_run_report(documents(spark, [])).collect() == []
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(build_periodic_run_report(docs_df))
