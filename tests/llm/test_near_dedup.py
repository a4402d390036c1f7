import random

import numpy as np
import pytest

from starsift.llm import near_dedup, queries
from starsift.llm.linking import TilingConfig
from starsift.llm.minhash import Banding, min_hashes, verified_components
from starsift.llm.near_dedup import (
    DOCUMENT_BANDING,
    TensoredBanding,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_random_words,
    expected_near_dedup_rows,
)
from tests.support import assert_same_rows


def make_edge_case_corpus() -> list[tuple[int, str | None]]:
    """Build a corpus with edit chains, near-threshold clusters, boilerplate, and short and long texts."""
    rng = random.Random(3)
    base, boilerplate, long_doc = (
        generate_random_words(rng, n) for n in (100, 60, 200_000)
    )
    texts = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(150)]
    texts += [
        boilerplate + generate_random_words(rng, rng.randint(5, 25)) for _ in range(80)
    ]
    chain = generate_random_words(rng, 90)
    for _ in range(25):
        texts.append(chain := apply_random_edits(rng, chain, 2))
    at_threshold = generate_random_words(rng, 104)
    below_threshold = generate_random_words(rng, 104)
    texts += [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        long_doc,
        long_doc[:-1] + ["end"],
        long_doc[:140_000],
    ]
    texts = [" ".join(words) for words in texts + texts[:9]]
    texts += [None, None, "", " \n\t", "One two", "oNE\x0btwo ", "one two three"]
    texts += ["É", "é", "a " * 9]
    rng.shuffle(texts)
    return [(7 * i - 500, text) for i, text in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), expected_near_dedup_rows(rows)
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, no_broadcast
):
    rows = [row for row in make_edge_case_corpus() if len(row[1] or "") < 5000]
    groups_df = find_near_duplicates(
        documents(spark, rows), tiling=TilingConfig(4, 2500, block_members=3)
    )
    assert_same_rows(groups_df, expected_near_dedup_rows(rows))


def test_comparisons_scale_linearly_with_shared_template(spark):
    screened_pairs = spark.sparkContext.accumulator(0)

    class CountingBanding(TensoredBanding):
        def screen(self, signatures):
            are_close = super().screen(signatures)
            return lambda left, right: screened_pairs.add(len(left)) or are_close(
                left, right
            )

    # Two documents are near duplicates if together they add at most 52 words to the template.
    rng = random.Random(4)
    template = generate_random_words(rng, 160)
    suffix_lengths = [3] + [rng.randint(20, 70) for _ in range(3999)]
    rows = [
        (i, " ".join(template + [f"{i}.{k}" for k in range(n)]))
        for i, n in enumerate(suffix_lengths)
    ]
    groups_df = find_near_duplicates(
        documents(spark, rows), CountingBanding(bands=DOCUMENT_BANDING.bands)
    )
    expected = [(i, 0 if n + 3 <= 52 else i) for i, n in enumerate(suffix_lengths)]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
    assert screened_pairs.value < 100 * len(rows)


def test_query_matches_reference_on_provided_corpus(spark, small_dir, small_texts):
    assert_same_rows(
        queries.near_dedup(spark, small_dir), expected_near_dedup_rows(small_texts)
    )


def test_drop_duplicates_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (2, "other"),
        (None, "a b"),
        (3, None),
        (4, ""),
    ]
    expected = [(1, "a b"), (2, "other"), (None, "a b"), (3, None), (4, "")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, [row + CONFLICTING_COLUMN_NAMES for row in expected])


def test_identical_rows_are_verified_only_once(spark, monkeypatch):
    candidate_counts = []

    def spy_verified_components(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verified_components(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "verified_components", spy_verified_components)
    text = " ".join(generate_random_words(random.Random(1), 60))
    docs_df = documents(
        spark, [(1, text)] * 3000 + [(2, f"{text} more")] * 2 + [(None, text)] * 2
    )
    deduped_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert_same_rows(deduped_df, [(1, text), (None, text), (None, text)])
    assert candidate_counts == [2]


def test_empty_table(spark):
    groups_df = find_near_duplicates(documents(spark, []))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


@pytest.mark.parametrize(
    "banding", [Banding(4, 3), TensoredBanding(3, 3), DOCUMENT_BANDING]
)
def test_collision_rate_at_threshold_matches_theoretical_recall(banding):
    universe = np.random.default_rng(5).integers(0, 2**64, (4000, 80), np.uint64)
    signatures_a, signatures_b = (
        min_hashes(sets.ravel(), np.arange(4001) * 70, banding.n_hashes)
        for sets in (universe[:, :70], universe[:, 10:])
    )
    prefixes = np.zeros(4000, np.uint64)
    band_keys = [
        banding.band_keys(prefixes, s)[:, : banding.bands]
        for s in (signatures_a, signatures_b)
    ]
    collides = np.zeros(4000, bool)
    for a, b in zip(band_keys[0].T, band_keys[1].T):
        collides |= (
            banding.table_keys(a, signatures_a) == banding.table_keys(b, signatures_b)
        ).any(axis=1)
    assert collides.mean() == pytest.approx(banding.recall(0.75), abs=0.025)
    assert (
        (signatures_a == signatures_b).sum(axis=1) >= banding.least_agreement()
    ).all()
