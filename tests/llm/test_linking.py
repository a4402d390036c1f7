import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import arrays, linking
from starsift.llm.components import EDGE_SCHEMA, connected_components
from starsift.llm.linking import TilingConfig, cluster_within_groups, link_buckets
from starsift.llm.prefixes import find_prefix_tokens
from starsift.llm.sieve import build_bloom_predicate
from starsift.llm.words import Words, mix64, build_shingle_sets
from tests.llm.support import shingles, find_connected_components, find_word_matches
from tests.support import table


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=120), min_size=1, max_size=6)
)
@settings(deadline=None)
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(texts):
    words = Words.of(pa.array(["ahead", *texts])[1:])
    values, offsets = build_shingle_sets(
        words.hashes(), words.offsets[:-1], np.diff(words.offsets), 5
    )
    hashed = [set(part) for part in np.split(values, offsets[1:-1])]
    expected = [
        shingles([match[0] for match in find_word_matches(text)]) for text in texts
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_word_hash_depends_on_every_byte():
    variants = {"x" * i + "y" + "x" * j for i in range(70) for j in range(0, 70, 7)} | {
        "y\x00"
    }
    assert len(set(Words.of(pa.array([" ".join(variants)])).hashes())) == len(variants)


@given(st.lists(st.integers(0, 12), min_size=1, max_size=60), st.integers(1, 9))
def test_rebatching_does_not_split_groups(keys, batch_size):
    input_table = pa.table(
        {"key": sorted(keys), "filler": [bytes(arrays.SLICE_BYTES // 3)] * len(keys)}
    )
    batches = arrays.rebatch_by_group(input_table.to_batches(batch_size), "key")
    keys_by_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_by_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


@pytest.mark.parametrize("density", [0.002, 0.02, 0.3])
@pytest.mark.parametrize("seed", range(8))
def test_link_buckets_matches_brute_force_components(seed, density):
    rng = np.random.default_rng(seed)
    keys = rng.integers(0, 1 + seed, (90, 3)) * 3 + np.arange(3)
    adjacency = np.triu(rng.random((90, 90)) < density)
    adjacency |= adjacency.T
    labels = link_buckets(
        keys, np.arange(90), lambda left, right: adjacency[left, right]
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(range(90), 2) if (keys[a] == keys[b]).any()
    ]
    edges = [pair for pair in candidate_pairs if adjacency[pair]]
    assert dict(enumerate(labels)) == find_connected_components(range(90), edges)


def test_comparisons_scale_linearly_for_bucket_of_duplicates():
    comparison_counts = []

    def is_match(left, right):
        comparison_counts.append(len(left))
        return (left != 77) & (right != 77)

    labels = link_buckets(np.zeros((20_000, 1), int), np.arange(20_000), is_match)
    assert set(labels) == {0, 77}
    assert sum(comparison_counts) < 3 * 20_000


def test_graph_contraction_finds_components_of_paths_and_stars(spark):
    nodes = random.Random(1).sample(range(-(10**18), 10**18), 260)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((nodes[100], leaf) for leaf in nodes[101:200]),
    ]
    edges += zip(nodes[200::2], nodes[201::2])
    labels_df = connected_components(table(spark, edges, EDGE_SCHEMA), final_edges=25)
    assert dict(labels_df.collect()) == find_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_skewed_group_is_split_across_tiles(spark, monkeypatch):
    members_df = spark.range(6000).selectExpr(
        "id", "id AS node", "0L AS group", "100 AS bytes"
    )
    pass_stats = []
    original_link_tiles = linking.link_tiles

    def spy_link_tiles(tiles_df, link_fn):
        pass_stats.append(
            tiles_df.groupBy("tile").count().agg(F.max("count"), F.sum("count")).first()
        )
        return original_link_tiles(tiles_df, link_fn)

    def link_by_class(batch, labels):
        is_minority = batch["id"].to_numpy() % 1000 == 999
        keys = batch["tile"].to_numpy()[:, None]
        return link_buckets(keys, labels, lambda a, b: is_minority[a] == is_minority[b])

    monkeypatch.setattr(linking, "link_tiles", spy_link_tiles)
    labels_df = cluster_within_groups(members_df, link_by_class, (), TilingConfig())
    assert dict(labels_df.groupBy("component").count().collect()) == {0: 5994, 999: 6}
    assert all(
        max_tile_rows < 130 and total_rows < 1.5 * 6000
        for max_tile_rows, total_rows in pass_stats
    )


@pytest.mark.parametrize("blocks", [1, 40])
def test_similar_sets_share_a_prefix_token_and_templates_yield_none(spark, blocks):
    def read_sets(block):
        data, offsets = arrays.to_bytes(block["elements"])
        return mix64(data.view(np.uint64)), offsets // 8

    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(24), rng.randint(1, 22))) for _ in range(300)]
    sets += [
        frozenset([*range(100, 256), *range(1000 * n, 1000 * n + 40)])
        for n in range(1, 30)
    ]
    sets += [frozenset([-n]) for n in range(1, 9)]
    rows = [
        (i, i * blocks // len(sets), np.array([*s]).tobytes())
        for i, s in enumerate(sets)
    ]
    members_df = table(spark, rows, "node bigint, block bigint, elements binary")
    members_df = members_df.selectExpr("*", "7L group", f"{blocks}L blocks")
    prefix_tokens = [set() for _ in sets]
    for row in find_prefix_tokens(members_df, read_sets, 75).collect():
        prefix_tokens[row.node].add(row.token)
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        assert prefix_tokens[a] & prefix_tokens[b] or 100 * len(
            set_a & set_b
        ) < 75 * len(set_a | set_b)
    assert not any(prefix_tokens[300:])


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 0.03), (512, 0.3), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_others):
    keys_df = table(spark, [(None,), *((-n,) for n in range(1, 1000))], "id int")
    might_contain = build_bloom_predicate(keys_df, "id", max_bytes)
    assert keys_df.selectExpr("bigint(id) AS id").filter(might_contain).count() == 1000
    assert spark.range(20_000).filter(might_contain).count() <= most_others * 20_000
