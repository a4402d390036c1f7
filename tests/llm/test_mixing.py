import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from starsift.llm.mixing import compute_document_sizes, golden_stride, mix_sources
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    max_source_drift,
    find_word_matches,
)
from tests.support import make_arrow_table, assert_same_rows, session_settings, table

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes: dict) -> dict:
    """Compute per-source targets, capping and redistributing until none exceeds 3x its source size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in weights if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3.0 * sizes[name]
            del weights[name]


def assert_meets_targets(usage, texts: dict):
    sizes, sampled_words = Counter(), Counter()
    assert sorted(row.doc_id for row in usage) == sorted(texts)
    for row in usage:
        assert row.size == len(find_word_matches(texts[row.doc_id]))
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_capped_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(4)
    counts = {
        "hot": 400,
        "B": 60,
        "a": 9,
        "é": 2,
        "\U0001f600": 25,
        "\uffee": 30,
        "": 14,
        None: 40,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [("w\t" * rng.randint(1, 60), name) for name in sources]
    rows += [("w " * 9000, "hot"), (None, "a"), (" \n", "blank"), ("", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_meets_capped_targets_regardless_of_partitioning(spark):
    rows = make_skewed_corpus()
    usage = (
        queries.plan_cyclic_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA))
        .usage()
        .collect()
    )
    assert_meets_targets(usage, {row[0]: row[1] for row in rows})
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, overrides | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_same_rows(
            queries.plan_cyclic_mix(
                table(spark, rows[::-1], SOURCE_DOCS_SCHEMA)
            ).usage(),
            usage,
        )


def test_meets_targets_with_many_sources_and_partitions(spark, uncoalesced):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(0.9)), f"host {i}") for i in range(3000)]
    usage = (
        queries.plan_cyclic_mix(table(spark, rows, SOURCE_DOCS_SCHEMA))
        .usage()
        .collect()
    )
    assert 500 < sum(row.target == 3 * row.size for row in usage) < 2900
    assert_meets_targets(usage, {row[0]: row[1] for row in rows})


def test_query_meets_targets_on_provided_corpus(spark, small_dir, small_texts):
    assert_meets_targets(
        queries.source_mix(spark, small_dir).collect(), dict(small_texts)
    )


def test_first_slots_and_whole_documents_interleave_sources(
    spark, tmp_path, uncoalesced
):
    rows = [
        (i, "w " * 512, source)
        for i, source in enumerate("a" * 200 + "b" * 400 + "c" * 600)
    ]
    pq.write_table(
        make_arrow_table(rows, SOURCE_DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    usage = queries.source_mix(spark, str(tmp_path)).orderBy("first_slot").collect()
    assert max_source_drift((row.source, row.taken) for row in usage) < 3 * 2048
    docs_df = table(spark, rows, SOURCE_DOCS_SCHEMA)
    first_slots = {row.doc_id: row.first_slot for row in usage}
    mixed_rows = queries.plan_cyclic_mix(docs_df).whole_documents(docs_df).collect()
    assert [first_slots[row.doc_id] for row in mixed_rows] == sorted(
        first_slots.values()
    )


def test_blocks_have_equal_size_and_every_prefix_matches_weights(spark):
    weights = [
        ("hot", 3.0),
        ("hot", 2.0),
        ("B", 2.0),
        (None, 1.0),
        ("a", None),
        ("", -1.0),
    ]
    sizes = compute_document_sizes(
        table(spark, make_skewed_corpus(), SOURCE_DOCS_SCHEMA)
    )
    mix = mix_sources(
        sizes, table(spark, weights, WEIGHTS_SCHEMA), share=0.5, block_words=16
    )
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in blocks[piece.slot])
        blocks[piece.slot].append(piece)
    assert list(blocks) == list(range(len(blocks))) and len(blocks) > 700
    assert (
        sum(sum(piece.length for piece in block) != 16 for block in blocks.values())
        <= 3
    )
    assert all(len({piece.source for piece in block}) == 1 for block in blocks.values())
    for source, share in {"hot": 5 / 8, "B": 2 / 8, None: 1 / 8}.items():
        drift = np.cumsum(
            [(block[0].source == source) - share for block in blocks.values()]
        )
        assert abs(drift).max() < 4


def test_whole_documents_handles_duplicate_rows_and_null_ids(spark):
    rare_rows = [(1, "x", "b"), (1, "x", "b"), (None, "y", "b")]
    common_rows = [(i, "z", "a") for i in range(10, 40)]
    docs_df = documents(
        spark, [*rare_rows, *common_rows, (2, None, "b")], SOURCE_DOCS_SCHEMA
    )
    mixed_df = queries.plan_cyclic_mix(docs_df).whole_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    expected_upsampled = [row + CONFLICTING_COLUMN_NAMES for row in rare_rows * 3]
    assert_same_rows([row for row in rows if row.source == "b"], expected_upsampled)
    assert len({row.doc_id for row in rows if row.source == "a"}) == len(rows) - 9 == 24


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_table_or_null_text(spark, rows):
    usage_df = queries.plan_cyclic_mix(table(spark, rows, SOURCE_DOCS_SCHEMA)).usage()
    assert_same_rows(usage_df, [(1, 0, 0, 0.0, 0, None, None)] * len(rows))


@pytest.mark.parametrize("n", [1, 2, 6, 30_030, 10**10, 2**40])
def test_stride_is_coprime_and_near_golden_ratio(n):
    assert math.gcd(golden_stride(n), n) == 1
    assert n < 1000 or golden_stride(n) / n == pytest.approx(0.618, abs=0.003)
