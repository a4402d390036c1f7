import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.bins import (
    best_fit_decreasing,
    min_bins_lower_bound,
    improve_packing,
    pack_bins,
)
from starsift.llm.packing import assemble_sequences, pack_documents
from starsift.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tests.llm.support import DOCS_SCHEMA, documents
from tests.support import assert_same_rows, session_settings, table


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def check_sequence_lengths(pieces, capacity: int) -> dict[int, int]:
    """Assert that pieces are contiguous and within capacity, and return each sequence's length."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_every_item_is_packed_once_within_capacity(sizes):
    for initial_bins in (
        best_fit_decreasing(sizes, 30),
        [[item] for item in range(len(sizes))],
    ):
        bins = improve_packing(initial_bins, sizes, 30)
        assert sorted(item for items in bins for item in items) == list(
            range(len(sizes))
        )
        assert all(0 < sum(sizes[item] for item in items) <= 30 for items in bins)
        assert min_bins_lower_bound(sizes, 30) <= len(bins) <= len(initial_bins)


def test_local_search_is_within_one_bin_of_optimal():
    def optimal_bin_count(sizes: list[int], loads: tuple = ()) -> int:
        if not sizes:
            return len(loads)
        options = {
            (*loads[:i], load + sizes[0], *loads[i + 1 :])
            for i, load in enumerate(loads)
        }
        feasible = [option for option in options if max(option) <= 30]
        return min(
            optimal_bin_count(sizes[1:], option)
            for option in [*feasible, (*loads, sizes[0])]
        )

    rng = random.Random(2)
    cases = [[rng.randint(5, 19) for _ in range(8)] for _ in range(200)]
    gap_counts = Counter(
        len(pack_bins(sizes, 30)) - optimal_bin_count(sizes) for sizes in cases
    )
    assert gap_counts.keys() <= {0, 1} and gap_counts[1] <= 4


def test_each_local_search_move_saves_a_bin():
    assert len(improve_packing([[0], [1]], [4, 6], 10)) == 1
    assert len(improve_packing([[0, 1], [2, 3], [4]], [11, 6, 9, 7, 7], 20)) == 2
    two_for_one = [4, 4, 3, 3, 3, 3]
    assert (
        len(best_fit_decreasing(two_for_one, 10)),
        len(pack_bins(two_for_one, 10)),
    ) == (3, 2)


def test_local_search_removes_most_excess_bins_of_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(1000)]
    lower_bound = min_bins_lower_bound(sizes, 2048)
    best_fit_excess = len(best_fit_decreasing(sizes, 2048)) - lower_bound
    assert len(pack_bins(sizes, 2048)) - lower_bound < best_fit_excess / 2


def test_query_matches_reference_on_provided_corpus(spark, small_dir, small_texts):
    pieces = queries.sequence_packing(spark, small_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(small_texts, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = check_sequence_lengths(pieces, 2048)
    assert len(lengths) <= sum(lengths.values()) / 2048 + 2


def test_packs_edge_case_rows_across_multiple_pools(spark):
    rows = [(i, "a " * i) for i in range(40)] + [(7, "a " * 7)] * 30
    rows += [(None, "no id"), (50, None), (51, " "), (52, "long text, " * 9000)]
    path = tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, rows), path, capacity=16, pool_documents=20
    )
    pieces = packed_df.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, 16))
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7}) > 1
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        key: len(ids) // 4 for key, ids in sequences.items()
    } == check_sequence_lengths(pieces, 16)
    assert all(sequences[p.sequence_id].startswith(p.ids, 4 * p.offset) for p in pieces)


def test_duplicate_rows_in_many_partitions_are_balanced_across_pools(spark):
    docs_df = spark.range(96, numPartitions=24).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    pieces = pack_documents(
        docs_df, tokenizer_path(PACKING_TOKENIZER), pool_documents=8
    ).collect()
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert sum(check_sequence_lengths(pieces, 2048).values()) == 3 * 96
    assert len(pool_sizes) == 12 and max(pool_sizes.values()) < 24


def test_packing_is_independent_of_partitioning(spark):
    rows = [(i, "a " * i) for i in range(30)] + [(1, "other"), (None, "x"), (None, "x")]
    rows += [(2, "a a ")] * 63 + [(3, "a a a ")] * 64 + [(4, "a " * 4)] * 9999
    path = tokenizer_path(PACKING_TOKENIZER)
    baseline_df, repartitioned_df = (
        pack_documents(
            table(spark, rows, DOCS_SCHEMA).repartition(n), path, 32, pool_documents=500
        )
        for n in (2, 5)
    )
    pieces = baseline_df.collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(row[0] for row in rows)
    assert_same_rows(repartitioned_df, pieces)


@pytest.mark.parametrize("is_stored", [False, True])
def test_keep_order_assigns_pools_in_row_order(spark, folder, is_stored):
    docs_df = spark.range(600, numPartitions=7).selectExpr(
        "-id doc_id", "repeat('a ', id % 29) text"
    )
    if is_stored:
        docs_df.withColumn("_metadata", docs_df.doc_id).write.parquet(folder)
        docs_df = spark.read.parquet(folder)
    path = tokenizer_path(PACKING_TOKENIZER)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        pieces = pack_documents(
            docs_df, path, 32, pool_documents=50, keep_order=True
        ).collect()
    assert sorted((-p.doc_id, p.sequence_id >> 32) for p in pieces) == [
        (position, position // 50) for position in range(600)
    ]


def test_supports_end_id_outside_vocabulary(spark):
    docs_df = documents(spark, [(1, "")])
    path = tokenizer_path(PACKING_TOKENIZER)
    assert pack_documents(docs_df, path, end_id=70_000).first().ids == (
        70_000
    ).to_bytes(4, "little")


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )
