import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.queries import STORAGE_TOKENIZER, tokenizer_path
from starsift.llm.range_coder import MAX_VOCAB_SIZE, decode_ids, encode_ids
from starsift.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from starsift.storage.task_files import creating
from tests.llm.support import documents
from tests.support import assert_same_rows

# A block in the on-disk format. Its four lanes often update the same contexts with different ids.
STORED_BLOCK = bytes.fromhex("""
544f4b31d0ba167b080100000500000002000000b2e881c6040000000000000009000000000000002c01000058020000
5a1dc52b0804350383ac763340b699971f2aea3f0b8f71f77beb078291de878106f55cb792296da45a9ec5eb5c30b18c
d19283fb61bc0b32d001e949a423a37e52bd129bfd902517ceb45c5105cefdc5e9917231721c485862675fb5a740419c
e83044d45a0279105a07ea8ea9516a36dda9a2d5d27b9e5ce656af1733b6074ed45349ad993cc586338ce34aaf711dde
72c8cac21002c42283499a4cd91a2fd9e6cde8b060823910a90bd74acadf3769da3d7633d1bdb88d07768f7874c3be92
90fad1e68bc2b7c0bf3928315a47164e25232bb35c59105c6d06bbdaecd006b2e4bbd346
""")


def expected_token_rows(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(STORAGE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    encoded = encode_ids(ids, vocab_size)
    assert np.array_equal(decode_ids(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@given(
    st.sampled_from([1, 2, 300, 50_257, MAX_VOCAB_SIZE]),
    st.integers(0, 1500),
    st.integers(1, 40),
)
@settings(deadline=None, max_examples=30)
def test_ids_round_trip(vocab_size, count, skew):
    samples = np.random.default_rng(count).random(count) ** skew
    bits_per_id(vocab_size - 1 - (samples * vocab_size).astype(np.uint32), vocab_size)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert 15.6 < bits_per_id(rng.integers(0, 50_000, 200_000), 50_000) < 18
    assert bits_per_id(rng.integers(0, 16, 200_000), 50_000) < 4.5
    context_ids = rng.integers(0, 1024, 100_000)
    assert (
        bits_per_id(np.stack([context_ids, context_ids + 1024], axis=1).ravel(), 50_000)
        < 6.5
    )
    a, b = rng.integers(0, 32, (2, 70_000))
    assert (
        bits_per_id(np.stack([a, 32 + b, 64 + 32 * a + b], axis=1).ravel(), 50_000)
        < 5.2
    )


def test_block_format_is_stable():
    doc_ids, ids, offsets = unpack_block(STORED_BLOCK, "a test")
    assert (doc_ids.tolist(), offsets.tolist()) == ([4, 9], [0, 300, 900])
    assert ids.tolist() == [(n * n // 7 + n // 256) % 5 for n in range(900)]
    assert pack_block((doc_ids, ids, offsets), 5) == STORED_BLOCK


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="below their number"):
        encode_ids(np.array([5]), 5)


def test_query_on_sample_corpus(spark, small_dir, small_texts):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_token_rows(small_texts)
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)


def test_edge_case_rows_round_trip_across_files_and_blocks(
    spark, tmp_path, uncoalesced
):
    rows = [(i * 7 % 61 - 30, f"Text {i}! " * i) for i in range(61)] + [
        (99, "twice")
    ] * 2
    rows += [(100, None), (2**62, "long text, " * 30_000), (101, "<|endoftext|>\x00😀")]
    folder = str(tmp_path / "100% odd name")
    docs = documents(spark, [*rows, (None, "no id")])
    write_token_files(docs, folder, tokenizer_path(STORAGE_TOKENIZER), block_tokens=300)
    assert len(list(Path(folder).glob("*.tok"))) > 4
    assert_same_rows(read_token_files(spark, folder), expected_token_rows(rows))

    entry = spark.read.parquet(f"{folder}/index").filter("offset > 0").first()
    block = Path(folder, entry.file).read_bytes()[entry.offset :][: entry["size"]]
    assert unpack_block(block, "a test")[0][0] == entry.first_doc_id
    # Simulate corruption with a single bit flip and with truncation.
    for corrupted in (
        block[:-9] + bytes([block[-9] ^ 1]) + block[-8:],
        block[:-1],
        block[:5],
    ):
        with pytest.raises(ValueError, match="damaged"):
            unpack_block(corrupted, "a test")


def test_empty_table_and_existing_output_directory(spark, folder):
    write_token_files(documents(spark, []), folder, tokenizer_path(STORAGE_TOKENIZER))
    assert read_token_files(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), folder, tokenizer_path(STORAGE_TOKENIZER)
        )


def test_failed_task_attempt_leaves_no_visible_file(tmp_path):
    with pytest.raises(RuntimeError), creating(f"file:{tmp_path}", "part") as file:
        file.write(b"half")
        raise RuntimeError("executor lost")
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with creating(f"file:{tmp_path}", "part") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
