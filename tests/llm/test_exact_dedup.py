import hashlib

import pytest
from pyspark.sql.functions import length

from starsift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents
from tests.support import assert_same_rows, get_physical_plan

LONG_TEXT = "word " * 400_000
TEXTS = ["hot"] * 60 + [
    "Hot",
    "hot ",
    "cot",
    "cot",
    None,
    "",
    " ",
    "é",
    "e\u0301",
    LONG_TEXT,
    LONG_TEXT,
]
ROWS = list(enumerate([*TEXTS, LONG_TEXT[:-1] + "!", None], -5))


def find_ids_with_text(text: str | None) -> list[int]:
    return [doc_id for doc_id, doc_text in ROWS if (doc_text or "") == (text or "")]


def test_finds_duplicate_groups_and_digests(spark):
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text_bytes).hexdigest(),
        )
        for doc_id, text in ROWS
        for ids, text_bytes in [(find_ids_with_text(text), (text or "").encode())]
    ]
    assert_same_rows(find_exact_duplicates(documents(spark, ROWS)), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, no_broadcast):
    groups_df = find_exact_duplicates(documents(spark, ROWS), digest=length)
    expected = [
        (doc_id, max(find_ids_with_text(text)), len(find_ids_with_text(text)))
        for doc_id, text in ROWS
    ]
    assert_same_rows(groups_df.select("doc_id", "keep_id", "group_size"), expected)


@pytest.mark.parametrize("digest", [sha256, length])
def test_drop_duplicates_keeps_highest_id_rows_unchanged(spark, digest):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, digest)
    assert deduped_df.columns == docs_df.columns
    assert not any(
        keyword in get_physical_plan(deduped_df)
        for keyword in ("Python", "Arrow", "Pandas", "Join")
    )
    assert_same_rows(
        deduped_df,
        [
            row + CONFLICTING_COLUMN_NAMES
            for row in ROWS
            if row[0] == max(find_ids_with_text(row[1]))
        ],
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c")])
    expected = [(1, 1, 3, True)] * 2 + [
        (None, 1, 3, False),
        (None, None, 1, True),
        (1, 1, 1, True),
    ]
    assert_same_rows(find_exact_duplicates(docs_df).drop("digest"), expected)
    deduped_df = drop_exact_duplicates(docs_df).select("doc_id", "text")
    assert_same_rows(deduped_df, [(1, "a"), (None, "b"), (1, "c")])


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
