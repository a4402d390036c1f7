import random
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.corpus import select_texts_with_id
from starsift.llm.minhash import Banding
from starsift.llm.passages import find_duplicate_passages
from starsift.llm.spans import SPAN_SCHEMA
from starsift.llm.substring_dedup import PARAGRAPH_BANDING, remove_duplicate_substrings
from starsift.llm.units import UnitConfig
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
    cluster_similar_sets,
    find_word_matches,
)
from tests.support import assert_same_rows, table

PERIODS = (1, 3, 7, 20, 35)


def words_of(text: str | None) -> list[bytes]:
    return [match[0] for match in find_word_matches(text)]


def find_duplicate_paragraph_words(rows) -> set[tuple]:
    """Return (doc_id, position) for words in all but each cluster's first paragraph, by brute force."""
    paragraphs = {}
    for doc_id, text in rows:
        start = 0
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= 50:
                paragraphs[doc_id, start, start + len(line)] = shingles(line)
            start += len(line)
    duplicates = (
        span
        for span, first in cluster_similar_sets(paragraphs).items()
        if span != first
    )
    return {
        (doc_id, pos) for doc_id, start, end in duplicates for pos in range(start, end)
    }


def find_duplicate_window_words(rows) -> set[tuple]:
    """Return (doc_id, position) for words in windows similar to an earlier one at any alignment."""
    occurrences = defaultdict(list)
    alignments = defaultdict(list)
    duplicates = set()
    for doc_id, text in sorted(rows):
        words = words_of(text)
        for pos, shingle in enumerate(zip(*(words[n:] for n in range(5)))):
            for other_id, other_pos in occurrences[shingle]:
                alignments[doc_id, other_id, pos - other_pos].append(pos)
            occurrences[shingle].append((doc_id, pos))
    for (doc_id, other_id, shift), starts in alignments.items():
        for first, last in zip(starts, starts[39:]):
            if last - first < 46 and (other_id < doc_id or shift >= 50):
                duplicates.update((doc_id, pos) for pos in range(last - 45, first + 50))
    return duplicates


def iter_non_self_overlapping_windows(words: list[bytes]) -> Iterator[bytes]:
    """Yield 50-word windows, skipping overlapping copies: removing one would break the other."""
    ends = {}
    for pos in range(len(words) - 49):
        if pos >= ends.get(window := b" ".join(words[pos : pos + 50]), 0):
            ends[window] = pos + 50
            yield window


def check_against_brute_force(actual: list, rows) -> None:
    """Assert that only duplicates are removed, each passage retains a copy, and no duplicates remain."""
    texts = dict(rows)
    removed = set()
    window_counts = Counter()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        matches, remaining = find_word_matches(texts[row.doc_id]), bytearray(
            texts[row.doc_id] or "", "utf-8"
        )
        starts = [match.start() for match in matches]
        n_removed_before = len(removed)
        for start, end in reversed(row.removed_spans):
            del remaining[start:end]
            words = range(bisect_left(starts, start), bisect_left(starts, end))
            removed.update((row.doc_id, pos) for pos in words)
        assert (row.text, row.removed_words) == (
            remaining.decode(),
            len(removed) - n_removed_before,
        )
        for is_removed, run in groupby(
            range(len(matches)), lambda pos: (row.doc_id, pos) in removed
        ):
            retained_words = [] if is_removed else [matches[pos][0] for pos in run]
            window_counts.update(iter_non_self_overlapping_windows(retained_words))
    paragraph_words = find_duplicate_paragraph_words(rows)
    assert (
        paragraph_words
        <= removed
        <= paragraph_words | find_duplicate_window_words(rows)
    )
    assert max(window_counts.values()) == 1

    retained_shingles = frozenset().union(
        *(shingles(words_of(row.text)) for row in actual)
    )
    words = {doc_id: words_of(text) for doc_id, text in rows}
    for doc_id, pos in removed - paragraph_words:
        assert shingles(words[doc_id][max(pos - 8, 0) : pos + 9]) & retained_shingles


@pytest.fixture(scope="module")
def cases() -> dict[str, list[str]]:
    """Return synthetic texts grouped by test case. No words are shared between groups."""
    rng = random.Random(8)

    def make_text(count: int) -> str:
        return " ".join(generate_random_words(rng, count))

    def embed_in_text(part: str) -> str:
        return f"{make_text(rng.randint(60, 200))} {part} {make_text(rng.randint(60, 200))}"

    def sample_excerpt(words: list[str]) -> str:
        start = rng.randrange(60)
        return rng.choice([" ", "\n", "\t "]).join(
            words[start : start + rng.randint(40, 70)]
        )

    paragraph, passage, revision = (
        generate_random_words(rng, n) for n in (90, 120, 80)
    )
    body = make_text(400)
    suffix = make_text(60)
    repeated = make_text(60)
    long_text = make_text(300_000)
    replies = [make_text(30) for _ in range(8)]
    blocks = [make_text(rng.randint(50, 90)) for _ in range(25)]
    originals = [generate_random_words(rng, 110) for _ in range(100)]
    return {
        "paragraphs": [
            f"{make_text(20)}\n{' '.join(apply_random_edits(rng, paragraph, 2))}\n."
            for _ in range(90)
        ],
        "excerpts": [
            embed_in_text(" ".join(passage)),
            *(embed_in_text(sample_excerpt(passage)) for _ in range(40)),
        ],
        "drift": [
            " ".join(revision := apply_random_edits(rng, revision, 1))
            for _ in range(12)
        ],
        "fifty": [
            embed_in_text(part) for part in [make_text(50) for _ in range(100)] * 2
        ],
        "forty-nine": [
            embed_in_text(part) for part in [make_text(49) for _ in range(20)] * 2
        ],
        "near": [
            embed_in_text(" ".join(apply_random_edits(rng, words, n)))
            for n in (0, 2)
            for words in originals
        ],
        "rider": [body, f"{body} {suffix}", suffix, embed_in_text(suffix)],
        "refrain": [" ".join([repeated] * 5)],
        "thread": ["\n".join(reversed(replies[:n])) for n in range(2, 9)],
        "patchwork": [
            rng.choice(" \n").join(rng.choices(blocks, k=3)) for _ in range(60)
        ],
        "odd": [
            long_text,
            f"{make_text(5)} {long_text[-3000:]}",
            "la " * 300,
            None,
            "",
            "\n \n",
            "hi",
            "hi",
        ],
        "loops": [
            " ".join([make_text(period)] * (420 // period)) for period in PERIODS
        ],
    }


@pytest.fixture(scope="module")
def outcome(spark, cases) -> dict[str, list]:
    rows = list(enumerate(sum(cases.values(), []), -20))
    results = iter(
        sorted(remove_duplicate_substrings(documents(spark, rows)).collect())
    )
    return {name: [next(results) for _ in texts] for name, texts in cases.items()}


def test_removals_match_brute_force(cases, outcome):
    check_against_brute_force(
        sum(outcome.values(), []), [*enumerate(sum(cases.values(), []), -20)]
    )


@pytest.mark.parametrize(
    ("name", "removed_words"),
    [
        ("fifty", [0] * 100 + [50] * 100),
        ("forty-nine", [0] * 40),
        ("rider", [0, 460, 0, 60]),
        ("refrain", [240]),
        ("thread", [0, 60, 90, 120, 150, 180, 210]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_keeps_first_surviving_occurrence(outcome, name, removed_words):
    assert [row.removed_words for row in outcome[name]] == removed_words


def test_periodic_text_keeps_enough_periods_to_cover_min_words(outcome):
    for period, row in zip(PERIODS, outcome["loops"]):
        assert (420 - row.removed_words) // period == -(-50 // period)


def test_removes_near_duplicate_passages_inside_long_paragraphs(outcome):
    removed = np.array([row.removed_words for row in outcome["near"]])
    assert not removed[:100].any() and (removed[100:] >= 50).mean() > 0.95


def test_passage_matches_require_lsh_band_collision(spark, cases):
    class NonCollidingBanding(Banding):
        def band_keys(self, prefixes, signatures):
            return np.random.default_rng().integers(
                0, 2**64, (len(prefixes), 1), np.uint64
            )

    texts = select_texts_with_id(documents(spark, enumerate(cases["fifty"])))
    assert find_duplicate_passages(
        texts, table(spark, [], SPAN_SCHEMA), UnitConfig(50, NonCollidingBanding())
    ).isEmpty()


def test_query_on_sample_corpus(spark, no_broadcast, small_dir, small_texts):
    check_against_brute_force(
        queries.substring_dedup(spark, small_dir).collect(), small_texts
    )


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "x y z"),
        (2, "A B C d"),
        (3, "w"),
        (3, "x y z"),
    ]
    expected = [(1, "a b c", 0, []), (2, " d", 3, [(0, 5)]), (3, "x y z", 0, [])]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), min_words=3), expected
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_banding_is_tuned_for_similarity_threshold():
    assert PARAGRAPH_BANDING.recall(0.75) > 0.999 > 0.05 > PARAGRAPH_BANDING.recall(0.2)
