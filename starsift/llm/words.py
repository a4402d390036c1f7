"""Tokenize batches of text into words, and compute 64-bit hashes of words and n-grams.

Long texts are processed in chunks, so only the output grows with text length: eight bytes per word
for the offsets, and another eight for the hashes or shingles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.arrays import (
    CHUNK_ITEMS,
    SLICE_BYTES,
    extract_byte_ranges,
    chunks,
    lengths_to_offsets,
    expand_ranges,
    to_bytes,
)
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Above this length, one hash call per word is cheaper than one vectorized pass per eight bytes.
_LONG_WORD_BYTES = 48
_CHUNK_BYTES = 5 * SLICE_BYTES // 4
_BOUNDARY_SEARCH_BYTES = 1 << 12

# Maps a byte array to a boolean mask of the bytes that are part of a word.
WordByteClassifier = Callable[[np.ndarray], np.ndarray]


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes matched by `WORD_PATTERN`: everything except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hash and the eight-byte prefix of each byte range."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = uint64_view[starts[pending] + offset] & _PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes, prefixes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word i is ``data[starts[i]:ends[i]]``.

    `text_offsets` holds the text boundaries as byte offsets, and `offsets` as word indices.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: WordByteClassifier = is_visible
    ) -> "Words":
        """Tokenize a string or binary column."""
        data, text_offsets = to_bytes(texts)
        offset_dtype = np.promote_types(np.int32, np.min_scalar_type(-len(data) - 1))
        starts, ends, offsets = [], [], 0
        for chunk in cls.in_chunks(texts, is_word_byte):
            starts.append((chunk.starts - chunk.text_offsets[0]).astype(offset_dtype))
            ends.append((chunk.ends - chunk.text_offsets[0]).astype(offset_dtype))
            offsets += chunk.offsets
        starts = np.concatenate(starts)
        return cls(data, text_offsets, starts, np.concatenate(ends), offsets)

    @classmethod
    def in_chunks(
        cls, texts: pa.Array, is_word_byte: WordByteClassifier = is_visible
    ) -> Iterator["Words"]:
        """Tokenize in chunks of about one megabyte. Every chunk has offsets for all the texts."""
        batch_data, batch_offsets = to_bytes(texts)
        for start, end in pairwise(_find_chunk_boundaries(batch_data, is_word_byte)):
            data = batch_data[start:end]
            text_offsets = batch_offsets - start
            in_word = is_word_byte(data)
            is_continuation = np.zeros(len(data) + 1, bool)
            is_continuation[1:-1] = in_word[1:] & in_word[:-1]
            is_continuation[text_offsets.clip(0, len(data))] = False
            starts = np.flatnonzero(in_word & ~is_continuation[:-1])
            ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
            yield cls(
                data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
            )

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Return the hash of each word, lowercasing ASCII letters by default."""
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), CHUNK_ITEMS):
            chunk = slice(chunk_start, chunk_start + CHUNK_ITEMS)
            base_offset = np.int64(self.starts[chunk_start])
            starts = self.starts[chunk] - base_offset
            ends = self.ends[chunk] - base_offset
            data = self.data[base_offset : base_offset + ends[-1]]
            if fold_case:
                data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
            hashes[chunk] = hash_byte_ranges(data, starts, ends)[0]
        return hashes

    def spellings(self, mask: np.ndarray) -> pa.Array:
        """Return the words selected by `mask` as a binary column."""
        parts = [pa.array([], pa.large_binary())]
        for chunk_start in range(0, len(mask), CHUNK_ITEMS):
            indices = chunk_start + np.flatnonzero(
                mask[chunk_start : chunk_start + CHUNK_ITEMS]
            )
            parts.append(
                extract_byte_ranges(self.data, self.starts[indices], self.ends[indices])
            )
        return pa.concat_arrays(parts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def locate(
        self, span_starts: np.ndarray, span_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each word span's text index, and its start and end byte offsets in that text."""
        text_indices = np.searchsorted(self.offsets, span_starts, "right") - 1
        base_offsets = self.text_offsets[text_indices]
        return (
            text_indices,
            self.starts[span_starts] - base_offsets,
            self.ends[span_starts + span_lengths - 1] - base_offsets,
        )


def _find_chunk_boundaries(
    data: np.ndarray, is_word_byte: WordByteClassifier
) -> Iterator[int]:
    """Yield chunk boundaries that never split a word, from 0 through ``len(data)``."""
    yield 0
    offset = _CHUNK_BYTES
    while offset < len(data):
        delimiters = np.flatnonzero(
            ~is_word_byte(data[offset : offset + _BOUNDARY_SEARCH_BYTES])
        )
        if len(delimiters):
            yield offset + int(delimiters[0])
        offset += _CHUNK_BYTES if len(delimiters) else _BOUNDARY_SEARCH_BYTES
    yield len(data)


def hash_words(
    texts: pa.Array, is_word_byte: WordByteClassifier = is_visible
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return their `Words.hashes` and per-text word offsets."""
    words = Words.of(texts, is_word_byte)
    return words.hashes(), words.offsets


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values, up to doubling the window size on each pass."""
    window_hashes = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(window_hashes), CHUNK_ITEMS):
        chunk = hashes[chunk_start : chunk_start + CHUNK_ITEMS + width - 1]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            chunk = mix64(chunk[:-step] * GOLDEN_GAMMA + chunk[step:])
            current_width += step
        window_hashes[chunk_start : chunk_start + CHUNK_ITEMS] = chunk
    return window_hashes


def sort_and_flag_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of each value's first occurrence in its list."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    return is_first[:-1]


def build_shingle_sets(
    hashes: np.ndarray, span_starts: np.ndarray, span_lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each word span, and the per-span offsets.

    A span with fewer than `width` words produces one shingle, and an empty span produces none.
    """
    offsets = lengths_to_offsets(
        np.maximum(span_lengths - width + 1, np.minimum(span_lengths, 1))
    )
    shingles = np.empty(offsets[-1], np.uint64)
    for spans, bounds in chunks(offsets):
        sizes = np.diff(bounds)
        n_skipped = bounds[:-1] - offsets[spans]
        padded_offsets = lengths_to_offsets(sizes + width - 1)
        n_words = np.minimum(sizes + width - 1, span_lengths[spans])
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[expand_ranges(padded_offsets[:-1], n_words)] = hashes[
            expand_ranges(span_starts[spans] + n_skipped, n_words)
        ]
        shingles[bounds[0] : bounds[-1]] = compute_rolling_hashes(padded, width)[
            expand_ranges(padded_offsets[:-1], sizes)
        ]

    is_first = sort_and_flag_distinct(shingles, offsets)
    sizes = np.zeros(len(span_lengths), np.int64)
    n_written = 0
    for spans, bounds in chunks(offsets):
        chunk = slice(bounds[0], bounds[-1])
        sizes[spans] += np.add.reduceat(
            is_first[chunk], bounds[:-1] - bounds[0], dtype=np.int64
        )
        distinct = shingles[chunk][is_first[chunk]]
        shingles[n_written : n_written + len(distinct)] = distinct
        n_written += len(distinct)
    return shingles[:n_written], lengths_to_offsets(sizes)
