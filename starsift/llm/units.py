"""Select content-defined units of text and compare the passages around their LSH collisions.

A unit is half as long, in words, as the shortest duplicate to detect. Units are selected by
winnowing (Schleimer, Wilkerson and Aiken 2003): each window of the minimum duplicate length
contributes its unit with the lowest hash. All copies of a passage therefore produce the same units,
regardless of their position within a paragraph.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import (
    CHUNK_ITEMS,
    range_coverage_mask,
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    rebatch_by_text_size,
    to_bytes,
)
from starsift.llm.minhash import Banding, min_hashes, permute_shingles
from starsift.llm.words import Words, compute_rolling_hashes, hash_words
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

_POSITION_BITS = 24
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


@dataclass(frozen=True)
class UnitConfig:
    """Unit selection and MinHash `banding` settings for duplicates of at least `min_words`."""

    min_words: int
    banding: Banding

    @property
    def n_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def shingle_words(self) -> int:
        return min(self.banding.shingle_words, self.n_words)

    def bands(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id``, ``place`` and ``group`` for each unit and LSH band.

        ``place`` is the word offset of the unit's min-hash shingle, and ``group`` is the band key.
        """
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = hash_words(batch["text"])
            starts = self._starts(hashes, offsets)
            for chunk_starts in np.split(starts, run_offsets(starts // CHUNK_ITEMS))[
                1:-1
            ]:
                doc_indices = offsets.searchsorted(chunk_starts, "right") - 1
                for positions, band_keys in self._sign(hashes, chunk_starts):
                    # Deduplicate overlapping units that share a band key and min-hash shingle.
                    is_new = np.append(
                        True, np.diff(positions) | np.diff(band_keys)
                    ).astype(bool)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(doc_indices[is_new]),
                            "place": (positions - offsets[doc_indices])[is_new],
                            "group": band_keys[is_new],
                        }
                    )

    def similar_passages(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the row, start and end of each matching passage in aligned `read_hashes` results.

        A passage is a union of windows of `min_words` whose (position, shingle) pairs meet the
        Jaccard similarity threshold. It is trimmed to start and end with a shared shingle, and is
        kept only if it still has at least `min_words`.
        """
        left_hashes, right_hashes = (
            to_bytes(side)[0].view("<u4") for side in (left, right)
        )
        is_match = ((left_hashes == right_hashes) & (left_hashes != 0)).reshape(
            len(left), -1
        )
        is_match = np.pad(is_match, ((0, 0), (self.min_words, self.min_words)))
        width = self.shingle_words
        n_shingles = self.min_words - self.shingle_words + 1
        match_cumsum = lengths_to_offsets(is_match.ravel())
        is_shared = match_cumsum[width:] - match_cumsum[:-width] == width
        shared_cumsum = lengths_to_offsets(is_shared)
        positions = np.flatnonzero(is_shared)

        n_shared = shared_cumsum[n_shingles:] - shared_cumsum[:-n_shingles]
        similar_starts = np.flatnonzero(
            100 * n_shared >= self.banding.percent * (2 * n_shingles - n_shared)
        )
        in_passage = range_coverage_mask(
            len(is_shared), similar_starts, similar_starts + n_shingles
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(in_passage, prepend=0, append=0)).reshape(-1, 2).T
        )
        starts = positions[shared_cumsum[run_starts]]
        ends = positions[shared_cumsum[run_ends] - 1] + width
        is_long_enough = ends - starts >= self.min_words
        rows, columns = np.divmod(
            starts[is_long_enough] - self.min_words, is_match.shape[1]
        )
        return rows, columns, columns + (ends - starts)[is_long_enough]

    def _starts(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        window_size = self.min_words - self.n_words + 1
        selected = [np.zeros((2, 0), np.int64)]
        for chunk_start in range(0, len(hashes) - self.min_words + 1, CHUNK_ITEMS):
            word_hashes = hashes[
                chunk_start : chunk_start + CHUNK_ITEMS + self.min_words - 1
            ]
            minima, covered = (
                compute_rolling_hashes(word_hashes, self.n_words) & ~_POSITION_MASK,
                1,
            )
            minima |= np.arange(len(minima), dtype=np.uint64)
            while covered < window_size:
                step = min(covered, window_size - covered)
                minima, covered = (
                    np.minimum(minima[:-step], minima[step:]),
                    covered + step,
                )
            cross_doc_ranges = (
                (offsets - chunk_start - n).clip(0, len(minima))
                for n in (self.min_words - 1, 0)
            )
            minima = minima[~range_coverage_mask(len(minima), *cross_doc_ranges)]
            minima = minima[run_offsets(minima)[:-1]]
            selected.append(
                np.array(
                    [chunk_start + (minima & _POSITION_MASK), minima >> _POSITION_BITS],
                    np.int64,
                )
            )
        units = np.hstack(selected)
        return self._thin_out_loops(*units[:, run_offsets(units[0])[:-1]], offsets)

    def _thin_out_loops(
        self, starts: np.ndarray, unit_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Downsample runs of identical units in periodic text, since a few can align the whole run.

        Keeps the first occurrence, the last two, and one per unit length, beginning with the first
        occurrence that is far enough into the run to be a duplicate of its start.
        """
        doc_indices = offsets.searchsorted(starts, "right")
        is_run_start = (
            np.diff(unit_hashes, prepend=-1) | np.diff(doc_indices, prepend=-1)
        ) != 0
        offset_in_run = starts - np.maximum.accumulate(starts * is_run_start)
        is_sampled = (
            np.diff((offset_in_run - self.min_words) // self.n_words, prepend=0) != 0
        )
        return starts[
            is_run_start
            | is_sampled
            | np.roll(is_run_start, -1)
            | np.roll(is_run_start, -2)
        ]

    def _sign(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        banding = self.banding
        n_shingles = self.n_words - self.shingle_words + 1
        shingles = compute_rolling_hashes(
            hashes[starts[0] : starts[-1] + self.n_words], self.shingle_words
        )
        shingle_sets = shingles[(starts - starts[0])[:, None] + np.arange(n_shingles)]
        offsets = np.arange(len(shingle_sets) + 1) * n_shingles
        signatures = min_hashes(shingle_sets.ravel(), offsets, banding.n_hashes)
        keys = banding.band_keys(
            np.zeros(len(shingle_sets), np.uint64), signatures
        ).view(np.int64)
        for band, band_keys in enumerate(keys.T):
            yield starts + permute_shingles(shingle_sets, band * banding.rows).argmin(
                axis=1
            ), band_keys


def read_hashes(
    words: Words, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return 32-bit word hashes for equal-length spans, reserving 0 for out-of-bounds positions."""
    hashes = words.hashes().astype("<u4").clip(min=1)
    width = ends[0] - starts[0]
    span_hashes = np.empty((len(starts), width), "<u4")
    for chunk in np.array_split(
        np.arange(len(starts)), 1 + span_hashes.size // CHUNK_ITEMS
    ):
        positions = starts[chunk, None] + np.arange(width)
        doc_indices = owners[chunk, None]
        in_bounds = (words.offsets[doc_indices] <= positions) & (
            positions < words.offsets[doc_indices + 1]
        )
        span_hashes[chunk] = hashes.take(positions, mode="clip") * in_bounds
    return to_binary_array(span_hashes.ravel(), np.arange(len(starts) + 1) * width)
