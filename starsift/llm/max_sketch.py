"""Exact top-k search over sparse documents, pruned by upper bounds from hashed max-sketches.

Each term of a document hashes to a few sketch cells, and each cell stores the maximum impact of its
terms, rounded up (Bruch et al. 2023). The minimum over a term's cells is therefore never below its
impact, and is usually 0 for a term that isn't in the document. The weighted sum of these lookups
is an upper bound on the document's score for a query.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starsift.llm.arrays import CHUNK_ITEMS, chunks, lengths_to_offsets, expand_ranges
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_IMPACT = 1_000_000
# A sketch has this many one-byte cells per term, rounded up to a power of two, so bounds are as
# tight for long documents as for short ones.
CELLS_PER_TERM = 4

_NUM_HASHES = 3
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)


@dataclass(frozen=True)
class SparseRows:
    """CSR-style rows of sorted 64-bit `terms` and positive integer `values`, split by `offsets`."""

    ids: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def values_at(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Look up each (row, term) pair by vectorized binary search, returning 0 if absent."""
        low = self.offsets[rows]
        size = self.offsets[rows + 1] - self.offsets[rows]
        while (half := size >> 1).any():
            low += half * (self.terms[low + half] <= terms)
            size -= half
        return self.values[low] * (self.terms[low] == terms)


def fold(documents: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Build a max-sketch per document and return the concatenated cells and their offsets."""
    widths = np.int64(1) << np.frexp(CELLS_PER_TERM * np.diff(documents.offsets) - 1)[1]
    offsets = lengths_to_offsets(widths)
    cells = np.zeros(offsets[-1], np.uint8)
    for rows, chunk_offsets in chunks(documents.offsets):
        entries = slice(chunk_offsets[0], chunk_offsets[-1])
        entry_rows = rows.repeat(np.diff(chunk_offsets))
        levels = (-(-documents.values[entries] // _QUANTIZATION_STEP)).astype(np.uint8)
        for cell_indices in _hash_to_cells(
            documents.terms[entries], widths[entry_rows]
        ):
            np.maximum.at(cells, offsets[entry_rows] + cell_indices, levels)
    return cells, offsets


def _hash_to_cells(terms: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Return one row of cell indices per hash function."""
    return (terms + np.arange(_NUM_HASHES)[:, None] * (terms >> 32 | 1)) & (widths - 1)


class TopKAccumulator:
    """Tracks the top `k` documents seen so far for each query.

    The `query`, `doc_id` and `score` arrays are sorted by query, descending score and ascending id.
    `rescored` counts the query-document pairs that needed an exact score.
    """

    def __init__(self, queries: SparseRows, k: int):
        self._queries, self._k = queries, k
        self._terms, self._term_numbers = np.unique(queries.terms, return_inverse=True)
        self._thresholds = np.ones(len(queries.ids), np.int64)
        self.query = self.doc_id = self.score = np.zeros(0, np.int64)
        self.rescored = 0

    def offer(
        self, documents: SparseRows, cells: np.ndarray, cell_offsets: np.ndarray
    ) -> None:
        """Rescore documents by descending upper bound until it drops below each query's k-th score.

        A bound equal to that score is still rescored, as the document may win the tie on its id.
        """
        bounds = self.upper_bounds(cells, cell_offsets)
        order = np.argsort(-bounds, axis=1)
        max_batch_size = max(1, CHUNK_ITEMS // len(self._queries.terms))
        n_processed = 0
        while n_processed < len(documents.ids):
            rows = order[
                :,
                n_processed : n_processed
                + min(max_batch_size, max(self._k, n_processed // 2)),
            ]
            is_candidate = (
                np.take_along_axis(bounds, rows, axis=1) >= self._thresholds[:, None]
            )
            if not is_candidate.any():
                break
            self._rescore(documents, is_candidate.nonzero()[0], rows[is_candidate])
            n_processed += rows.shape[1]

    def upper_bounds(self, cells: np.ndarray, cell_offsets: np.ndarray) -> np.ndarray:
        """Return score upper bounds with one row per query and one column per sketch.

        Each distinct term is looked up once for all queries.
        """
        widths = np.diff(cell_offsets)
        levels = np.empty((len(self._terms), len(widths)), np.uint8)
        for width in np.unique(widths).tolist():
            doc_indices = np.flatnonzero(widths == width)
            sketches = np.stack(
                [
                    cells[offset : offset + width]
                    for offset in cell_offsets[doc_indices]
                ],
                axis=1,
            )
            levels[:, doc_indices] = sketches[_hash_to_cells(self._terms, width)].min(
                axis=0
            )
        bounds = np.empty((len(self._thresholds), len(widths)), np.int64)
        for row, (start, end) in zip(bounds, pairwise(self._queries.offsets.tolist())):
            weights = self._queries.values[start:end]
            term_indices = self._term_numbers[start:end]
            np.einsum(
                "t,td->d", weights * _QUANTIZATION_STEP, levels[term_indices], out=row
            )
        return bounds

    def _rescore(
        self, documents: SparseRows, queries: np.ndarray, rows: np.ndarray
    ) -> None:
        sizes = np.diff(self._queries.offsets)[queries]
        entries = expand_ranges(self._queries.offsets[queries], sizes)
        impacts = documents.values_at(rows.repeat(sizes), self._queries.terms[entries])
        scores = np.add.reduceat(
            self._queries.values[entries] * impacts, lengths_to_offsets(sizes)[:-1]
        )
        self.rescored += len(scores)
        meets_threshold = scores >= self._thresholds[queries]
        query = np.append(self.query, queries[meets_threshold])
        doc_id = np.append(self.doc_id, documents.ids[rows[meets_threshold]])
        score = np.append(self.score, scores[meets_threshold])

        order = np.lexsort((doc_id, -score, query))
        ranks = np.arange(len(order)) - query[order].searchsorted(query[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.query, self.doc_id, self.score = query[top_k], doc_id[top_k], score[top_k]
        self._thresholds[query[kth]] = score[kth]
