"""Detect and collapse periodic word runs, such as looping model output or scraped menus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.arrays import (
    chunks,
    range_coverage_mask,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from starsift.llm.corpus import encode_utf8
from starsift.llm.lyndon import maximal_runs
from starsift.llm.words import Words, compute_rolling_hashes
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 24
MIN_EXPONENT = 3

_RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Return ``doc_id, n_words, runs, dropped_words`` and the collapsed ``text`` for each row.

    A run is a maximal periodic word sequence, reported with its smallest ``period``. Its ``length``
    is at least `min_words` words and `min_exponent` periods, and its ``start`` is a zero-based word
    index. Runs may overlap or nest, and are sorted by start and then period. Matching is exact and
    case-sensitive. Words after the first period of any run are dropped, and the remaining words are
    joined by single spaces.

    Rows are processed independently with no shuffle, including duplicates and rows with a null id.
    A null text yields no runs and an empty string. Each text is loaded into memory in full, using
    about 40 bytes per word.
    """
    if min_words < 2 or min_exponent < 2:
        raise ValueError("a run has at least two words and two periods")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            runs = _find_runs(words, min_words, min_exponent)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _build_run_columns(words, *runs)
            )

    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    schema = f"doc_id bigint, n_words bigint, runs {_RUNS_SCHEMA}, dropped_words bigint, text binary"
    return texts.mapInArrow(collapse_batches, schema).withColumn(
        "text", col("text").cast("string")
    )


def _find_runs(
    words: Words, min_words: int, min_exponent: int
) -> tuple[np.ndarray, ...]:
    """Return the start word index, period and length of every run in all texts.

    A run equals itself shifted by its period, so it is covered by n-grams that occur at least twice
    in its text. Each sequence of other words is replaced by one unique sentinel before sorting,
    which does not affect any run. Boundaries between texts also get a sentinel.
    """
    is_repeated = _repeated_ngram_mask(words, min_words - min_words // min_exponent)
    positions = np.flatnonzero(is_repeated)
    encoded = pc.dictionary_encode(words.spellings(is_repeated))
    boundaries = np.union1d(
        np.flatnonzero(np.diff(positions) > 1) + 1,
        positions.searchsorted(words.offsets),
    )
    sentinel_ids = np.arange(len(boundaries))
    symbols = np.insert(
        encoded.indices.to_numpy(), boundaries, len(encoded.dictionary) + sentinel_ids
    )
    starts, periods, lengths = maximal_runs(symbols, min_words, min_exponent).T
    return (
        positions[starts - (boundaries + sentinel_ids).searchsorted(starts)],
        periods,
        lengths,
    )


def _repeated_ngram_mask(words: Words, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of `width` words that repeats in its text.

    The mask may include a few false positives.
    """
    ngram_hashes = compute_rolling_hashes(words.hashes(fold_case=False), width)
    offsets = words.offsets.clip(max=len(ngram_hashes))
    for text_indices, chunk_offsets in chunks(offsets):
        ngram_hashes[chunk_offsets[0] : chunk_offsets[-1]] += text_indices.astype(
            np.uint64
        ).repeat(np.diff(chunk_offsets))
    order = ngram_hashes.argsort()
    ngram_hashes.sort()
    equals_next = ngram_hashes[1:] == ngram_hashes[:-1]
    is_repeated = np.zeros(len(ngram_hashes) + 2, bool)
    is_repeated[1:][order[1:][equals_next]] = is_repeated[1:][
        order[:-1][equals_next]
    ] = True
    starts, ends = np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    return range_coverage_mask(len(words.starts), starts, ends + width - 1)


def _build_run_columns(
    words: Words, batch_starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray
) -> dict:
    run_offsets = batch_starts.searchsorted(words.offsets)
    starts = batch_starts - words.offsets[:-1].repeat(np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    keep_mask = ~range_coverage_mask(
        len(words.starts), batch_starts + periods, batch_starts + lengths
    )
    retained_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    retained_words = pa.LargeListArray.from_arrays(
        retained_offsets, words.spellings(keep_mask)
    )
    return {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "dropped_words": np.diff(words.offsets - retained_offsets),
        "text": pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        ),
    }
