"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word per worker.

A tokenizer spends most of its time on repeated words. Texts are therefore split into segments at
boundaries where the tokenizer would split them anyway, and only uncached segments are tokenized.
The resulting ids are identical to those from encoding the full text. If a tokenizer's split
boundaries are unknown, each text is treated as a single segment.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_text_size,
    to_bytes,
)
from starsift.llm.words import hash_byte_ranges
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

END_ID = 0
ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer steps of two common tokenizer types for which splitting is safe.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_CUT_BETWEEN, _CUT_BEFORE = 1, 2
# Latin, Greek and Cyrillic letters are below this code point. None combines with its neighbours.
_ALPHABETS_END = 0x530

_CACHE_BITS = 21
_CACHE_IDS_PER_SLOT = 4


class TokenEncoder:
    """Encodes texts with a broadcast tokenizer file, so executors don't need access to its path."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(batch, ids, offsets)`` for a task's rows, with `end_id` after each ``text``."""
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused as well.
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = MemoisedTokenizer(worker_state["definition"])
        for batch in rebatch_by_text_size(batches):
            ids, offsets = worker_state["memo"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )


class MemoisedTokenizer:
    """A tokenizer that caches encoded segments in a hash table, which is cleared when full."""

    def __init__(self, definition: str, memo_bits: int = _CACHE_BITS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        is_supported = _has_supported_pipeline(self._tokenizer)
        self._cuts = _build_safe_split_table(self._tokenizer) * is_supported
        self._spellings = _spellings(self._tokenizer) if is_supported else {}
        letters = "".join(map(chr, self._spellings)).strip()
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._slots = 1 << memo_bits
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `texts` and per-text offsets, without adding special tokens."""
        data, text_offsets = to_bytes(texts)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_types == _CUT_BETWEEN
        is_boundary[:-2] |= split_types == _CUT_BEFORE
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        step = self._slots // 8
        chunks = [
            self._recall(data, boundaries[i : i + step + 1])
            for i in range(0, len(boundaries), step)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._keys = np.zeros((self._slots, 2), np.uint64)
        self._places = np.zeros((self._slots, 2), np.int32)
        self._ids = np.empty(_CACHE_IDS_PER_SLOT * self._slots, ID_DTYPE)
        self._n_pieces = self._n_ids = 0

    def _recall(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token counts of consecutive segments, caching any misses."""
        if (
            self._n_pieces > 0.75 * self._slots
            or self._n_ids > _CACHE_IDS_PER_SLOT * self._slots
        ):
            self._forget()
        data = data[boundaries[0] : boundaries[-1]]
        boundaries = boundaries - boundaries[0]
        slots, misses = self._find_slots(
            *hash_byte_ranges(data, boundaries[:-1], boundaries[1:])
        )
        text = data.tobytes()
        spans = zip(boundaries[misses].tolist(), boundaries[misses + 1].tolist())
        self._learn(
            slots[misses],
            [text[start:end].decode(errors="replace") for start, end in spans],
        )
        starts, counts = self._places.take(slots, axis=0).T
        return self._ids.take(expand_ranges(starts, counts)), counts

    def _find_slots(
        self, hashes: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's slot, using double hashing, and the indices of newly added keys."""
        hashes = np.maximum(hashes, 1)
        slots = (hashes >> 32).view(np.int64) & self._slots - 1
        stored_keys = self._keys.take(slots, axis=0)
        pending = np.flatnonzero(
            (stored_keys[:, 0] != hashes) | (stored_keys[:, 1] != prefixes)
        )
        inserted = [pending[:0]]
        while len(pending):
            at_empty_slot = pending[self._keys[slots[pending], 0] == 0]
            to_insert = at_empty_slot[
                np.unique(slots[at_empty_slot], return_index=True)[1]
            ]
            self._keys[slots[to_insert]] = np.stack(
                [hashes[to_insert], prefixes[to_insert]], axis=1
            )
            inserted.append(to_insert)
            stored_keys = self._keys.take(slots[pending], axis=0)
            pending = pending[
                (stored_keys[:, 0] != hashes[pending])
                | (stored_keys[:, 1] != prefixes[pending])
            ]
            slots[pending] = (
                slots[pending] + (hashes[pending].view(np.int64) | 1) & self._slots - 1
            )
        return slots, np.concatenate(inserted)

    def _learn(self, slots: np.ndarray, segments: list[str]) -> None:
        """Tokenize and cache segments. Plain words go directly to the model, which is 4x faster."""
        ids = []
        ends = [0]
        tokenize_word = self._tokenizer.model.tokenize
        for segment in segments:
            if self._is_plain_word(segment):
                ids += [
                    token.id
                    for token in tokenize_word(segment.translate(self._spellings))
                ]
            else:
                ids += self._tokenizer.encode(segment, add_special_tokens=False).ids
            ends.append(len(ids))
        offsets = self._n_ids + np.array(ends)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._n_ids : offsets[-1]] = ids
        self._places[slots] = np.stack([offsets[:-1], np.diff(offsets)], axis=1)
        self._n_pieces, self._n_ids = self._n_pieces + len(segments), offsets[-1]


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of whether text can be split between or before each pair of bytes.

    Splitting is safe between an ASCII letter and a following ASCII non-letter, and before a word's
    leading space. It is never safe inside an added token or at the space preceding one.
    """
    table = np.zeros((256, 256), np.uint8)
    letters = list(ascii_letters.encode())
    table[letters, :0x80] = _CUT_BETWEEN
    table[np.ix_(letters, letters)] = 0
    table[0x20, 0x21:] = _CUT_BEFORE
    table[0x20, _SPACE_LEAD_BYTES] = 0
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(f" {token.content}".encode())
        table[token_bytes[:-1], token_bytes[1:]] = 0
    return table.ravel()


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each in-word letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
    pre_tokenized = {ord(letter): pre_tokenize(f"x{letter}x") for letter in letters}
    letter_map = {
        code_point: words[0][1:-1]
        for code_point, words in pre_tokenized.items()
        if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" x")[0][:-1]} | letter_map


def _has_supported_pipeline(tokenizer: Tokenizer) -> bool:
    for token in tokenizer.get_added_tokens_decoder().values():
        has_match_options = (
            token.lstrip or token.rstrip or token.single_word or token.normalized
        )
        if has_match_options or " " in token.content or token.content.isalpha():
            return False
    steps = []
    for stage in (tokenizer.normalizer, tokenizer.pre_tokenizer):
        if stage is not None:
            config = json.loads(stage.__getstate__())
            steps += config.get("normalizers", config.get("pretokenizers", [config]))
    for step in steps:
        step.pop("trim_offsets", None)
    return steps in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS)
