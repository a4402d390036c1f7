import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER, tokenizer_path
from starsift.llm.tokens import MemoisedTokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0\u2003\u3000\u180e\u0301\u0338'.,!=<|>7",
    *(
        "a",
        "s",
        "ll",
        "Word",
        " the",
        "  ",
        "É",
        "ß",
        "İ",
        "Σ",
        "ǅ",
        "ʹ",
        "я",
        "語",
        "ᄀ",
        "ᅡ",
        "😀",
    ),
    *("<|endoftext|>", "<|startoftext|>", "'re", "x" * 60),
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)
)


@cache
def tokenizers(
    name: str, prefix_space: bool = False
) -> tuple[Tokenizer, MemoisedTokenizer]:
    """Return a reference tokenizer and a memoised one with a tiny cache that fills up repeatedly."""
    config = json.loads(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    return Tokenizer.from_str(config_json), MemoisedTokenizer(config_json, memo_bits=8)


def assert_same_ids(
    texts: list[str], reference: Tokenizer, memoised: MemoisedTokenizer
):
    ids, offsets = memoised.encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(texts, *tokenizers(name))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_low_code_points_within_and_around_words(name):
    texts = [f"{c}a{c}{c}b{c} {c} x  {c}" for c in map(chr, range(0x600))]
    assert_same_ids(texts, *tokenizers(name))


def test_unrecognised_tokenizer_falls_back_to_full_text_encoding():
    texts = ["one,two three", "", "word"]
    assert_same_ids(texts, *tokenizers(STORAGE_TOKENIZER, prefix_space=True))
