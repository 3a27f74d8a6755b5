"""Cached word-level encoding returns the same token IDs as the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import generate_text
from wardtally.llm.tokenization import Encoder, tokenizer_path

TEXT_FRAGMENTS = [
    *"ab Z9.,'\n\t\r\x0b\x1c\x00!éßİΣ漢😀\u0301\u0085\u00a0\u1680\u2003\u2029\u3000",
    *["  ", " \n", "'s", "'ll", "word", "<|endoftext|>", "..."],
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    definition = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(definition, remembered_words=50)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.is_wordwise

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        assert encode_texts(encoder, texts) == encode_with_library(tokenizer, texts)

    assert_encodings_match()


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(change):
    definition = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"].update(change)
    encoder = Encoder(json.dumps(definition))
    texts = [generate_text(1, 200), ""]
    assert not encoder.is_wordwise
    assert encode_texts(encoder, texts) == encode_with_library(
        Tokenizer.from_str(json.dumps(definition)), texts
    )
