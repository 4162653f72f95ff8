"""Test that cached per-word encoding matches the tokenizer's output for the full text."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outlay.llm import queries, tokenizing
from outlay.llm.tokenizing import CachingEncoder, vocabulary_path
from tests.llm.corpus import pack_token_ids, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aZé01'.,!?<|Σİ😀",
    *" \n\r\t\x00\x1c\x85\xa0\u0301\u2003\u3000",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)

TOKENIZER_VARIANTS = {
    "bytes": (queries.BYTE_TOKENIZER, {}),
    "word ends": (queries.WORD_TOKENIZER, {}),
    "not by word": (
        queries.BYTE_TOKENIZER,
        {"normalizer": {"type": "Prepend", "prepend": "_"}},
    ),
}


@pytest.fixture(scope="module", params=TOKENIZER_VARIANTS)
def both(request):
    name, overrides = TOKENIZER_VARIANTS[request.param]
    tokenizer_json = json.dumps(
        json.loads(Path(vocabulary_path(name)).read_bytes()) | overrides
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    expected = [
        pack_token_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 7])
        for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:], 7).to_pylist() == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_encoder_matches_tokenizer_on_arbitrary_text(both, texts):
    assert_same_ids(both, texts)


def test_encoder_matches_tokenizer_on_latin_characters(both):
    words = (f"{char} a{char}B {char * 3}" for char in map(chr, range(0x180)))
    assert_same_ids(both, [" ".join(words), f"a {'Schönes' * 300} b"])


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1_000)
    monkeypatch.setattr(tokenizing, "_WORDS_PER_CALL", 5)
    for seed in range(3):
        assert_same_ids(both, [generate_text(seed), "", generate_text(seed + 1)])


def test_vocabulary_path_requires_tokenizer_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert vocabulary_path("a.json", "folder") == "folder/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("a.json")
