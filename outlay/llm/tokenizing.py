"""Encode full texts as token ids using a ``tokenizers`` definition file.

Words repeat often, and common byte-level tokenizers never merge across word boundaries. Texts are
therefore split into words with NumPy, only words missing from the worker's cache are tokenised, and
Arrow concatenates the ids. The result is identical to tokenising the full text.
"""

import codecs
import json
import os
import re
import string
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from outlay.llm.tasks import (
    WorkerSingleton,
    binary_slices,
    packed_bytes,
    replace_column,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Split pattern for end-of-word vocabularies: contractions, letters, single digits, other symbols.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalisers that are safe to apply per word, as their output does not depend on the previous word.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# A word that contains no "0" and cannot merge with a "0" delimiter on either side.
_PLAIN_WORD_PATTERN = re.compile(r"[ \n][^0]*[!-/:-~\u00c0-\u02af\u0370-\u058f]")

# A space followed by Latin-1 letters, which pre-tokenizers do not split and NFC leaves unchanged.
_LETTER_WORD_PATTERN = re.compile(r" [A-Za-zÀ-ÖØ-öø-ÿ]+")

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WORDS_PER_TEXT = 32
_WORDS_PER_CALL = 2048
_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 130


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def _get_component_steps(part: dict | None, steps_key: str) -> list[dict]:
    return part.get(steps_key, [part]) if part else []


def _splits_into_words(step: dict) -> bool:
    if step["type"] == "Split":
        split_config = (step["pattern"], step["behavior"], step["invert"])
        return split_config == ({"Regex": _WORD_END_PATTERN}, "Removed", True)
    return step["type"] == "ByteLevel" and step.get("use_regex", True)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the full text."""
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    normalisers = _get_component_steps(config["normalizer"], "normalizers")
    return (
        bool(pre_tokenizers)
        and _splits_into_words(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(step in _LOCAL_NORMALISERS for step in normalisers)
        and not any(
            token["rstrip"]
            or token["single_word"]
            or "0" in token["content"]
            or _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask_table(*groups: bytes) -> np.ndarray:
    """Build a lookup table mapping each byte to a bitmask of the groups that contain it."""
    table = np.zeros(256, np.uint8)
    for bit, group in enumerate(groups):
        table[list(group)] |= 1 << bit
    return table


_WHITESPACE_FINAL_BYTES = {
    chr(code).encode()[-1]
    for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
    if chr(code).isspace()
}
_BEFORE_BOUNDARY_MASKS = _build_byte_mask_table(
    bytes(set(range(256)) - _WHITESPACE_FINAL_BYTES), string.ascii_letters.encode()
)
_AFTER_BOUNDARY_MASKS = _build_byte_mask_table(b" \n", b".,;:!?")


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag transitions from non-whitespace to a space or newline, or from a letter to punctuation."""
    return (_BEFORE_BOUNDARY_MASKS[data[:-1]] & _AFTER_BOUNDARY_MASKS[data[1:]]) != 0


def _build_byte_alphabet() -> str:
    """Build the byte-level alphabet: printable bytes map to themselves, others to U+0100 onwards."""
    printable = set(ByteLevel.alphabet())
    substitutes = map(chr, count(256))
    return "".join(
        byte if byte in printable else next(substitutes)
        for byte in map(chr, range(256))
    )


_BYTE_ALPHABET = _build_byte_alphabet()


class _DirectWordEncoder:
    """Passes alphabetic words directly to the BPE model, since pre-tokenisation dominates the cost.

    A NUL byte, which appears in no merge rule, marks the end of each word in the output ids.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._tokenizer = Tokenizer(tokenizer.model)
        self._mark = "\0"
        self._lowers = {"type": "Lowercase"} in _get_component_steps(
            config["normalizer"], "normalizers"
        )
        if (
            _get_component_steps(config["pre_tokenizer"], "pretokenizers")[0]["type"]
            == "Split"
        ):
            self._tokenizer.pre_tokenizer = CharDelimiterSplit(_BYTE_ALPHABET[ord(" ")])
            self._mark = " \0"

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether direct encoding gives the same ids, assuming words encode independently."""
        model = config["model"]
        pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        boundary_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        marker = _BYTE_ALPHABET[0]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            model.get("type") == "BPE"
            and pre_tokenizers[-1]["type"] == "ByteLevel"
            and (
                pre_tokenizers[0]["type"] == "Split"
                or not any(map(model.get, boundary_options))
            )
            and marker + (model.get("end_of_word_suffix") or "") in model["vocab"]
            and not any(marker in "".join(merge) for merge in model["merges"])
            and all(set(token) & set(string.punctuation) for token in added_tokens)
        )

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Return each word's token ids, encoding in small chunks to keep the merge queue short."""
        chunk_starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = (
            self._mark.join([*words[i : i + _WORDS_PER_TEXT], ""]) for i in chunk_starts
        )
        byte_level_texts = [
            codecs.charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)[0]
            for text in (map(str.lower, texts) if self._lowers else texts)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            byte_level_texts, add_special_tokens=False
        )
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return _split_ids_at_markers(words, np.fromiter(ids, TOKEN_ID_DTYPE))


class CachingEncoder:
    """A tokenizer with a size-limited cache of encoded words."""

    def __init__(self, config_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        self._by_word = _encodes_words_independently(config)
        can_encode_directly = self._by_word and _DirectWordEncoder.suits(config)
        self._bare = (
            _DirectWordEncoder(self._tokenizer, config) if can_encode_directly else None
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return each text's token ids followed by ``end_id``, packed as little-endian uint32."""
        data, text_offsets = packed_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            binary_slices(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(self._recall(distinct_words), pa.large_binary())
        ids, encoded_offsets = packed_bytes(encoded_words.take(words.indices))
        token_offsets = (
            encoded_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        terminated_ids = np.insert(ids.view(TOKEN_ID_DTYPE), token_offsets[1:], end_id)
        return binary_slices(
            terminated_ids, token_offsets + np.arange(len(token_offsets))
        )

    def _recall(self, words: list[str]) -> list[bytes]:
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._known_bytes > _CACHE_BYTES:
            word, ids = self._known.popitem()
            self._known_bytes -= len(word) + len(ids) + _CACHE_ENTRY_BYTES
        results = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            new_entries = self._learn([words[i] for i in batch_indices])
            for i in batch_indices:
                results[i] = new_entries[words[i]]
        return results

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        new_entries = (
            self._bare.encode([*filter(_LETTER_WORD_PATTERN.fullmatch, words)])
            if self._bare
            else {}
        )
        remaining = [word for word in words if word not in new_entries]
        plain_words = (
            list(filter(_PLAIN_WORD_PATTERN.fullmatch, remaining))
            if self._by_word
            else []
        )
        new_entries |= self._as_one_text(plain_words) if plain_words else {}
        new_entries |= self._one_by_one(
            [word for word in remaining if word not in new_entries]
        )
        self._known |= new_entries
        self._known_bytes += sum(map(len, chain(new_entries, new_entries.values())))
        self._known_bytes += _CACHE_ENTRY_BYTES * len(new_entries)
        return new_entries

    def _one_by_one(self, words: list[str]) -> dict[str, bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return _ids_by_word(words, np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)

    def _as_one_text(self, words: list[str]) -> dict[str, bytes]:
        """Encode plain words as one string with a "0" token after each, which is twice as fast."""
        text = "0".join([*words, ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return _split_ids_at_markers(words, np.array(encoding.ids, TOKEN_ID_DTYPE))


def _split_ids_at_markers(words: list[str], ids: np.ndarray) -> dict[str, bytes]:
    marker_indices = np.flatnonzero(ids == ids[-1:])
    return _ids_by_word(
        words,
        np.delete(ids, marker_indices),
        np.r_[0, marker_indices - np.arange(len(marker_indices))],
    )


def _ids_by_word(
    words: list[str], ids: np.ndarray, offsets: np.ndarray
) -> dict[str, bytes]:
    return dict(
        zip(
            words,
            binary_slices(ids, offsets).to_numpy(zero_copy_only=False),
            strict=True,
        )
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerSingleton[CachingEncoder]:
    """Read a tokenizer file on the driver and broadcast it, so executors need no local copy."""
    return WorkerSingleton(
        spark, CachingEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def with_token_ids(rows: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Replace the non-null ``text`` column with ``ids``: its token ids followed by ``end_id``.

    The ids are packed into one binary value as little-endian unsigned 32-bit integers. The
    tokenizer does not add special tokens or truncate.
    """
    encoder = broadcast_encoder(rows.sparkSession, tokenizer_path)
    return replace_column(
        rows,
        "text",
        lambda text: {"ids": encoder.get().encode(text, end_id)},
        "ids binary",
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in an ``ids`` value produced by :func:`with_token_ids`."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def get_max_token_id(tokenizer_path: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())
