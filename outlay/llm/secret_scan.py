"""Detect credentials in text using regex rules and token efficiency.

A BPE vocabulary is trained on natural language, so words and identifiers need few tokens while a
random string needs one for every character or two. This detects key formats that no rule covers.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from outlay.llm.documents import select_text_columns
from outlay.llm.tasks import Columns, WorkerSingleton, replace_column

Span = tuple[str, int, int]

RANDOM_SECRET_KIND = "random"

# Pre-tokenisation pattern used with byte-level rank files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Allowlist of formats that look random but are public by design.
_KNOWN_FORMATS = (
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUID
    *(
        rf"(?i:(?:0x)?[0-9a-f]{{{digits}}})" for digits in (32, 40, 56, 64, 96, 128)
    ),  # MD5, SHA
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,}=*",  # subresource integrity
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",  # IPFS content id
    r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}",  # IBAN
    r"[0-9]+",  # numbers and parts of dates
)
_KNOWN_FORMAT_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(_KNOWN_FORMATS)})(?![A-Za-z0-9])[+/_-]*"
)

# Detect snake, kebab, camel or constant case identifiers and paths. A pronounceable part has a vowel.
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_PRONOUNCEABLE_PATTERN = re.compile(r"(?i)(?!.*[^aeiouy]{7})(?=.*[aeiouy]).{3,}")
_MIN_PRONOUNCEABLE_SHARE = 0.8

# Encode very long strings in chunks of this many characters to bound the encoding cost.
_CHUNK_CHARS = 4096


@dataclass(frozen=True)
class SecretRule:
    """A regex for a known secret format. ``group`` must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that are too short."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield self.kind, *match.span()


# Match assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


def _looks_like_identifier(candidate: str) -> bool:
    parts = _IDENTIFIER_PART_PATTERN.findall(candidate)
    pronounceable_chars = sum(
        len(part) for part in parts if _PRONOUNCEABLE_PATTERN.match(part)
    )
    return pronounceable_chars >= _MIN_PRONOUNCEABLE_SHARE * sum(map(len, parts))


@dataclass(frozen=True)
class TokenEfficiencyDetector:
    """Flags key-like strings that average at most ``max_ratio`` characters per token.

    The ratio is about 1.4 for random base64, 1.7 for random hex and 2 to 5 for natural language.
    """

    min_length: int = 20
    max_ratio: float = 1.8

    def spans(self, text: str, encoding: tiktoken.Encoding) -> Iterator[Span]:
        """Yield spans of random-looking strings, excluding digests and identifiers from scoring."""
        for match in re.finditer(
            rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}", text
        ):
            candidate = _KNOWN_FORMAT_PATTERN.sub("", match[0])
            if len(candidate) < self.min_length or _looks_like_identifier(candidate):
                continue
            chunks = (
                candidate[i : i + _CHUNK_CHARS]
                for i in range(0, len(candidate), _CHUNK_CHARS)
            )
            num_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
            if len(candidate) <= self.max_ratio * num_tokens:
                yield RANDOM_SECRET_KIND, *match.span()


def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame,
    ranks_path: str,
    rules: Sequence[SecretRule] = BASE_RULES,
    detector: TokenEfficiencyDetector = TokenEfficiencyDetector(),
    mask: str | None = None,
) -> DataFrame:
    """Scan the full text of each document for secrets, without a shuffle.

    ``ranks_path`` points to a tiktoken rank file. Returns one row per input row: ``doc_id`` and
    ``spans``, each with a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans
    are ordered by start, then by rule, with the detector's ``random`` spans last. Spans of
    different kinds may overlap. If ``mask`` is set, a ``text`` column holds the redacted text.

    Null or empty text has no spans. Null ids and duplicate rows pass through, empty input returns
    no rows, and other columns are ignored.
    """
    encoding = WorkerSingleton(
        docs.sparkSession, _load_encoding, Path(ranks_path).read_bytes()
    )

    def find_spans(text: str) -> list[Span]:
        rule_spans = [span for rule in rules for span in rule.spans(text)]
        return sorted(
            [*rule_spans, *detector.spans(text, encoding.get())],
            key=lambda span: span[1],
        )

    def scan_batch(column: pa.Array) -> Columns:
        texts = column.to_pylist()
        batch_spans = list(map(find_spans, texts))
        if mask is None:
            return {"spans": batch_spans}
        masked = [
            _mask_spans(text, spans, mask)
            for text, spans in zip(texts, batch_spans, strict=True)
        ]
        return {"spans": batch_spans, "text": masked}

    schema = "spans array<struct<kind: string, start: long, end: long>>"
    text_df = select_text_columns(docs).drop("text_hash")
    return replace_column(
        text_df,
        "text",
        scan_batch,
        schema if mask is None else f"{schema}, text string",
    )
