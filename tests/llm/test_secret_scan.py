"""Test secret scanning. All credentials in this file are fake and grant no access."""

import base64
import hashlib
import random
import string
import uuid

import pytest
import regex

from outlay.llm import queries
from outlay.llm.secret_scan import scan_secrets
from outlay.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    read_stored_rows,
)
from tests.support import assert_same_rows, values

FAKE_SECRET = "q7ZxV2mKp9TfR4wLb8NcY3hJd6Gs"


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path(queries.BYTE_RANKS)


def scan_texts(spark, ranks_path, texts):
    rows = sorted(
        values(scan_secrets(make_documents_df(spark, enumerate(texts)), ranks_path))
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, (_, spans) in zip(texts, rows, strict=True)
    ]


def test_query_counts_and_hashes_known_pattern_matches(spark, sample):
    keyword_pattern = "(?i:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (
            rf"""{keyword_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), match.end(), kind)
            for kind, (pattern, min_length) in patterns.items()
            for match in regex.finditer(pattern, text, regex.ASCII)
            if len(match[1]) >= min_length
        )
        spans_text = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in patterns]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(spans_text.encode()).hexdigest(),
                spans_text,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample), expected)


def test_known_patterns_handle_boundary_cases(spark, ranks):
    cases = {
        "😀 API_Key' = 'abc.ef' x": [("assign", "API_Key' = 'abc.ef")],
        "passwd:abcde, token\t=abcdef, to\u212aen=abcdef": [],
        "token=token=abcdef": [("assign", "token=token=abcdef")],
        "secret:token : abcdef": [],
        f"AKIA{'A' * 15} AKIA{'A' * 16}": [("access", f"AKIA{'A' * 16}")],
        f"{'0' * 23} {'0' * 24}": [("hex", "0" * 24)],
        f"token: {'0' * 24}": [("assign", f"token: {'0' * 24}"), ("hex", "0" * 24)],
        f"{LONG_TEXT} {FAKE_SECRET}": [("random", FAKE_SECRET)],
    }
    assert scan_texts(spark, ranks, list(cases)) == list(cases.values())


def test_detects_random_strings_without_known_pattern(spark, ranks):
    rng = random.Random(0)
    keys = [
        base64.b64encode(rng.randbytes(rng.randrange(18, 48))).decode()
        for _ in range(200)
    ]
    for alphabet in (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ):
        keys += [
            "xk_" + "".join(rng.choices(alphabet + string.digits, k=36))
            for _ in range(100)
        ]
    actual = scan_texts(spark, ranks, [f"use {key} here" for key in keys])
    detected = [
        ("random", key) in spans for key, spans in zip(keys, actual, strict=True)
    ]
    assert sum(detected) >= 0.97 * len(keys)


def test_does_not_flag_digests_identifiers_or_words_as_random(spark, ranks):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        f"commit/{digest.hexdigest()[:40]}",
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"orders/{uuid.UUID(bytes=digest.digest()[:16])}/items",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-01-31/1234567890123456789",
        "AbstractSingletonProxyFactoryBean",
        "MAX_RETRIES_PER_CONNECTION",
        "usr/local/share/applications",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
        "x" * 2_000_000,
    ]
    actual = [span for spans in scan_texts(spark, ranks, non_secrets) for span in spans]
    assert actual == [("hex", digest.hexdigest()[:40])]


def test_overlapping_secrets_are_masked_once(spark, ranks):
    docs_df = make_documents_df(
        spark, [(1, f"é token={FAKE_SECRET} and {FAKE_SECRET}."), (2, None)]
    )
    masked_df = scan_secrets(docs_df, ranks, mask="***")
    assert sorted(values(masked_df, "doc_id", "text")) == [
        (1, "é *** and ***."),
        (2, ""),
    ]


def test_handles_edge_case_documents_and_empty_input(awkward, no_documents, ranks):
    assert_same_rows(
        scan_secrets(awkward, ranks), [(row[0], []) for row in EDGE_CASE_DOCUMENTS]
    )
    assert scan_secrets(no_documents, ranks).isEmpty()
