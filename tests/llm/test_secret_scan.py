"""The secret scan. Every credential here is made up for the test."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from comarca.llm import queries
from comarca.llm.secret_scan import SecretScanner
from tests.helpers import assert_rows, collect_rows

SECRET_PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
]
FAKE_API_KEY = "q7ZxK2vT9mWb4LpR8cYd3NfH"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def scan_secrets(scanner, text):
    return [(kind, text[start:end]) for kind, start, end in scanner.scan(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_KEY' : 'not-a-key.1'", [("assign", "not-a-key.1")]),
        ("token=short passwd:\nmade-up-value", []),
        ("token=token=made-up-value", [("assign", "token=made-up-value")]),
        ("token:secret : made-up-value", []),
        ("to\u212aen=made-up-value", []),
        ("xAKIAMADEUPFORTEST AKIAMADEUP", [("access", "AKIAMADEUPFORTEST")]),
        ("secret=" + "0f" * 16, [("assign", "0f" * 16), ("hex", "0f" * 16)]),
        ("f" * 31, []),
        (f"Bearer {FAKE_API_KEY}.", [("random", FAKE_API_KEY)]),
        (f"token={FAKE_API_KEY}", [("assign", FAKE_API_KEY)]),
        (f"checksum: {FAKE_API_KEY}", []),
    ],
)
def test_scan_returns_expected_spans(scanner, text, expected):
    assert scan_secrets(scanner, text) == expected


@pytest.mark.parametrize("length", [20, 32, 64])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_unlabelled_random_keys(scanner, alphabet, length):
    rng = random.Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
    assert (
        sum(
            scan_secrets(scanner, f"use {key} here") == [("random", key)]
            for key in keys
        )
        > 270
    )


def test_long_random_string_is_single_span(scanner):
    blob = "".join(random.Random(0).choices(string.ascii_letters, k=1_000_000))
    assert scanner.scan(blob) == [("random", 0, len(blob))]


def test_ignores_digests_and_identifiers(scanner):
    digest = hashlib.sha384(b"made up").digest()
    non_secrets = [
        digest.hex().upper(),
        "0x" + digest.hex()[:40].upper(),
        "sha384-" + base64.b64encode(digest).decode(),
        str(uuid.UUID(bytes=digest[:16])),
        "XMLHttpRequestEventTarget2",
        "getUtf8DecoderForURL",
        "MAX_RETRY_COUNT_V2_X86",
        "usr/lib/x86_64-linux-gnu/libc",
        "2020-01-31-23-59-59",
        "4111111111111111",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    assert scan_secrets(scanner, " ".join(non_secrets)) == []


def test_secret_spans_match_regex_reference(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(
            f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans
        )
        counts = (sum(span[1] == kind for span in spans) for kind in range(3))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    docs = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_rows(
        queries.secret_spans(spark, data_dir),
        [build_expected_row(*doc) for doc in docs],
    )
