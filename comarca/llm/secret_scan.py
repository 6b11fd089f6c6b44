"""Detect credentials by pattern matching, and random strings by low token efficiency.

A BPE vocabulary has long tokens for human-written text but none for random characters, so a key
splits into tokens of one or two characters.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from comarca.llm.texts import map_texts

KNOWN_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*KNOWN_SECRET_KINDS, "random")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# Splits text before BPE merges are applied; must match the vocabulary.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each known kind to a regex that captures the secret, and the secret's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai)(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)"""),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}

# Strings that have low token efficiency but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?:md5|sha1|sha256|sha384|sha512)-.*              # digests that name their function
    | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                       # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                        # content address
    | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}              # bank account
    """,
    re.VERBOSE,
)
_DIGEST_LABEL_PATTERN = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|h1|checksum|digest|etag|commit)\W{1,4}\Z"
)
_LABEL_REACH, _PART_LENGTH = 16, 1000
# One segment of an identifier or path: a number, or lowercase, uppercase or camelCase words.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[A-Z]*|[a-z]*+(?:\d{0,4}+[A-Z]{1,6}+[a-z]{2,}+)*+[A-Z]{0,5})\d*"
)
_IDENTIFIER_SEPARATOR_PATTERN = re.compile("[-_/+=]")


class SecretScanner:
    """Detects known credential formats and random-looking strings that may be keys.

    `vocabulary` is the path to a tiktoken rank file, by default the one in `TOKENIZER_DIR`; it is
    read once and serialized with the tasks. A string of at least `min_length` key characters is
    flagged as random if it has fewer than `min_efficiency` characters per token and is not a
    digest or identifier. An assignment's span covers only its value, or starts at its name if
    `whole_assignments` is set.
    """

    def __init__(
        self,
        vocabulary: str | None = None,
        min_length: int = 16,
        min_efficiency: float = 1.9,
        whole_assignments: bool = False,
    ) -> None:
        if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a vocabulary file, or set TOKENIZER_DIR to its folder"
            )
        path = vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        self._ranks = Path(path).read_bytes()
        self._min_efficiency = min_efficiency
        self._span_group = 0 if whole_assignments else 1
        self._run = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}=?=?")

    def find(self, text: Column | str) -> Column:
        """Return all secrets in `text` as an array of `kind`, `start` and exclusive `end`.

        Offsets are 0-based code point indices. Spans are sorted by start, then in `SECRET_KINDS`
        order. Spans of known kinds may overlap, and a random string is reported unless they fully
        cover it. Null and empty texts produce an empty array. The expression is evaluated per row,
        so duplicate rows, other columns and empty tables need no special handling.
        """
        return map_texts(self._scan_batch, _SPANS_TYPE, text)

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Scan a single string, returning the same spans as `find`."""
        spans = [
            (kind, *match.span(self._span_group))
            for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        random_spans = self._random_runs(text)
        spans += [
            ("random", start, end)
            for start, end in random_spans
            if 0 in covered[start:end]
        ]
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def efficiency(self, text: str) -> float:
        """Return characters per token, chunking long strings because BPE merging is quadratic."""
        chunks = (
            text[start : start + _PART_LENGTH]
            for start in range(0, len(text), _PART_LENGTH)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _scan_batch(self, texts: pa.Array) -> pa.Array:
        # Every span requires one of these patterns, so a linear-time prefilter skips most texts.
        prefilter = f"(?i:{_SECRET_KEYWORDS})|AKIA|[0-9a-f]{{32}}|{self._run.pattern}"
        candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        spans = [
            self.scan(text.as_py()) if matched else []
            for text, matched in zip(texts, candidate_mask)
        ]
        return pa.array(spans, _SPANS_TYPE)

    def _random_runs(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._run.finditer(text):
            candidate, start = match[0], match.start()
            is_benign = (
                all(
                    map(
                        _IDENTIFIER_PART_PATTERN.fullmatch,
                        _IDENTIFIER_SEPARATOR_PATTERN.split(candidate),
                    )
                )
                or _ALLOWLIST_PATTERN.fullmatch(candidate)
                or _DIGEST_LABEL_PATTERN.search(
                    text, max(start - _LABEL_REACH, 0), start
                )
            )
            if not is_benign and self.efficiency(candidate) < self._min_efficiency:
                yield match.span()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "scan",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
