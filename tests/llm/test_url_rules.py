"""Test indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest
from comarca.llm import queries, statements
from tests.helpers import assert_rows, run_sql


def matches_pattern(pattern, url):
    host, path_and_query = re.match(r"\w+://([^/?#]*)([^#]*)", url).groups()
    wildcards = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
    body = "".join(
        wildcards.get(c, re.escape(c)) for c in pattern.removeprefix("||").rstrip("|")
    )
    regex = re.compile(body + "$" * pattern.endswith("|"))
    normalized_url = host.lower() + path_and_query
    label_offsets = [0, *(dot.end() for dot in re.finditer(r"\.", host))]
    offsets = (
        label_offsets if pattern.startswith("||") else range(len(normalized_url) + 1)
    )
    return any(regex.match(normalized_url, offset) for offset in offsets)


def test_url_verdicts_match_reference_sql(spark, data_dir):
    columns, expected = run_sql(statements.URL_VERDICTS_SQL, data_dir)
    assert_rows(queries.url_verdicts(spark, data_dir).select(columns), expected)
