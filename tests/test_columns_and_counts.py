"""Test schema operators, deduplication, distinct counts and key joins."""

import random

import pytest

from comarca.analysis.contacts import rollup_distinct_callers
from comarca.operators import columns, distinct, joins


def test_dedupe_names_avoids_collisions_with_existing_names():
    assert columns.dedupe_names(["a", "A", "a_2", "a", ""]) == [
        "a",
        "A_3",
        "a_2",
        "a_4",
        "unnamed",
    ]
