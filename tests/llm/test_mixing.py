"""Tests for source mixing, checked against an iterative reference apportionment."""

import random
from collections import Counter

import pytest
from comarca.llm import queries
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import generate_text, split_words


def cap_and_redistribute(weights, caps, total):
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap."""
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (total - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: float(caps[source])
            for source in uncapped
            if uncapped[source] * scale > caps[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def compute_standard_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    caps = {source: 2 * size for source, size in sizes.items()}
    return sizes, cap_and_redistribute(weights, caps, 1.5 * sizes.total())


def assert_standard_mix(mixed_df, rows):
    sizes, targets = compute_standard_targets(rows)
    expected = [
        (i, len(split_words(text)), sizes[source], targets[source])
        for i, text, source in rows
    ]
    assert_rows(mixed_df.select("doc_id", "size", "source_size", "target"), expected)
    sampled_words, partial_docs = Counter(), Counter()
    for row in mixed_df.collect():
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
        partial_docs[row.source] += bool(row.size and row.taken % row.size)
    assert (
        sampled_words == pytest.approx(targets, rel=0.01, abs=1)
        and max(partial_docs.values()) <= 2
    )


def generate_rows():
    rng = random.Random(13)
    rows = [
        (i, generate_text(rng, rng.randrange(60)), rng.choice("aaabcd"))
        for i in range(300)
    ]
    return rows + [rows[1]] * 150


def test_source_mix_meets_per_source_targets(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_standard_mix(queries.source_mix(spark, data_dir), collect_rows(docs))
