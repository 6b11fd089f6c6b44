"""Tests for variable-length sequence packing, checked against a naive best-fit search."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comarca.llm import queries
from comarca.llm.packing import SEQUENCE_LENGTHS, pack_best_fit
from tests.helpers import collect_rows
from tests.llm.corpus import split_words

COSTS = {4: 5.0, 8: 8.0, 16: 20.0}


def assert_valid_packing(chunks, doc_sizes):
    """Assert that chunks cover documents and sequences without gaps or overlaps.

    Each sequence must also use the smallest capacity that fits. Return the chunks by sequence ID.
    """
    sequences = defaultdict(list)
    for chunk in chunks:
        if chunk.length:
            sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        end = 0
        for chunk in sorted(sequence_chunks, key=lambda chunk: chunk.position):
            assert chunk.position == end
            end += chunk.length
        min_capacity = min(length for length in SEQUENCE_LENGTHS if length >= end)
        assert {(chunk.capacity, chunk.filled) for chunk in sequence_chunks} == {
            (min_capacity, end)
        }
    expected_chunks = [
        (doc_id, start, min(size - start, 8192))
        for doc_id, size in doc_sizes
        for start in range(0, max(size, 1), 8192)
    ]
    assert Counter(
        (chunk.doc_id, chunk.start, chunk.length) for chunk in chunks
    ) == Counter(expected_chunks)
    return sequences


def test_best_fit_matches_worked_example():
    # 12 needs the largest bin, 7 and 5 open bins with the lowest cost per token, and the last
    # bin is the smallest that fits 3.
    bins, positions, capacities, loads = map(
        list, pack_best_fit([12, 7, 5, 4, 3, 3, 1], COSTS)
    )
    assert bins == [0, 1, 2, 0, 2, 3, 1]
    assert positions == [0, 0, 0, 12, 5, 0, 7]
    assert capacities == [16, 8, 8, 16, 8, 4, 8]
    assert loads == [16, 8, 8, 16, 8, 3, 8]


def test_underfilled_bins_are_downsized():
    assert list(pack_best_fit([6, 6, 6], {6: 7.0, 10: 10.0})[2]) == [6, 6, 6]


@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_assigns_each_chunk_to_tightest_bin(lengths):
    lengths = sorted(lengths, reverse=True)
    free_space = []
    expected = []
    for index, length in enumerate(lengths):
        if max(free_space, default=0) < length:
            remaining_length = sum(lengths[index:])
            sizes = [size for size in COSTS if size >= length]
            free_space.append(
                min(sizes, key=lambda size: COSTS[size] / min(size, remaining_length))
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    assert list(pack_best_fit(lengths, COSTS)[0]) == expected


def test_packs_corpus_with_little_padding(spark, data_dir):
    docs = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    chunks = queries.packed_sequences(spark, data_dir).collect()
    sequences = assert_valid_packing(
        chunks, [(doc_id, len(split_words(text))) for doc_id, text in docs]
    )
    first_chunks = [sequence_chunks[0] for sequence_chunks in sequences.values()]
    assert sum(chunk.filled for chunk in first_chunks) > 0.98 * sum(
        chunk.capacity for chunk in first_chunks
    )
    assert len({chunk.capacity for chunk in first_chunks}) > 1
