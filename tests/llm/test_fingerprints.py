"""Tests that compare fingerprints with exact Jaccard similarities."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from comarca.llm.texts import shingle_sets, slices
from tests.llm.corpus import shingles


@given(st.lists(st.text("aAbñÑ \n\u00a0", max_size=40), max_size=6))
def test_hashed_shingles_preserve_intersection_size(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 5)
    for a, hashes_a in zip(texts, hashed, strict=True):
        for b, hashes_b in zip(texts, hashed, strict=True):
            assert len(np.intersect1d(hashes_a, hashes_b)) == len(
                shingles(a) & shingles(b)
            )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (0, 5, 30, 1, 1, 9, 0)])
    batches = [texts[batch_slice] for batch_slice in slices(texts, size=8)]
    assert len(batches) > 2 and pa.concat_arrays(batches) == texts
