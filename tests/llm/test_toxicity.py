"""Test the index against brute-force cosine search and toxicity scores on held-out rows.

The insults are synthetic.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca.llm import queries
from comarca.llm.block_max import BlockMaxIndex
from tests.helpers import collect_rows
from tests.llm.corpus import generate_text

INSULTS = ["blorg", "snarf", "wüzz", "grunk", "плюх"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(size=600):
    """Generate documents and labels, 20% toxic. One insult also appears in non-toxic documents."""
    rng, rows, labels = random.Random(10), [], []
    for doc_id in range(100, 100 + size):
        is_toxic = doc_id % 5 == 0
        insults = (
            rng.choices(INSULTS, k=3)
            if is_toxic
            else INSULTS[:1] * (rng.random() < 0.05)
        )
        rows.append(
            (doc_id, f"{generate_text(rng, 80)} «{'!, '.join(insults).upper()}»", "a")
        )
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_index_returns_exact_top_k_and_skips_blocks(k):
    rng = np.random.default_rng(11)
    vectors = rng.integers(1, 3, (3000, 40)) * (rng.random((3000, 40)) < 0.06)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(
        np.count_nonzero(vectors, axis=1), terms, vectors[rows, terms], 16
    )
    block_counts = []
    for query in vectors[:200]:
        neighbors, scores, blocks_read = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        exact_scores = (vectors @ query).round(12)
        expected = np.argsort(-exact_scores, kind="stable")[
            : min(k, np.count_nonzero(exact_scores))
        ]
        assert list(neighbors) == list(expected) and np.allclose(
            scores, exact_scores[expected]
        )
        block_counts.append(blocks_read)
    assert k > 10 or np.mean(block_counts) < index.blocks / 4


def test_toxicity_scores_predict_held_out_labels_without_leakage(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir)
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_rows(labelled_df.filter("held_out").select("toxic", "predicted"))
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] < 0.03 * confusion[0, 0]
    )
    neighbors_df = scored_df.select(F.inline("evidence")).select("doc_id")
    assert neighbors_df.join(scored_df.filter("held_out"), "doc_id").isEmpty()
