"""Tests that compare near-duplicate clusters with brute force. The edited copies are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from comarca.llm import exact_links, queries
from comarca.llm.chosen_path import ChosenPathForest
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import shingles


def brute_force_clusters(rows, threshold):
    shingle_sets = [shingles(text) for _, text, _ in rows]
    min_similarity = Fraction(str(threshold))
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            0 if clusters[a] is clusters[b] else len(shingle_sets[a] & shingle_sets[b])
        )
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, *_), members, doc_shingles in zip(rows, clusters, shingle_sets):
        canonical_id = min(
            (rows[m][0] for m in members if rows[m][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"slip{rng.randrange(10**6)}"
    return " ".join(words)


def make_shuffled_documents(rng, texts):
    return [
        (doc_id, text, "a") for doc_id, text in enumerate(rng.sample(texts, len(texts)))
    ]


def measure_tile_cost(spark, monkeypatch, power):
    """Return an accumulator that sums `len(tile) ** power` over all processed tiles."""
    link_tile = exact_links._link_tile
    total_cost = spark.sparkContext.accumulator(0)

    def instrumented_link_tile(tile, threshold):
        total_cost.add(len(tile) ** power)
        return link_tile(tile, threshold)

    monkeypatch.setattr(exact_links, "_link_tile", instrumented_link_tile)
    return total_cost


def test_tree_count_grows_with_recall_and_corpus_size():
    baseline, high_recall, large_corpus = (
        ChosenPathForest.for_recall(0.8, recall, num_sets, leaf_size=128)
        for recall, num_sets in [(0.9, 10**5), (0.9999, 10**5), (0.9999, 10**10)]
    )
    assert (
        baseline.trees < high_recall.trees < large_corpus.trees
        and baseline.agreement > high_recall.agreement
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_clusters(collect_rows(docs), 0.85),
    )
