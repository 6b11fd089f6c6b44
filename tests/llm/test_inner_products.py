"""Tests that compare the pruned top-k inner product search with brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from comarca.llm import inner_products, queries, statements
from tests.helpers import assert_rows, run_sql

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, rows, k, skip_own_id=True):
    def drop_nulls(vector_rows):
        return [
            (i, v)
            for i, v in vector_rows
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in drop_nulls(query_rows):
        candidates = [
            (i, v) for i, v in drop_nulls(rows) if i != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
        )
        yield from (
            (query_id, n + 1, i, -score) for n, (score, i) in enumerate(scored[:k])
        )


def generate_vectors(distribution, size=600):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(size, 12))
    if distribution == "ties":
        return values[:, :3].round()
    if distribution == "unequal":
        return values * 0.5 ** np.arange(12) * rng.lognormal(5, 1, (size, 1))
    if distribution == "huge":
        return 2**29 + values
    values[: size // 3] = values[0]
    return 100 * values / np.linalg.norm(values, axis=1, keepdims=True)


def test_bounds_prune_most_exact_products(monkeypatch):
    vectors = generate_vectors("unequal", 5000).astype(int)
    norms = np.linalg.norm(vectors, axis=1)
    band = pa.table({"id": range(5000), "vector": vectors.tolist(), "norm": norms})
    query_table = band.slice(0, 50).append_column("query", [range(50)])
    query_table = query_table.append_column("floor", [[-math.inf] * 50])
    exact_products = inner_products._exact_products
    product_counts = []
    monkeypatch.setattr(
        inner_products,
        "_exact_products",
        lambda *args: product_counts.append(len(args[2])) or exact_products(*args),
    )
    assert len(inner_products._search_band(query_table, band, 5, True, 0.85)) == 250
    assert sum(product_counts) < 0.02 * 50 * 5000


def test_nearest_vectors_match_sql_reference(spark, data_dir):
    expected = run_sql(statements.NEAREST_VECTORS_SQL, data_dir)[1]
    assert_rows(queries.nearest_vectors(spark, data_dir), expected)
