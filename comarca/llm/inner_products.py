"""Exact maximum inner product search (MIPS) over integer vectors.

Vectors are scanned in descending norm order and pruned with Cauchy-Schwarz bounds, both on full
vectors and on the residual after a partial inner product in the SVD basis (Teflioudi, Gemulla and
Mykytiuk, 2015; Li, Chan, Yiu and Mamoulis, 2017).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.linalg import norm
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import as_column
from comarca.operators.columns import quote_identifier
from comarca.storage.scratch import materialize

_FIRST_STEP, _LARGEST_STEP = 32, 1024
_QUERIES_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 1 << 21
# Relative tolerance that widens the floating-point bounds, well above their rounding error.
_TOLERANCE = 1e-9


class _ProjectedVectors(NamedTuple):
    """Exact `values` with their leading SVD coordinates (`heads`) and residual norms (`rests`)."""

    ids: np.ndarray
    norms: np.ndarray
    values: np.ndarray
    heads: np.ndarray
    rests: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x); null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(as_column(vector), quantize_component)


def find_top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    band_rows: int = 32_768,
    block_queries: int = 16_384,
    head_energy: float = 0.85,
) -> DataFrame:
    """Return the top `k` `corpus` rows per query: `query_id`, 1-based `rank`, the id and `score`.

    The corpus is range-partitioned by descending norm into bands of up to about `band_rows`
    vectors, and the queries are hashed into blocks of about `block_queries`. Each task processes
    one band and one block, and nothing is broadcast. The highest-norm band gives each query a score
    threshold, and the query then searches only bands whose norms are large enough to reach it.
    Partial inner products use the singular vectors that capture `head_energy` of a band's energy.
    Bounds cannot distinguish identical vectors, so only the duplicates that could win the
    tie-break are searched.

    Ids and components are integers. Ties go to the smaller id, and if there are fewer than `k`
    candidates, all are returned. Rows with a null id, vector or component are dropped. Vectors with
    fewer dimensions are zero-padded. Duplicate rows count as separate queries and candidates, but
    `skip_own_id` excludes every candidate with the query's id. Other columns are ignored, an empty
    table yields no rows, and an error is raised if an inner product could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    valid_queries = materialize(
        valid_queries.withColumn("query", F.monotonically_increasing_id())
    )
    num_blocks = valid_queries.count() // block_queries + 1
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks)).cast("int")
    )
    candidates = _drop_excess_duplicates(
        _filter_valid_vectors(corpus, id_column, vector_column), k
    )
    bands = _partition_by_norm(candidates, band_rows)

    def search_tile(query_block: pa.Table, band: pa.Table) -> pa.Table:
        return _search_band(query_block, band, k, skip_own_id, head_energy)

    def search(band_queries: DataFrame, band_vectors: DataFrame) -> DataFrame:
        replicated = band_vectors.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        tiles = band_queries.groupBy("band", "block").cogroup(
            replicated.groupBy("band", "block")
        )
        return tiles.applyInArrow(
            search_tile, "query long, query_id long, id long, score long"
        )

    first_pass_queries = valid_queries.withColumns(
        {"band": F.lit(0), "floor": F.lit(float("-inf"))}
    )
    matches = materialize(search(first_pass_queries, bands.filter("band = 0")))
    pending_queries = _plan_remaining_searches(valid_queries, matches, bands, k)
    last_band = pending_queries.agg(F.max("last_band")).first()[0]
    if last_band:
        band_queries = pending_queries.withColumn(
            "band", F.explode(F.sequence(F.lit(1), "last_band"))
        )
        matches = matches.union(
            search(band_queries, bands.filter(F.col("band").between(1, last_band)))
        )

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(quote_identifier(id_column)).cast("long").alias("id"),
        F.col(quote_identifier(vector_column)).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.withColumn("norm", F.sqrt(squared_norm)).dropna()


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, with at most k copies of each.

    The extra id is needed because one may be the query's own. Map-side partial aggregation
    collapses duplicate rows before the shuffle.
    """
    counts = vectors.groupBy("vector", "norm", "id").count()
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    smallest_ids = counts.withColumn("place", id_rank).filter(F.col("place") <= k + 1)
    repeated_ids = F.array_repeat("id", F.least("count", F.lit(k)).cast("int"))
    return smallest_ids.select(F.explode(repeated_ids).alias("id"), "vector", "norm")


def _partition_by_norm(vectors: DataFrame, band_rows: int) -> DataFrame:
    """Range-partition vectors into bands by descending norm. Equal norms may span several bands."""
    numbered = materialize(vectors.withColumn("row", F.monotonically_increasing_id()))
    num_rows = numbered.count()
    min_parallelism = min(
        settings.shuffle_partitions(vectors.sparkSession), num_rows // _LARGEST_STEP
    )
    num_bands = max(num_rows // band_rows + 1, min_parallelism)
    partitioned = numbered.repartitionByRange(num_bands, F.desc("norm"), "row")
    return materialize(
        partitioned.drop("row").withColumn("band", F.spark_partition_id())
    )


def _plan_remaining_searches(
    queries: DataFrame, found: DataFrame, bands: DataFrame, k: int
) -> DataFrame:
    """Return pending queries with their score threshold `floor` and the `last_band` to search."""
    # Collects only one value per partition, like the range bounds Spark itself keeps for a sort.
    band_stats = (
        bands.groupBy("band").agg(F.max("norm").alias("norm")).toArrow().sort_by("band")
    )
    band_ids = np.append(0, band_stats["band"].to_numpy())
    max_norms = band_stats["norm"].to_numpy()

    def find_last_band(required_norms: pa.Array) -> pa.Array:
        num_eligible = np.searchsorted(
            -max_norms * (1 + _TOLERANCE), -required_norms.to_numpy(), side="right"
        )
        return pa.array(band_ids[num_eligible], pa.int32())

    kth_score = F.when(F.count("*") >= k, F.min("score").cast("double"))
    thresholds = found.groupBy("query").agg(kth_score.alias("floor"))
    with_thresholds = queries.join(thresholds, "query", "left").fillna(
        {"floor": float("-inf")}
    )
    required_norm = F.coalesce(F.try_divide("floor", "norm"), F.lit(0.0))
    search_plan = with_thresholds.withColumn(
        "last_band", F.arrow_udf(find_last_band, "int")(required_norm)
    )
    return materialize(search_plan).filter("last_band > 0")


def _search_band(
    queries: pa.Table, band: pa.Table, k: int, skip_own_id: bool, head_energy: float
) -> pa.Table:
    """Return up to `k` top matches in the band per query, pruning by its `floor` threshold."""
    band = band.sort_by([("norm", "descending")])
    matrices = _to_matrices(queries["vector"], band["vector"])
    head_basis, tail_basis = _compute_svd_basis(matrices[1], head_energy)
    query_vectors, band_vectors = (
        _ProjectedVectors(
            t["id"].to_numpy(),
            t["norm"].to_numpy(),
            m,
            m @ head_basis,
            norm(m @ tail_basis, axis=1),
        )
        for t, m in zip((queries, band), matrices, strict=True)
    )
    if (
        query_vectors.norms.max(initial=0) * band_vectors.norms.max(initial=0)
        >= 2.0**63
    ):
        raise OverflowError("inner products of these vectors may not fit in 64 bits")

    thresholds = queries["floor"].to_numpy().copy()
    batches = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERIES_AT_ONCE + 1
    )
    matches = [
        _scan(query_vectors, batch, thresholds, band_vectors, k, skip_own_id)
        for batch in batches
    ]
    rows, ids, scores = np.hstack(matches)
    query_keys = queries["query"].take(rows)
    return pa.table(
        {
            "query": query_keys,
            "query_id": query_vectors.ids[rows],
            "id": ids,
            "score": scores,
        }
    )


def _scan(
    queries: _ProjectedVectors,
    active: np.ndarray,
    thresholds: np.ndarray,
    stored: _ProjectedVectors,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Scan `stored` by descending norm for each `active` query's top (query, id, score) columns."""
    top_k = np.empty((3, 0), np.int64)
    start, step = 0, _FIRST_STEP
    while start < len(stored.ids) and len(active):
        active = active[
            queries.norms[active] * stored.norms[start] * (1 + _TOLERANCE)
            >= thresholds[active]
        ]
        batch = slice(start, start + step)
        upper_bounds = queries.heads[active] @ stored.heads[batch].T
        upper_bounds += np.outer(queries.rests[active], stored.rests[batch])
        cutoffs = (
            thresholds[active]
            - _TOLERANCE * queries.norms[active] * stored.norms[start]
        )
        rows, columns = np.nonzero(upper_bounds >= cutoffs[:, None])
        rows, columns = active[rows], columns + start
        if skip_own_id:
            ids_differ = queries.ids[rows] != stored.ids[columns]
            rows = rows[ids_differ]
            columns = columns[ids_differ]
        scores = _exact_products(queries.values, stored.values, rows, columns)
        top_k = _keep_top_k(
            np.hstack([top_k, [rows, stored.ids[columns], scores]]), k, thresholds
        )
        start = start + step
        step = min(2 * step, _LARGEST_STEP)
    return top_k


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices


def _compute_svd_basis(vectors: np.ndarray, head_energy: float) -> list[np.ndarray]:
    """Split the right singular vectors into the leading ones capturing `head_energy` and the rest."""
    float_vectors = vectors.astype(np.float64)
    singular_vectors, energies, _ = np.linalg.svd(float_vectors.T @ float_vectors)
    num_leading = np.searchsorted(np.cumsum(energies), head_energy * energies.sum()) + 1
    return np.hsplit(singular_vectors, [num_leading])


def _exact_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), np.int64)
    batch_size = _COMPONENTS_AT_ONCE // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _keep_top_k(found: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top `k` (query, id, score) columns per query.

    Updates `thresholds` in place to at least each query's k-th best score, if it has one.
    """
    found = found[:, np.lexsort([found[1], -found[2], found[0]])]
    ranks = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    rows, _, scores = found[:, ranks == k - 1]
    thresholds[rows] = np.maximum(thresholds[rows], scores)
    return found[:, ranks < k]
