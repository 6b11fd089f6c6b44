"""Verify candidate pairs by exact Jaccard similarity of shingle sets, in tasks of bounded size."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.arrays import lengths_to_segment_ids, union_components
from comarca.llm.rows import with_group_aggregates
from comarca.operators.components import connected_components
from comarca.storage.scratch import materialize

_ANCHOR_SHARE = 16
_MAX_CELLS_PER_BATCH = 1 << 22


def find_verified_edges(
    candidates: DataFrame,
    nodes: DataFrame,
    threshold: Fraction,
    block_sets: int,
    block_bytes: int,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar sets sharing a `node` in `nodes`.

    `candidates` is a materialized table of `vertex`, `size`, `shingles` and the `neighbourhood`
    formed by overlapping nodes. Each neighbourhood is partitioned into blocks of about `block_sets`
    sets or `block_bytes`, and a few anchor sets are replicated to all of its blocks. This linear
    pass fully connects a group of near-duplicates. Components that remain disconnected are then
    compared block by block, so no match is missed.
    """
    load_bytes = F.greatest(F.col("size") * 8, F.lit(block_bytes // block_sets))
    shingle_sets = candidates.select("vertex", "shingles")
    members = candidates.select("vertex", "neighbourhood", load_bytes.alias("load"))
    aggregates = {"total": (F.sum, "load"), "first": (F.min, "vertex")}
    members = materialize(
        with_group_aggregates(members, ["neighbourhood"], "vertex", **aggregates)
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        tiled = (
            assignments.join(shingle_sets, "vertex")
            .withColumn("tile", F.explode("tiles"))
            .drop("tiles")
        )
        return tiled.groupBy("scope", "tile").applyInArrow(link_tile, "a long, b long")

    edges = materialize(compare_tiles(_assign_anchored_blocks(members, block_bytes)))
    multi_block_members = members.filter(F.col("total") > block_bytes)
    if multi_block_members.isEmpty():
        return edges
    scoped = materialize(_explode_scopes(multi_block_members, nodes, edges))
    return edges.union(compare_tiles(_build_remaining_tiles(scoped, block_bytes)))


def _assign_anchored_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    num_blocks = F.ceil(F.col("total") / block_bytes)
    is_sampled = F.pmod(F.xxhash64("vertex"), num_blocks * _ANCHOR_SHARE) == 0
    is_anchor = is_sampled | (F.col("vertex") == F.col("first"))
    own_block = F.array(F.pmod(F.xxhash64("vertex"), num_blocks))
    tiles = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(own_block)
    return members.select(
        "vertex", F.col("neighbourhood").alias("scope"), tiles.alias("tiles")
    )


def _explode_scopes(
    members: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one row per member and comparison `scope`, with the member's current `component`.

    A member's scopes are its entire neighbourhood (flagged `whole`) and each of its nodes.
    """
    member_edges = edges.join(
        members.select(F.col("vertex").alias("b")), "b", "left_semi"
    )
    labels = connected_components(member_edges).withColumnRenamed("node", "vertex")
    vertex_nodes = nodes.join(members.select("vertex"), "vertex", "left_semi").groupBy(
        "vertex"
    )
    vertex_nodes = vertex_nodes.agg(F.collect_set("node").alias("nodes"))
    labelled = members.join(vertex_nodes, "vertex").join(labels, "vertex", "left")
    return labelled.withColumn("node", F.explode(F.array_append("nodes", None))).select(
        "vertex",
        "load",
        "neighbourhood",
        F.coalesce("component", "vertex").alias("component"),
        F.xxhash64("neighbourhood", "node").alias("scope"),
        F.isnull("node").alias("whole"),
    )


def _select_unresolved_scopes(scoped: DataFrame, block_bytes: int) -> DataFrame:
    """Return the scopes left to compare, with their largest component (`core`) and block counts.

    A neighbourhood is compared either as a whole or per node, whichever shuffles fewer bytes: a
    dense cluster falls into the same nodes in every tree, whereas in a long chain only nearby
    members share a node.
    """
    keys = ["neighbourhood", "scope", "whole"]
    component_loads = scoped.groupBy(*keys, "component").agg(
        F.sum("load").alias("load")
    )
    scopes = component_loads.groupBy(keys).agg(
        F.sum("load").alias("total"), F.max(F.struct("load", "component")).alias("core")
    )
    scopes = materialize(scopes.filter("core.load < total"))
    core_load = F.col("core.load")
    outer_load = F.col("total") - F.col("core.load")
    num_outer = F.ceil(outer_load / block_bytes)
    num_inner = F.ceil(core_load / block_bytes)
    shuffle_bytes = (
        outer_load.cast("decimal(38)") * (num_outer + num_inner - 1)
        + core_load.cast("decimal(38)") * num_outer
    )
    excess = (F.sum, F.when(F.col("whole"), shuffle_bytes).otherwise(-shuffle_bytes))
    scope_costs = with_group_aggregates(
        scopes, ["neighbourhood"], "scope", excess=excess
    )
    cheaper_scopes = scope_costs.filter("whole = (excess <= 0)")
    return cheaper_scopes.select(
        "scope", "core", num_outer.alias("outer"), num_inner.alias("inner")
    )


def _build_remaining_tiles(scoped: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block outside a scope's largest component with every other block in that scope."""
    # Both sides are materialized, so Spark can split skewed join partitions for large scopes.
    unresolved = scoped.join(
        materialize(_select_unresolved_scopes(scoped, block_bytes)), "scope"
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    in_core = F.col("component") == F.col("core.component")
    vertex_hash = F.xxhash64("vertex")
    block = F.when(in_core, num_outer + F.pmod(vertex_hash, num_inner)).otherwise(
        F.pmod(vertex_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
    )

    def get_tile_id(other_block: Column) -> Column:
        return F.least(block, other_block) * (num_outer + num_inner) + F.greatest(
            block, other_block
        )

    tiles = F.transform(F.array_remove(paired_blocks, block), get_tile_id)
    return unresolved.select("vertex", "scope", tiles.alias("tiles"))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one edge from the first set of each connected component to each of its other sets."""
    sets = [np.frombuffer(shingles, "<u8") for shingles in tile["shingles"].to_pylist()]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersection_sizes = _compute_intersection_sizes(np.concatenate(sets), sizes)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    roots = union_components(np.arange(len(sets)), *np.nonzero(np.triu(is_similar, 1)))
    vertices = tile["vertex"].to_numpy()
    is_non_root = roots != np.arange(len(sets))
    return pa.table({"a": vertices[roots[is_non_root]], "b": vertices[is_non_root]})


def _compute_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    The matrix covers only shared elements, so the diagonal does not hold the set sizes.
    """
    order = np.argsort(elements, kind="stable")
    counts = np.unique(elements, return_counts=True)[1]
    rows = lengths_to_segment_ids(sizes)[order][np.repeat(counts > 1, counts)]
    columns = lengths_to_segment_ids(counts[counts > 1])
    num_shared = np.count_nonzero(counts > 1)

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_width = _MAX_CELLS_PER_BATCH // len(sizes)
    for start in range(0, num_shared, batch_width):
        batch = slice(*np.searchsorted(columns, [start, start + batch_width]))
        incidence = np.zeros(
            (len(sizes), min(batch_width, num_shared - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
