"""Connected components for grouping records that are transitively linked by shared values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import all_not_null
from comarca.operators.skew import salted_join
from comarca.storage.scratch import materialize


def group_by_shared_value(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Return each non-null member with its group's minimum member (`leader`) and size (`members`).

    Members that share a non-null `link_col` value belong to the same group. Each is connected only
    to the minimum member for that value, so the edge count is linear rather than quadratic.
    """
    pairs_df = materialize(
        df.filter(all_not_null(member_col)).select(member_col, link_col).distinct()
    )
    linked_df = pairs_df.dropna()
    hubs_df = linked_df.groupBy(link_col).agg(
        F.min(member_col).alias("a"), F.count("*").alias("_sharing")
    )
    edges = salted_join(linked_df, hubs_df.filter("_sharing > 1"), [link_col]).select(
        "a", member_col
    )
    labels_df = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", member_col
    )

    members_df = (
        pairs_df.select(member_col).distinct().join(labels_df, member_col, "left")
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", member_col))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(member_col).alias("leader"), F.count("*").alias("members")
    )
    return salted_join(members_df, groups_df, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the edge list (`a`, `b`) with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash, with a new seed per iteration. The graph shrinks by a constant
    factor each time, so even a long chain takes a logarithmic number of iterations. Once a count
    shows that the remaining edges fit in a single task, they are resolved in one step.
    """
    edges = materialize(_dedupe_edges(edges))
    contractions, num_edges = [], edges.count()
    while not contractions or num_edges > settings.max_group_rows(edges.sparkSession):
        mapping_df = materialize(_choose_representatives(edges, seed=len(contractions)))
        contractions.append((mapping_df, num_edges + 1))
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges,
                mapping_df.withColumnRenamed("node", endpoint),
                [endpoint],
                largest=num_edges,
            )
            edges = edges.withColumn(endpoint, F.col("component")).drop("component")
        edges = materialize(_dedupe_edges(edges))
        num_edges = edges.count()

    labels_df = materialize(_local_components(edges))
    for mapping_df, max_group_size in reversed(contractions):
        final_labels_df = labels_df.toDF("component", "_final")
        labels_df = salted_join(
            mapping_df, final_labels_df, ["component"], "left", max_group_size
        ).select("node", F.coalesce("_final", "component").alias("component"))
    return labels_df


def _dedupe_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map every node to the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("_offer"),
        F.least(hash_a, hash_b).alias("_rank"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("_offer", "_rank").alias("component")
    )


def _local_components(edges: DataFrame) -> DataFrame:
    """Find components in a single task by union-find, linking roots to their smallest neighbour."""

    def label_components(table: pa.Table) -> pa.Table:
        encoded = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        nodes = encoded.dictionary
        endpoints = encoded.indices.to_numpy().reshape(2, -1)
        parent = np.arange(len(nodes))
        while np.ptp(roots := parent[endpoints], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.table({"node": nodes, "component": nodes.take(parent)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
