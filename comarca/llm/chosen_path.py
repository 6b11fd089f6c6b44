"""Chosen-path trees for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each node samples one or two positions of the MinHash signature, slightly more than 1 / threshold
on average, and routes each set to one child per position based on its token there. Two sets at the
similarity threshold therefore tend to share a path, while less similar sets diverge quickly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    splitmix64,
    union_components,
)
from comarca.llm.texts import minhash_signatures
from comarca.operators.skew import broadcast_if_small, salted_join
from comarca.storage.scratch import materialize

TOKENS, TOKEN_BYTES, SKETCH_BYTES = 64, 4, 128

# Trees are deep enough to split a node holding all sets if their pairwise similarity is this high.
_BACKGROUND_SIMILARITY = 0.25
# A common passage can make a node oversized but rarely its children, so count every other level.
_LEVELS_PER_SHUFFLE = 2
_MAX_TREES = 1000
_DENSITY_SAMPLE = 32
_SKETCH_BATCH_SIZE = 1 << 15
_MEMBERSHIP_COLUMNS = ["node", "first", "vertex"]


def compute_minhash_signatures(
    sets: list[np.ndarray], seed: int
) -> tuple[list[bytes], list[bytes]]:
    """Return each set's MinHash tokens (used for branching) and sketch (used for comparison)."""
    signatures = minhash_signatures(sets, SKETCH_BYTES, seed)
    tokens = (signatures[:, :TOKENS] >> np.uint64(32)).astype("<u4")
    return list(map(bytes, tokens)), list(map(bytes, signatures.astype(np.uint8)))


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of `trees` trees of at most `depth` levels, with mean branching factor `branching`.

    A node with at most `leaf_size` sets is a leaf, in which two sets are a candidate pair if their
    sketches match in at least `agreement` bytes. A larger node whose mean agreement reaches that
    threshold is dense: splitting would barely shrink it, so it is not split and all its sets become
    candidates. The same applies to nodes that are still oversized at the maximum depth.
    """

    trees: int
    depth: int
    branching: float
    leaf_size: int
    agreement: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float,
        num_sets: int,
        leaf_size: int,
        seed: int = 0,
    ) -> Self:
        """Return the smallest forest that finds a pair at `threshold` with probability `recall`.

        The guarantee holds even if the pair stays in oversized nodes down to the maximum depth.
        The false negative budget is split evenly between the sketches and the trees.
        """
        max_miss_rate = (1 - recall) / 2
        min_depth = math.log(max(num_sets, 1) / leaf_size, 1 / _BACKGROUND_SIMILARITY)
        depth = _LEVELS_PER_SHUFFLE * max(1, math.ceil(min_depth / _LEVELS_PER_SHUFFLE))
        agreement = int(
            np.searchsorted(
                np.cumsum(_binomial_pmf(SKETCH_BYTES, threshold)), max_miss_rate
            )
        )
        # All trees share one signature, so allow for pairs with fewer equal tokens than expected.
        lower_bound = threshold - 2 * math.sqrt(threshold * (1 - threshold) / TOKENS)
        branching = 1 / max(lower_bound, threshold / 2)

        p_extra_branch, min_branches = math.modf(branching)
        match_rates = np.linspace(0, 1, TOKENS + 1)
        p_collision = 1.0
        for _ in range(depth):
            p_miss = 1 - match_rates * p_collision
            p_collision = 1 - p_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
        match_pmf = _binomial_pmf(TOKENS, threshold)
        for num_trees in range(1, _MAX_TREES + 1):
            if match_pmf @ (1 - p_collision) ** num_trees <= max_miss_rate:
                return cls(num_trees, depth, branching, leaf_size, agreement, seed)
        raise ValueError(
            f"recall {recall} is out of reach at a similarity of {threshold}"
        )

    def candidate_nodes(self, sets: DataFrame) -> DataFrame:
        """Find groups of candidate matches among sets with `vertex`, `tokens` and `sketch` columns.

        Returns one row per `node` and member `vertex`, along with the node's `first` member, which
        avoids enumerating pairs. Each leaf is split into the connected components of its candidate
        pairs. A component's ID is a hash of its members, so it is the same in every tree.
        """
        roots = F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees))
        )
        frontier = sets.withColumn("node", F.explode(roots))
        candidate_dfs = []
        for _ in range(self.depth // _LEVELS_PER_SHUFFLE):
            sets, max_node_size = self._descend(sets, frontier)
            visits = sets.select("vertex", "tokens", "sketch", F.inline("visits"))
            candidate_dfs.append(
                self._leaf_candidates(visits.filter(F.col("members") <= self.leaf_size))
            )
            oversized_df = visits.filter(F.col("members") > self.leaf_size)
            if max_node_size <= self.leaf_size:
                break
            dense_nodes = broadcast_if_small(
                materialize(self._dense_nodes(oversized_df))
            )
            candidate_dfs.append(
                oversized_df.join(dense_nodes, "node", "left_semi").select(
                    _MEMBERSHIP_COLUMNS
                )
            )
            frontier = oversized_df.join(dense_nodes, "node", "left_anti")
        else:
            candidate_dfs.append(frontier.select(_MEMBERSHIP_COLUMNS))
        return reduce(DataFrame.union, candidate_dfs)

    def _descend(self, sets: DataFrame, frontier: DataFrame) -> tuple[DataFrame, int]:
        """Expand the `frontier` nodes by `_LEVELS_PER_SHUFFLE` levels.

        Returns the sets that share a resulting node with another set, with those nodes listed in
        `visits`, and the size of the largest such node.
        """
        nodes = F.array("node")
        for _ in range(_LEVELS_PER_SHUFFLE):
            nodes = F.flatten(F.transform(nodes, lambda node: self._children(node)))
        paths = frontier.select("vertex", F.explode(nodes).alias("node"))
        node_sizes = paths.groupBy("node").agg(
            F.count("*").alias("members"), F.min("vertex").alias("first")
        )
        shared_nodes = materialize(node_sizes.filter("members > 1"))
        max_node_size = shared_nodes.agg(F.max("members")).first()[0] or 0
        visits = salted_join(
            paths, shared_nodes, ["node"], largest=max_node_size
        ).groupBy("vertex")
        visits = visits.agg(
            F.collect_list(F.struct(*shared_nodes.columns)).alias("visits")
        )
        remaining_sets = sets.select("vertex", "tokens", "sketch").join(
            visits, "vertex"
        )
        return materialize(remaining_sets), max_node_size

    def _leaf_candidates(self, visits: DataFrame) -> DataFrame:
        leaves = visits.groupBy("node").agg(
            F.collect_list(F.struct("vertex", "sketch"))
        )
        compare = partial(_compare_leaves, self.agreement)
        return leaves.drop("node").mapInArrow(
            compare, "node long, first long, vertex long"
        )

    def _dense_nodes(self, oversized_df: DataFrame) -> DataFrame:
        """Detect dense nodes by sampling. Misclassification costs time but never loses a match."""
        sampled_df = oversized_df.filter(
            F.pmod(F.xxhash64("node", "vertex"), "members") < _DENSITY_SAMPLE
        )
        samples = sampled_df.groupBy("node").agg(
            F.collect_list("sketch").alias("sketches")
        )
        agreement = F.arrow_udf(_compute_mean_agreements, "double")("sketches")
        return samples.filter(agreement >= self.agreement).select("node")

    def _children(self, node: Column) -> Column:
        def hash_child(branch: Column) -> Column:
            position = F.pmod(F.xxhash64(node, branch), F.lit(TOKENS)).cast("int")
            token = F.substring("tokens", position * TOKEN_BYTES + 1, TOKEN_BYTES)
            return F.xxhash64(node, branch, token)

        uniform = F.pmod(F.xxhash64(node), F.lit(1 << 20)) / (1 << 20)
        return F.transform(
            F.sequence(F.lit(1), F.floor(uniform + self.branching)), hash_child
        )


def _compare_leaves(
    agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(
            pc.list_value_length(batch[0]).to_numpy(), _SKETCH_BATCH_SIZE
        ):
            yield _find_leaf_candidates(batch[0][chunk], agreement)


def _find_leaf_candidates(leaves: pa.Array, agreement: int) -> pa.RecordBatch:
    """Compare all pairs of sketches within each leaf, vectorized across leaves."""
    vertices, sketches = (field.to_numpy(False) for field in leaves.flatten().flatten())
    sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_BYTES)
    sizes = pc.list_value_length(leaves).to_numpy()
    ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    left = roots = np.arange(len(vertices))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < ends[left]]
        matched = left[
            np.count_nonzero(sketches[left] == sketches[left + offset], axis=1)
            >= agreement
        ]
        roots = union_components(roots, matched, matched + offset)

    component_ids = np.zeros(len(vertices), np.int64)
    min_vertices = vertices.copy()
    np.bitwise_xor.at(component_ids, roots, splitmix64(vertices).view(np.int64))
    np.minimum.at(min_vertices, roots, vertices)
    members = pa.record_batch(
        [component_ids[roots], min_vertices[roots], vertices], _MEMBERSHIP_COLUMNS
    )
    return members.filter(np.bincount(roots)[roots] > 1)


def _compute_mean_agreements(samples: pa.Array) -> pa.Array:
    """Return the mean number of matching bytes per pair for each list of sketches."""

    def mean_agreement(sample: list[bytes]) -> float:
        sketches = np.frombuffer(b"".join(sample), np.uint8).reshape(-1, SKETCH_BYTES)
        num_matches = np.count_nonzero(sketches[:, None] == sketches) - sketches.size
        return num_matches / max(len(sample) * (len(sample) - 1), 1)

    return pa.array(map(mean_agreement, samples.to_pylist()), pa.float64())


def _binomial_pmf(trials: int, p: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to `trials` successes."""
    successes = np.arange(trials + 1)
    coefficients = np.array([float(math.comb(trials, k)) for k in successes])
    return coefficients * p**successes * (1 - p) ** (trials - successes)
