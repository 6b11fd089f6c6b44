"""Group near-duplicate documents using a chosen-path similarity join on word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.chosen_path import ChosenPathForest, compute_minhash_signatures
from comarca.llm.exact_links import find_verified_edges
from comarca.llm.rows import document_key, resample_documents, with_group_aggregates
from comarca.llm.texts import map_texts, shingle_sets
from comarca.operators.columns import quote_identifier
from comarca.operators.components import connected_components
from comarca.operators.skew import MAX_BROADCAST_KEYS, salted_join
from comarca.storage.scratch import materialize, materialize_and_cleanup

_PROFILE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "sketch": pa.binary(),
    }
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set
    of 64-bit hashes of its `width`-word shingles; a shorter text forms a single shingle.

    1. Documents with identical sets are deduplicated before any shuffle.
    2. Chosen-path trees partition the sets into leaves of at most `leaf_size`, where sketches are
       compared pairwise. Enough trees are built to find a pair at the threshold with probability
       `recall`, and more similar pairs with higher probability.
    3. The candidates' full sets are recomputed and compared exactly, in blocks of about
       `block_sets` sets or `block_bytes` bytes. This removes all false positives.

    Null texts and texts without words have an empty set and never match. Rows are compared by
    text, so ids may be duplicated or null; null ids sort last. Empty input produces no rows.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    leaf_size: int = 128
    block_sets: int = 512
    block_bytes: int = 8 << 20
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `n_shingles`, `component_id` and `kept`, ignoring other columns.

        `component_id` is the smallest id in the row's connected component, and `kept` is true if
        it equals the row's id.
        """
        doc_id = F.col("key.id")
        canonical_id = F.col("leader.id")
        return materialize_and_cleanup(lambda: self._leaders(docs)).select(
            doc_id.alias(self.id_column),
            F.col("size").alias("n_shingles"),
            canonical_id.alias("component_id"),
            doc_id.eqNullSafe(canonical_id).alias("kept"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, with the smallest id and all columns intact."""
        assignments = materialize_and_cleanup(lambda: self._leaders(docs))
        num_copies = F.expr(
            "if(max(size) = 0, count(*), bigint(bool_or(key = leader)))"
        )
        return resample_documents(docs, self._key, assignments, num_copies)

    @property
    def _key(self) -> Column:
        return document_key(self.id_column, self.text_column)

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key` and `size`, with its group's canonical key as `leader`."""
        texts = docs.select(
            self._key.alias("key"),
            F.col(quote_identifier(self.text_column)).alias("text"),
        )
        profile = map_texts(
            partial(_compute_profiles, self.width, self.seed), _PROFILE_TYPE, "text"
        )
        profiles = materialize(
            texts.withColumn("profile", profile).select("key", "profile.*")
        )

        sort_key = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
        distinct_sets = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min(sort_key).alias("first"),
                *(F.first(name).alias(name) for name in ("size", "tokens", "sketch")),
            )
        )
        sets = materialize(
            distinct_sets.withColumn("vertex", F.monotonically_increasing_id())
        )

        labels = connected_components(self._links(texts, sets)).withColumnRenamed(
            "node", "vertex"
        )
        labelled = sets.select("vertex", "digest", "first").join(
            labels, "vertex", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "vertex"))
        )
        with_min_key = with_group_aggregates(
            labelled, ["component"], "vertex", best=(F.min, "first")
        )
        canonical_keys = with_min_key.select(
            "digest", F.col("best.key").alias("leader")
        )
        assignments = salted_join(
            profiles.select("key", "size", "digest"), canonical_keys, ["digest"], "left"
        )
        return assignments.select(
            "key", "size", F.coalesce("leader", "key").alias("leader")
        )

    def _links(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        forest = ChosenPathForest.for_recall(
            self.threshold, self.recall, sets.count(), self.leaf_size, self.seed
        )
        nodes = materialize(forest.candidate_nodes(sets))
        edges = nodes.selectExpr("first AS a", "vertex AS b")
        components = connected_components(edges).toDF("vertex", "neighbourhood")
        candidate_keys = materialize(
            components.join(sets.select("vertex", "size", "first.key"), "vertex")
        )
        can_broadcast = candidate_keys.count() <= MAX_BROADCAST_KEYS
        candidate_texts = texts.join(
            candidate_keys.hint("broadcast" if can_broadcast else "shuffle_hash"), "key"
        )
        shingles = map_texts(
            partial(_serialize_shingle_sets, self.width), pa.binary(), "text"
        ).alias("shingles")
        candidates = candidate_texts.dropDuplicates(["vertex"]).select(
            *components.columns, "size", shingles
        )
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return find_verified_edges(
            materialize(candidates), nodes, threshold, self.block_sets, self.block_bytes
        )


def _compute_profiles(width: int, seed: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    columns = [
        map(len, sets),
        map(xxhash.xxh3_128_digest, sets),
        *compute_minhash_signatures(sets, seed),
    ]
    return pa.array(zip(*columns, strict=True), _PROFILE_TYPE)


def _serialize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return pa.array([hashes.astype("<u8").tobytes() for hashes in sets], pa.binary())
