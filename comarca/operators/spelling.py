"""Fuzzy name matching by edit distance, without a cross join.

Two names within `k` edits share a variant with at most `k` characters deleted from each, so
candidates come from an equi-join on those deletion variants, and all of them are near matches. A
name of `n` characters has about `n ** k` variants, so long names are shortened first, without
losing matches: `k` edits leave one of `k + 1` segments intact, and removing that segment preserves
the edit distance. Where many names share a segment, the process is repeated on the remainders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.storage.scratch import materialize

_LONG_NAME, _LONG_REST = 64, 24
# Names that share a segment are joined directly if either side has at most this many of them.
_MAX_NAMES_PER_KEY = 4


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents: `Cañada` becomes `canada`."""
    # Spark has no built-in Unicode normalisation.
    decompose = F.pandas_udf(
        lambda names: names.str.normalize("NFD").str.lower(), "string"
    )
    return F.regexp_replace(decompose(name), r"\p{M}", "")


def fuzzy_match_pairs(
    left: DataFrame, right: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match two one-column DataFrames within `max_edits`, returning `left`, `right`, `distance`."""
    distance = F.levenshtein("left", "right", max_edits)
    candidates = candidate_pairs(left, right, max_edits).distinct()
    return candidates.withColumn("distance", distance).where("distance >= 0")


def candidate_pairs(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate pairs, with duplicates: near matches, plus a few extra per long name."""
    left, right = (
        side.toDF("name").distinct().selectExpr("name", "name AS _text", "0L AS _key")
        for side in (left, right)
    )
    length = F.length("_text")
    max_length = _LONG_NAME
    candidates = None
    while True:
        variant_pairs = _join_on_blocking_key(
            _deletion_variants(left.where(length <= max_length + max_edits), max_edits),
            _deletion_variants(right.where(length <= max_length), max_edits),
        )
        candidates = (
            variant_pairs if candidates is None else candidates.union(variant_pairs)
        )
        if right.where(length > max_length).isEmpty():
            return candidates
        left = materialize(
            _segment_keys(
                left.where(length > max_length - max_edits), max_edits, max_edits
            )
        )
        right = materialize(
            _segment_keys(right.where(length > max_length), max_edits, slack=0)
        )
        hot_keys = materialize(_frequent_keys(left).intersect(_frequent_keys(right)))
        candidates = candidates.union(
            _join_on_blocking_key(left.join(hot_keys, "_key", "left_anti"), right)
        )
        left, right = (
            side.join(hot_keys, "_key", "left_semi") for side in (left, right)
        )
        max_length = max(_LONG_REST, max_edits)


def _join_on_blocking_key(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner cannot estimate the key fan-out and might broadcast.
    right = right.selectExpr("name AS right", "_key").hint("merge")
    return left.selectExpr("name AS left", "_key").join(right, "_key").drop("_key")


def _frequent_keys(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("_key")
        .count()
        .where(F.col("count") > _MAX_NAMES_PER_KEY)
        .select("_key")
    )


def _deletion_variants(names: DataFrame, max_edits: int) -> DataFrame:
    """Derive a new `_key` for every way to delete up to `max_edits` characters from `_text`."""
    # A small input explodes into many rows, so repartition explicitly rather than by input size.
    num_partitions = settings.shuffle_partitions(names.sparkSession)
    variants = names.repartition(num_partitions, F.xxhash64("name")).withColumn(
        "_from", F.lit(1)
    )
    for _ in range(max_edits):
        # Deleting left to right yields each combination once; a position past the end is a no-op.
        positions = F.expr("explode(sequence(_from, length(_text) + 1))")
        variants = variants.withColumn("_from", positions)
        variants = variants.withColumn(
            "_text", F.overlay("_text", F.lit(""), "_from", 1)
        )
    return variants.select("name", F.xxhash64("_key", "_text").alias("_key"))


def _segment_keys(names: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Derive a new `_key` for each segment that a text up to `slack` longer or shorter could share.

    `_text` is replaced by the remainder after removing the segment.
    """
    num_segments = max_edits + 1
    offsets = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    start, end = (
        F.expr(f"int(_length * (_piece + {i}) DIV {num_segments}) + _shift")
        for i in (0, 1)
    )
    segment = F.substring("_text", start + 1, end - start)
    return (
        names.withColumn("_growth", offsets)
        .withColumn("_shift", offsets)
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("_length", F.length("_text") + F.col("_growth"))
        .where((start >= 0) & (end <= F.length("_text")))
        .select(
            "name",
            F.overlay("_text", F.lit(""), start + 1, end - start).alias("_text"),
            F.xxhash64("_key", "_length", "_piece", segment).alias("_key"),
        )
        .distinct()
    )
