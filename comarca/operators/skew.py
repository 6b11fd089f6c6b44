"""Data skew detection and skew-safe joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.operators.columns import quote_identifier, dedupe_names
from comarca.storage.scratch import materialize

MAX_BROADCAST_KEYS = 100_000
_NUM_HASH_BUCKETS = 8192


class GroupSizes(NamedTuple):
    """An upper bound on the size of the largest group, and the total row count."""

    largest: int
    total: int


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Eagerly estimate group sizes, reading only the key columns.

    Rows are counted in a few thousand hash buckets, which keeps the shuffle small regardless of key
    cardinality. A bucket's count is an upper bound for every key in it.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    bucket_counts = df.groupBy(bucket).agg(F.count("*").alias("_rows"))
    largest, total = bucket_counts.agg(F.max("_rows"), F.sum("_rows")).first()
    return GroupSizes(largest or 0, total or 0)


def has_large_group(
    df: DataFrame, keys: Sequence[str], largest: int | None = None
) -> bool:
    """Return whether any key may have too many rows for one task.

    Here and in the operators that call this, `largest` is a known upper bound on the rows per key.
    If omitted, it is estimated from `df`.
    """
    largest = estimate_group_sizes(df, keys).largest if largest is None else largest
    return largest > settings.max_group_rows(df.sparkSession)


def find_large_groups(
    df: DataFrame, keys: Sequence[str], threshold: int, *aggregates: Column
) -> DataFrame:
    """Return the keys with more than `threshold` rows, with their `_rows` count and `aggregates`.

    The result is safe to broadcast: a key must also account for more than 1 / `MAX_BROADCAST_KEYS`
    of all rows, so fewer than `MAX_BROADCAST_KEYS` keys can qualify.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *aggregates)
    min_threshold = df.agg(F.count("*") / MAX_BROADCAST_KEYS).scalar()
    return materialize(
        group_sizes.filter(F.col("_rows") > F.greatest(min_threshold, F.lit(threshold)))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    largest: int | None = None,
) -> DataFrame:
    """Inner or left join, salting the hot keys of `df` to spread them across tasks.

    Spark's own skew join handling applies only if both sides come directly from a shuffle, which
    rules out joining rows back to their own aggregate. `df` is scanned more than once.
    """
    if not has_large_group(df, keys, largest):
        return df.join(lookup, list(keys), how)
    salt_col = dedupe_names([*df.columns, *lookup.columns, "_salt"])[-1]
    df, lookup = add_salt(
        df, lookup, keys, settings.max_group_rows(df.sparkSession), salt_col
    )
    return df.join(lookup, [*keys, salt_col], how).drop(salt_col)


def add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both join sides, splitting keys into buckets of about `rows_per_salt` rows.

    Only the `lookup` rows of hot keys are replicated. The salt is derived from the row's hash, so
    partitioning is deterministic across task retries.
    """
    required_salts = F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    hot_keys = F.broadcast(
        find_large_groups(df, keys, rows_per_salt).select(*keys, required_salts)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(side, hot_keys, keys, "left")
            .withColumn(salt_col, salt)
            .drop("_salts")
        )

    row_salt = F.pmod(F.xxhash64(*map(quote_identifier, df.columns)), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(df, row_salt), with_salt(lookup, all_salts)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.expr(f"{key} <=> {right_key}") for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Triggers a count."""
    return F.broadcast(df) if df.count() <= max_rows else df
