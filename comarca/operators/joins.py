"""Joins on normalized keys, which are cast to string and trimmed of whitespace.

Matching is case- and accent-sensitive, null keys never match, and duplicate keys produce every
matching pair. Neither side has a size bound, so there are no broadcast hints: adaptive query
execution broadcasts a side that turns out to be small and otherwise splits skewed partitions.
"""

from pyspark.sql import DataFrame

from comarca.functions.text import normalize_key
from comarca.operators.columns import quote_identifier, dedupe_names

Suffixes = tuple[str, str]


def join_on_name(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    key: str,
    suffixes: Suffixes = ("_x", "_y"),
) -> DataFrame:
    """Inner join `left_key` to the right side's `key`, preserving the raw `left_key` values."""
    return _join_with_suffixes(
        left.withColumn(key, normalize_key(left_key)), right, key, "inner", suffixes
    )


def enrich_by_code(
    left: DataFrame, right: DataFrame, key: str, suffixes: Suffixes = ("_x", "_y")
) -> DataFrame:
    """Left join on `key`. Unmatched rows appear once, with nulls in the right-side columns."""
    return _join_with_suffixes(
        left.withColumn(key, normalize_key(key)), right, key, "left", suffixes
    )


def _join_with_suffixes(
    left: DataFrame, right: DataFrame, key: str, how: str, suffixes: Suffixes
) -> DataFrame:
    """Join on `key`, returning left then right columns and adding `suffixes` to shared names."""
    right_cols = [name for name in right.columns if name.lower() != key.lower()]
    shared_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right_cols
    }
    names = dedupe_names(
        [
            name + suffix if name.lower() in shared_cols else name
            for columns, suffix in zip(
                (left.columns, right_cols), suffixes, strict=True
            )
            for name in columns
        ]
    )
    num_left_cols = len(left.columns)
    right = right.select(normalize_key(key), *map(quote_identifier, right_cols)).toDF(
        key, *names[num_left_cols:]
    )
    return (
        left.toDF(*names[:num_left_cols])
        .join(right, key, how)
        .select(*map(quote_identifier, names))
    )
