"""Skew-safe running totals, row numbers and ranks.

A window function processes a whole group in one task. To avoid this, large groups are
range-partitioned into blocks of consecutive rows. The window runs per block, and a small table with
one row per block supplies the cumulative aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import as_column
from comarca.operators.columns import quote_identifier
from comarca.operators.skew import has_large_group, join_null_safe, salted_join
from comarca.storage.scratch import materialize


@dataclass(frozen=True)
class Ordering:
    """A window specification: partition by `keys`, sort by `block` (if set) and then by `order`."""

    keys: Sequence[str]
    order: Sequence[str]
    block: str | None = None


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Prepare `df` for running totals, adding `_block` if any group is too large for one task."""
    if not has_large_group(df, keys):
        return df, Ordering(keys, order_by)
    spark = df.sparkSession
    min_partitions = df.count() // settings.max_group_rows(spark) + 1
    partitioned = df.repartitionByRange(
        max(min_partitions, settings.shuffle_partitions(spark)), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the result to keep the block IDs stable.
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    return blocks, Ordering(keys, order_by, "_block")


def running_sums(df: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Add `<name>_before` (sum of preceding rows) and `<name>_total` (group sum) for each value."""

    def null_safe_sum(*terms: Column) -> Column:
        return sum((F.coalesce(term, F.lit(0)) for term in terms), F.lit(0))

    return _running_aggregate(df, ordering, values, F.sum, null_safe_sum)


def running_maxima(df: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Like `running_sums`, but compute the maximum, which is null until a non-null value is seen."""
    return _running_aggregate(
        df, ordering, values, F.max, lambda *cols: F.greatest(*cols, F.lit(None))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number `place` and `group_size`. `order_by` must be unique per group."""
    counted = running_sums(*split_into_blocks(df, keys, order_by), rows=F.lit(1))
    return counted.withColumns(
        {"place": F.col("rows_before") + 1, "group_size": F.col("rows_total")}
    ).drop("_block", "rows_before", "rows_total")


def with_nearest_value(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str, alias: str
) -> DataFrame:
    """Add `alias`, the nearest non-null `value_col` in the row's group, measured by `position_col`.

    Positions must be integers, and ties go to the lower position. `df` is scanned more than once.
    """
    has_value = F.col(value_col).isNotNull()
    position = F.col(position_col).cast("decimal(20, 0)")
    result = df.withColumn("_asks", ~has_value)
    for neighbor_col, sort_key in [("_below", position), ("_above", -position)]:
        blocks = split_into_blocks(
            result.withColumn("_along", sort_key), keys, ["_along", "_asks"]
        )
        filled = running_maxima(
            *blocks, _last=F.when(has_value, F.struct("_along", value_col))
        )
        previous = F.col("_last_before")
        neighbor = F.struct(
            (sort_key - previous["_along"]).alias("gap"),
            previous[value_col].alias("value"),
        )
        result = filled.select(*result.columns, neighbor.alias(neighbor_col))
    nearest = F.expr("if(_above.gap < _below.gap, _above.value, _below.value)")
    return result.select(
        *df.columns, F.coalesce(value_col, nearest, "_above.value").alias(alias)
    )


def with_ntile(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_buckets: int,
    alias: str,
) -> DataFrame:
    """Add `alias`, the row's 1-based bucket when its group is split evenly into `num_buckets`."""
    bucket = F.expr(f"int({num_buckets} * (place - 1) DIV group_size + 1)")
    return (
        with_row_number(df, keys, order_by)
        .withColumn(alias, bucket)
        .drop("place", "group_size")
    )


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    tie_method: Literal["min", "average"],
    **values: Column | str,
) -> DataFrame:
    """Add the 1-based rank of each named value among the rows with the same non-null `keys`.

    Null values sort last and get a null rank.
    """
    count_below = (
        _count_below_by_value if has_large_group(df, keys) else _count_below_in_window
    )
    tie_offset = 1 if tie_method == "min" else (F.col("_ties") + 1) / 2
    rank = F.when(F.col("_value").isNotNull(), F.col("_below") + tie_offset)
    for alias, value in values.items():
        counted = count_below(df.withColumn("_value", as_column(value)), keys)
        df = counted.select(*map(quote_identifier, df.columns), rank.alias(alias))
    return df


def _count_below_in_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_value"))
    num_below = F.rank().over(window).cast("long") - 1
    return df.withColumns(
        {"_below": num_below, "_ties": F.count("*").over(window) - num_below}
    )


def _count_below_by_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the distinct values and join them back, so that heavily tied values cause no skew."""
    df = materialize(df)
    value_counts = (
        df.filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(F.count("*").alias("_ties"))
    )
    cumulative = running_sums(
        *split_into_blocks(materialize(value_counts), keys, ["_value"]),
        n=F.col("_ties"),
    )
    lookup = cumulative.select(
        *keys, "_value", "_ties", F.col("n_before").alias("_below")
    )
    return salted_join(df, lookup, [*keys, "_value"], "left")


def _running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[..., Column],
) -> DataFrame:
    group_window = Window.partitionBy(*ordering.keys)
    preceding_frame = Window.unboundedPreceding, -1
    if ordering.block is None:
        preceding_rows = group_window.orderBy(*ordering.order).rowsBetween(
            *preceding_frame
        )
        columns = {}
        for name, value in values.items():
            columns[f"{name}_before"] = combine(aggregate(value).over(preceding_rows))
            columns[f"{name}_total"] = aggregate(value).over(group_window)
        return df.withColumns(columns)

    block_keys = [*ordering.keys, ordering.block]
    preceding_blocks = group_window.orderBy(ordering.block).rowsBetween(
        *preceding_frame
    )
    block_aggregates = df.groupBy(*block_keys).agg(
        *(aggregate(value).alias(f"_{name}") for name, value in values.items())
    )
    block_offsets = block_aggregates.select(
        *block_keys,
        *(
            aggregate(f"_{name}").over(preceding_blocks).alias(f"{name}_before")
            for name in values
        ),
        *(
            aggregate(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in values
        ),
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*ordering.order)
        .rowsBetween(*preceding_frame)
    )
    return join_null_safe(
        df, materialize(block_offsets), block_keys, "inner"
    ).withColumns(
        {
            f"{name}_before": combine(
                F.col(f"{name}_before"), aggregate(value).over(preceding_rows)
            )
            for name, value in values.items()
        }
    )
