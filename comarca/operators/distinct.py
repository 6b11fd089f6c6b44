"""Deduplication and exact distinct counts.

All operators reduce the duplicates of a hot key map-side, before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.operators.columns import (
    collect_pivot_values,
    quote_identifier,
    dedupe_names,
)

# Metadata key under which a pivoted column stores its original pivot value.
PIVOT_VALUE = "pivot_value"


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one row per key (null-safe): the first by `order_by`, or an arbitrary one if omitted."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return _pick_row_per_key(df, keys, F.min_by, F.struct(*order_by))


def dedupe_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, emitting one row per key from the first batch that contains the key.

    On its own, Spark would shuffle every row to its key's state partition. Duplicates within each
    Arrow batch are dropped first, so a hot key shuffles only one row per Arrow batch.
    """
    keys = list(keys)

    def dedupe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(dedupe_batches, stream.schema).dropDuplicates(keys)


def dedupe_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Keep the row with the highest `precedence` for each key (null-safe)."""
    return _pick_row_per_key(df, keys, F.max_by, precedence)


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Count the distinct non-null values per key. Rows with a null key are excluded."""
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count_distinct(value_col).alias(alias))
    )


def pivot_distinct(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[str] | None = None,
    fill_value: int = 0,
) -> DataFrame:
    """Count distinct `value_col` per `index_col`, pivoted on the given `values` of `pivot_col`.

    Rows with a null index or pivot value are excluded, and missing cells get `fill_value`. If
    `values` is omitted, all distinct pivot values are used, in code point order.
    """
    valid_df = df.filter(all_not_null(index_col, pivot_col))
    values = (
        collect_pivot_values(valid_df, pivot_col) if values is None else list(values)
    )
    names = dedupe_names([index_col, *values])[1:]
    count_cols = [
        F.coalesce(f"_{i}", F.lit(fill_value)).alias(
            name, metadata={PIVOT_VALUE: values[i]}
        )
        for i, name in enumerate(names)
    ]
    pivot_df = (
        valid_df.groupBy(index_col)
        .pivot(pivot_col, values)
        .agg(F.count_distinct(value_col))
    )
    return pivot_df.toDF(index_col, *(f"_{i}" for i in range(len(values)))).select(
        index_col, *count_cols
    )


def join_totals_pivot(totals_df: DataFrame, pivot_df: DataFrame, key: str) -> DataFrame:
    """Left join a pivot onto the totals. Keys missing from the pivot get nulls, not zeros."""
    count_cols = [name for name in pivot_df.columns if name != key]
    names = dedupe_names([*totals_df.columns, *count_cols])[len(totals_df.columns) :]
    return totals_df.join(
        pivot_df.select(key, *map(quote_identifier, count_cols)).toDF(key, *names),
        key,
        "left",
    )


def distinct_profile(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    total_col: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Compute `count_distinct_by` joined to `pivot_distinct` in one scan and one large shuffle.

    Each (index, value) pair is aggregated to a bitmask of the pivot `values` it occurs with, and
    the counts are sums of those bits. A mask is null if `pivot_col` is null in all of its rows, so
    an index whose `pivot_col` is always null gets null pivot counts.
    """
    valid_df = df.filter(all_not_null(index_col))
    values = (
        collect_pivot_values(valid_df, pivot_col) if values is None else list(values)
    )
    position = F.array_position(F.lit(values).cast("array<string>"), F.col(pivot_col))
    bit_index = (position * F.col(value_col).isNotNull().cast("int") - 1).cast("int")
    masks = [
        F.expr(
            f"bit_or(shiftleft(bigint(shiftright(_slot, 6) = {word}), _slot & 63)) _mask{word}"
        )
        for word in range(len(values) // 64 + 1)
    ]
    count_cols = [
        F.expr(f"sum(getbit(_mask{i // 64}, {i % 64}))").alias(
            name, metadata={PIVOT_VALUE: values[i]}
        )
        for i, name in enumerate(dedupe_names([index_col, total_col, *values])[2:])
    ]
    masks_df = (
        valid_df.select(index_col, value_col, bit_index.alias("_slot"))
        .groupBy(index_col, value_col)
        .agg(*masks)
    )
    return masks_df.groupBy(index_col).agg(
        F.count(value_col).alias(total_col), *count_cols
    )


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    order: Column,
) -> DataFrame:
    non_key_cols = [quote_identifier(name) for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*non_key_cols), order).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*").select(*map(quote_identifier, df.columns))
