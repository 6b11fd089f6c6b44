"""Exact medians for groups of any size.

Spark's exact median holds all distinct values of a group in one task. Clamping values to a range
does not change the median as long as the range contains the middle values, so large groups are
first clamped to narrow bounds found with histograms, which are computed in parallel.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import as_column, all_not_null
from comarca.operators.skew import has_large_group, join_null_safe, find_large_groups
from comarca.storage.scratch import materialize

_NUM_BINS = 4096


def median_by(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    alias: str = "median",
    weight: str | None = None,
    keep_null_keys: bool = False,
    largest: int | None = None,
) -> DataFrame:
    """Compute the exact median of `value` per key, averaging the middle pair for even counts.

    A key with no values gets null. `weight` names a frequency weight column, and `largest` is an
    upper bound on the row count per key, if known. `df` is scanned more than once, so materialize
    it first if it is expensive to compute.
    """
    keys = list(keys)
    values_df = df if keep_null_keys else df.filter(all_not_null(*keys))
    values_df = values_df.select(
        *keys,
        F.nanvl(as_column(value).cast("double"), F.lit(None)).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    if has_large_group(values_df, keys, largest):
        values_df = join_null_safe(
            values_df, F.broadcast(_find_median_bounds(values_df, keys)), keys, "left"
        )
        clamped = F.least(F.greatest("_value", "_low"), "_high")
        values_df = values_df.withColumn(
            "_value", F.when(F.col("_value").isNotNull(), clamped)
        )
    return values_df.groupBy(*keys).agg(
        F.percentile("_value", 0.5, F.col("_weight")).alias(alias)
    )


def global_median(
    df: DataFrame,
    value: Column | str,
    weight: str | None = None,
    largest: int | None = None,
) -> Column:
    """Return the exact median over all rows as a scalar subquery, null if there are no values."""
    single_group_df = df.withColumn(
        "_known", F.when(as_column(value).isNotNull(), True)
    )
    median_df = median_by(
        single_group_df, ["_known"], value, weight=weight, largest=largest
    )
    return median_df.select("median").scalar()


def _find_median_bounds(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find `_low` and `_high` around each large group's median, spanning few distinct values."""
    df = df.filter("_value IS NOT NULL")
    finite_value = F.when(F.abs("_value") < math.inf, F.col("_value")).otherwise(0.0)
    max_rows = settings.max_group_rows(df.sparkSession)
    min_max_aggs = F.min(finite_value).alias("_low"), F.max(finite_value).alias("_high")
    bounds_df = find_large_groups(df, keys, max_rows, *min_max_aggs)
    exceeds_limit = F.col("_rows") > max_rows
    while not bounds_df.filter(exceeds_limit).isEmpty():
        narrowed_df = _narrow_bounds(df, bounds_df.filter(exceeds_limit), keys)
        bounds_df = materialize(
            bounds_df.filter(~exceeds_limit).unionByName(narrowed_df)
        )
    return bounds_df.drop("_rows")


def _narrow_bounds(df: DataFrame, bounds_df: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow each group's bounds to the histogram bin that contains the median."""
    histogram_df = (
        join_null_safe(df, F.broadcast(bounds_df), keys, "inner")
        .groupBy(
            *keys,
            _bin_index(F.col("_value"), F.col("_low"), F.col("_high")).alias("_bin"),
        )
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_weight").alias("_weight"),
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
        )
    )
    window = Window.partitionBy(*keys)
    median_bins_df = histogram_df.withColumns(
        {
            "_through": F.sum("_weight").over(window.orderBy("_bin")),
            "_total": F.sum("_weight").over(window),
        }
    ).filter("2 * _through >= _total AND 2 * (_through - _weight) <= _total")
    # If the middle pair spans two bins, it is the lower bin's maximum and the upper bin's minimum.
    endpoints = F.min("_greatest"), F.max("_least")
    is_converged = (F.count("*") == 2) | (endpoints[0] == endpoints[1])
    return median_bins_df.groupBy(*keys).agg(
        F.when(is_converged, 0).otherwise(F.sum("_rows")).alias("_rows"),
        F.least(*endpoints).alias("_low"),
        F.greatest(*endpoints).alias("_high"),
    )


def _bin_index(value: Column, low: Column, high: Column) -> Column:
    # Halve the values when high - low would overflow to infinity.
    scale = F.when(high - low < math.inf, 1.0).otherwise(0.5)
    fraction = (value * scale - low * scale) / (high * scale - low * scale)
    return (
        F.when(value < low, -1)
        .when(value > high, _NUM_BINS + 1)
        .when(value == low, 0)
        .otherwise(F.ceil(fraction * _NUM_BINS))
    )
