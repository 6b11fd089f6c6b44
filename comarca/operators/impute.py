"""Missing value imputation using exact medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.columns import quote_identifier
from comarca.operators.medians import median_by, global_median
from comarca.operators.skew import estimate_group_sizes, salted_join


def impute_group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Add `alias`, a copy of `value_col` with nulls imputed by the group median. Keeps all rows.

    The result is null for a group with no values. It is also null for a row with a null key, even
    if the row has a value, because it belongs to no group.
    """
    max_group_size = estimate_group_sizes(df, keys).largest
    medians_df = median_by(df, keys, value_col, "_median", largest=max_group_size)
    medians_df = medians_df.withColumn("_grouped", F.lit(True))
    imputed = F.when(F.col("_grouped"), F.coalesce(value_col, "_median"))
    other_cols = [quote_identifier(name) for name in df.columns if name != alias]
    return salted_join(df, medians_df, keys, "left", max_group_size).select(
        *other_cols, imputed.alias(alias)
    )


def impute_global_median(df: DataFrame, value_col: str) -> DataFrame:
    """Fill nulls in `value_col` with the median of the whole column."""
    return df.withColumn(value_col, F.coalesce(value_col, global_median(df, value_col)))
