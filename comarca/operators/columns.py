"""Helpers to validate, rename and drop columns, including those with data-derived names."""

import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.arguments import all_not_null
from comarca.functions.headers import normalize_measure_name, get_occurrence_number

# Matches the suffix given to a column whose second-level header cell was blank.
_ARTIFACT_PATTERN = re.compile(r"[ _]\d+_level_1\Z")


def quote_identifier(name: str) -> str:
    """Quote and escape a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise a `ValueError` listing all required columns that are missing from `df`."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise ValueError(
            f"{label} lacks the required columns {missing}; it has {df.columns}"
        )


def dedupe_names(names: Sequence[str]) -> list[str]:
    """Append `_2`, `_3` and so on to duplicate names, compared case-insensitively."""
    names = [name or "unnamed" for name in names]
    reserved = {name.lower() for name in names}
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while name.lower() in seen and candidate.lower() in reserved:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(name.lower())
        reserved.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def collect_pivot_values(
    df: DataFrame, column: str, position_col: str | None = None
) -> list[Any]:
    """Collect the distinct non-null pivot values, sorted by value or by average `position_col`.

    Raises a `ValueError`, without collecting them all, if there are more than
    `spark.sql.pivotMaxValues`.
    """
    limit = settings.max_columns(df.sparkSession)
    sort_key = F.avg(position_col) if position_col else F.lit(0)
    rows = df.filter(all_not_null(column)).groupBy(column).agg(sort_key).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} distinct values; "
            "name the wanted ones or raise spark.sql.pivotMaxValues"
        )
    return [value for value, _ in sorted(rows, key=lambda row: (row[1], row[0]))]


def collect_header_keys(headers_df: DataFrame, names: Column) -> list[str]:
    """Collect the keys from `number_duplicate_headers`, by occurrence number then mean position."""
    keys = collect_pivot_values(
        headers_df.select(F.posexplode(names).alias("at", "name")), "name", "at"
    )
    return sorted(keys, key=get_occurrence_number)


def tagged_columns(df: DataFrame, tag: str) -> dict[str, str]:
    """Map each column that has the metadata key `tag` to the data value it represents.

    Pivots store that value in the column metadata, which is preserved across renames and writes.
    """
    return {
        field.name: field.metadata[tag] for field in df.schema if tag in field.metadata
    }


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    Spark inlines a projected expression into every filter that references it, but it does not push
    such a filter below a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def rename_by_position(df: DataFrame, index: int, name: str) -> DataFrame:
    """Rename the column at `index`, regardless of its current name."""
    names = list(df.columns)
    names[index] = name
    return df.toDF(*names)


def normalize_measure_names(
    df: DataFrame, suffix_duplicates: bool = False
) -> DataFrame:
    """Normalize names like `1.-Robos con fuerza_Enero-marzo 2019` to `Robos_con_fuerza_2019`.

    Two periods of the same year get the same name, which raises a `ValueError` unless
    `suffix_duplicates` is set. `scan_measures` reads such reports with a period column instead.
    """
    normalized = F.transform(F.lit(df.columns), normalize_measure_name)
    names = df.sparkSession.range(1, numPartitions=1).select(normalized).first()[0]
    unique_names = dedupe_names(names)
    duplicates = sorted(
        {
            name
            for name, deduped in zip(names, unique_names, strict=True)
            if name != deduped
        }
    )
    if duplicates and not suffix_duplicates:
        raise ValueError(f"several columns would be called {duplicates}")
    return df.toDF(*unique_names)


def drop_artifact_columns(df: DataFrame, names: Iterable[str] = ()) -> DataFrame:
    """Drop the columns created by a trailing delimiter, and any of `names` that exist."""
    artifact_cols = [name for name in df.columns[1:] if _ARTIFACT_PATTERN.search(name)]
    return df.drop(*artifact_cols, *names)


def count_non_nulls(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return each column's non-null count, marking it `kept` if non-empty or listed in `keep`."""
    counts_df = df.agg(
        F.array(*(F.count(quote_identifier(name)) for name in df.columns)).alias(
            "counts"
        )
    )
    name = F.get(F.lit(df.columns), "position")
    is_protected = F.lower(name).isin([c.lower() for c in keep])
    return counts_df.select(
        F.posexplode("counts").alias("position", "filled_rows")
    ).select(
        name.alias("column_name"),
        (F.col("position") + 1).alias("column_no"),
        "filled_rows",
        ((F.col("filled_rows") > 0) | is_protected).alias("kept"),
    )


def drop_empty_columns(
    df: DataFrame, keep: Iterable[str] = (), fill: DataFrame | None = None
) -> DataFrame:
    """Drop all-null columns. Pass `fill` to reuse an existing `count_non_nulls` result."""
    fill = count_non_nulls(df, keep) if fill is None else fill
    return df.drop(*(row.column_name for row in fill.filter("NOT kept").collect()))
