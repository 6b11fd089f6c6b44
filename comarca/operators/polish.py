"""Tukey's median polish: a robust decomposition of a two-way table into row and column effects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.operators.columns import collect_pivot_values
from comarca.operators.medians import median_by
from comarca.storage.scratch import materialize


@dataclass(frozen=True)
class MedianPolishResult:
    """The row and column effects fitted by median polish.

    Attributes:
        rows: One row per key, with its `effect` and its `cells` as a map from column to value.
        column_effects: A map literal from column to effect.
    """

    rows: DataFrame
    column_effects: Column


def median_polish(
    cells: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    transform: Callable[[Column], Column],
    sweeps: int,
) -> MedianPolishResult:
    """Fit `transform(value_col)` for a table with many rows and few integer columns, such as years.

    Each row's cells are collected into a map once; the limit on distinct pivot values keeps it
    small. Row effects then need no shuffle, and each sweep is a single grouped median.
    """
    cells = materialize(cells)
    column_effects = dict.fromkeys(collect_pivot_values(cells, pivot_col), 0.0)
    cell_map = F.map_from_entries(F.collect_list(F.struct(pivot_col, value_col)))
    rows = materialize(cells.groupBy(*keys).agg(cell_map.alias("cells")))
    row_count = rows.count()
    for _ in range(sweeps):
        fitted = _with_row_effects(rows, transform, _map_literal(column_effects))
        residual = transform(F.col("value")) - F.col("effect")
        exploded = fitted.select("effect", F.explode("cells"))
        column_effects = dict(
            median_by(exploded, ["key"], residual, largest=row_count).collect()
        )
    return MedianPolishResult(fitted, _map_literal(column_effects))


def _with_row_effects(
    rows: DataFrame, transform: Callable[[Column], Column], column_effects: Column
) -> DataFrame:
    residuals = F.transform_values(
        "cells", lambda key, value: transform(value) - column_effects[key]
    )
    rows = rows.withColumn("_sorted", F.sort_array(F.map_values(residuals)))
    median = F.expr(
        "(_sorted[(size(_sorted) - 1) DIV 2] + _sorted[size(_sorted) DIV 2]) / 2"
    )
    return rows.withColumn("effect", median).drop("_sorted")


def _map_literal(effects: dict[int, float]) -> Column:
    literals = (F.lit(item) for pair in effects.items() for item in pair)
    return F.create_map(*literals).cast("map<long,double>")
