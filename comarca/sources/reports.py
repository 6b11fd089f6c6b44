"""Parse statistical reports: a label column followed by counts, under a two-row header.

Every report has its own layout. It is derived from the header on the executors and attached to
the report's lines, so only the distinct column names are ever collected to the driver.
"""

from copy import copy
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions import headers
from comarca.functions.arguments import string_array_literal
from comarca.functions.delimited import has_extra_fields, null_if_missing, split_fields
from comarca.functions.numbers import parse_count, parse_number, parse_year
from comarca.functions.text import extract_last_word, strip
from comarca.operators.columns import (
    with_pushdown_barrier,
    collect_pivot_values,
    dedupe_names,
)
from comarca.sources.documents import Documents
from comarca.storage.scratch import materialize

# Column metadata key that stores the measure name of each column in the wide table.
MEASURE = "measure"


class Reports:
    """A collection of reports, exposed as header columns, body lines, cells or one wide table.

    Attributes:
        key: The column that identifies a report.
        heads: One row per report. `columns` describes every header position and `measures` those
            that hold counts. `reason` is the rejection reason, or null if the report is usable.
    """

    def __init__(self, documents: Documents):
        if documents.fmt.header_rows != 2:
            raise ValueError("a report has two header rows")
        self.key = documents.key
        self.heads = _with_layout(documents.heads, documents.fmt.sep)
        self._documents = documents
        self._stored: DataFrame | None = None

    def materialized(self) -> Self:
        """Materialize the parsed reports, for jobs that need more than one view of the counts."""
        reports = copy(self)
        reports._stored = self._stored or materialize(self._parse(with_heads=True))
        return reports

    def readable_heads(self) -> DataFrame:
        """Return the head rows of reports that have a header, even with duplicate measure names."""
        return self.heads.filter(_is_usable(with_clashes=True))

    def lines(
        self,
        with_clashes: bool = False,
        with_heads: bool = False,
        **report_cols: Column,
    ) -> DataFrame:
        """Return the body lines of usable reports, with `fields`, `label`, `short` and `overlong`.

        `with_clashes` includes reports with duplicate measure names. `report_cols` are extra
        columns to derive from each report's head row. See `Documents.records` for `with_heads`.
        """
        documents = self._documents.with_heads(self.heads.withColumns(report_cols))
        lines = documents.records(_is_usable(with_clashes), with_heads)
        fields, width = F.col("fields"), F.col("width")
        parsed_fields = split_fields(F.col("text"), documents.fmt.sep)
        return with_pushdown_barrier(lines, fields=parsed_fields).withColumns(
            {
                "label": null_if_missing(fields[0]),
                "short": F.array_size(fields) < width,
                "overlong": has_extra_fields(fields, width),
            }
        )

    def rows(self) -> DataFrame:
        """Return the lines that have no extra fields, with `label`, `measures` and `counts`."""
        return (self._stored or self._parse(with_heads=False)).filter("NOT overlong")

    def cells(self, rows: DataFrame | None = None) -> DataFrame:
        """Explode `rows` (default: all rows) into one row per measure, with its `count`."""
        rows = self.rows() if rows is None else rows
        cells = rows.select("*", F.posexplode("measures").alias("_place", "_measure"))
        return cells.selectExpr(*rows.columns, "_measure.*", "counts[_place] AS count")

    def table(self, label: Column, rows: DataFrame | None = None) -> DataFrame:
        """Pivot `rows` (default: all rows) to `label` and one column per measure in any report."""
        heads = self._stored.filter("is_head") if self._stored else self.heads
        usable_heads = heads.filter("reason IS NULL")
        measures = usable_heads.select(
            F.inline(F.arrays_zip("measures.measure", "measures.column_no"))
        )
        measure_names = collect_pivot_values(measures, "measure", "column_no")
        counts = lookup_by_name(
            measure_names, F.col("measures.measure"), F.col("counts")
        ).alias("_cells")
        rows = self.rows() if rows is None else rows
        return expand_cells(
            rows.select(self.key, "line_no", label, counts), measure_names
        )

    def quarantine(self) -> DataFrame:
        """Return unusable reports, overlong lines and non-missing cells that fail to parse."""
        source_cols = [self.key, "path"] if "path" in self.heads.columns else [self.key]
        parsed = self._stored or self._parse(with_heads=True)
        rejects = parsed.filter(
            "reason IS NOT NULL OR overlong OR size(unreadable) > 0"
        )
        return rejects.select("*", F.inline_outer("unreadable")).selectExpr(
            *source_cols,
            "line_no",
            "coalesce(reason, if(overlong, 'overlong', 'unreadable_count')) AS reason",
            "measure",
            "coalesce(cell, rejected_text) AS text",
        )

    def _parse(self, with_heads: bool) -> DataFrame:
        """Build the base table for the views: one row per line and, optionally, per report."""
        fmt = self._documents.fmt

        def parse_cell(cell: Column) -> Column:
            if fmt.decimal_measures:
                return parse_number(cell, fmt.thousands, fmt.decimal)
            return parse_count(cell, fmt.thousands)

        def get_parse_error(measure: Column, count: Column) -> Column:
            cell = null_if_missing(F.get("fields", measure["column_no"])).alias("cell")
            error = F.struct(measure["measure"].alias("measure"), cell)
            return F.when(count.isNull() & cell.isNotNull(), error)

        counts = F.transform(
            "measures.column_no",
            lambda column_no: parse_cell(F.get("fields", column_no)),
        )
        lines = self.lines(with_heads=with_heads)
        lines = lines.withColumn("counts", F.when(~F.col("overlong"), counts))
        parse_errors = F.array_compact(
            F.zip_with("measures", "counts", get_parse_error)
        )
        passthrough_cols = [
            self.key,
            "path",
            "received_at",
            "line_no",
            "reason",
            "overlong",
            "label",
        ]
        return lines.select(
            *(name for name in passthrough_cols if name in lines.columns),
            F.expr("record_no <=> 0 AS is_head"),
            "measures",
            "counts",
            F.when(~F.col("overlong"), parse_errors).alias("unreadable"),
            F.expr("if(overlong, text, NULL) AS rejected_text"),
        )


def lookup_by_name(
    names: list[str], report_names: Column, report_values: Column
) -> Column:
    """Return an array of the report's value for each of `names`, null where the name is absent."""

    def get_value(name: Column, lookup: Column) -> Column:
        return F.get(
            lookup["values"], F.array_position(lookup["names"], name).cast("int") - 1
        )

    # Pass the report's arrays as an argument so they are evaluated once rather than once per name.
    lookup = F.struct(report_names.alias("names"), report_values.alias("values"))
    return F.zip_with(
        string_array_literal(names), F.array_repeat(lookup, len(names)), get_value
    )


def expand_cells(rows: DataFrame, names: list[str]) -> DataFrame:
    """Replace the `_cells` array with one column for each of `names`."""
    passthrough_cols = [name for name in rows.columns if name != "_cells"]
    cell_cols = [
        F.expr(f"_cells[{i}]").alias(column, metadata={MEASURE: names[i]})
        for i, column in enumerate(
            dedupe_names([*passthrough_cols, *names])[len(passthrough_cols) :]
        )
    ]
    return rows.select(*passthrough_cols, *cell_cols)


def _is_usable(with_clashes: bool) -> Column:
    return F.expr(
        "nullif(reason, 'clashing_names')" if with_clashes else "reason"
    ).isNull()


def _with_layout(heads: DataFrame, sep: str) -> DataFrame:
    for name, column in _layout_columns(sep).items():
        heads = with_pushdown_barrier(heads, **{name: column})
    reason = """CASE WHEN problem IS NOT NULL THEN problem
        WHEN size(header) < 2 THEN 'no_header'
        WHEN size(array_distinct(measures.measure)) < size(measures) THEN 'clashing_names' END"""
    return heads.selectExpr(
        "* EXCEPT (_header)", "size(columns) AS width", f"{reason} AS reason"
    )


@cache
def _layout_columns(sep: str) -> dict[str, Column]:
    """Return the ordered expressions that derive `measures` from `header`, cached across batches."""
    upper, lower = (
        F.transform(split_fields(F.get("header", i), sep), strip) for i in (0, 1)
    )
    labels = F.arrays_zip(
        headers.forward_fill_labels(F.col("_header.upper")).alias("upper"),
        F.transform("_header.lower", lambda cell: F.when(cell != "", cell)).alias(
            "lower"
        ),
    )
    columns = F.transform(
        labels,
        lambda pair, i: F.struct(
            i.alias("column_no"),
            pair["upper"].alias("upper_label"),
            pair["lower"].alias("lower_label"),
        ),
    )
    measure_cols = F.filter(
        "columns", lambda c: (c["column_no"] > 0) & c["lower_label"].isNotNull()
    )
    return {
        "_header": F.arrays_zip(upper.alias("upper"), lower.alias("lower")),
        "columns": columns,
        "measures": F.transform(measure_cols, _describe_measure),
    }


def _describe_measure(column: Column) -> Column:
    period = column["lower_label"]
    flat_name = headers.flatten_header(column["upper_label"], period)
    span = strip(F.left(period, F.length(period) - F.length(extract_last_word(period))))
    return F.struct(
        column["column_no"].alias("column_no"),
        headers.normalize_measure_name(flat_name).alias("measure"),
        headers.extract_measure_type(flat_name).alias("type"),
        span.alias("span"),
        parse_year(headers.extract_measure_year(flat_name)).alias("year"),
    )
