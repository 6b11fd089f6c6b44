"""Scan a folder of files without a predefined schema.

No scan drops input silently. An unreadable file or line raises an error unless `on_bad` is given.
That callback receives a DataFrame of all rejects with their reasons, and the scan returns the rest.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions import headers
from comarca.functions.delimited import null_if_missing, split_fields
from comarca.functions.numbers import parse_number
from comarca.operators.columns import (
    collect_header_keys,
    quote_identifier,
    dedupe_names,
)
from comarca.sources.folders import read_folder
from comarca.sources.formats import TextFormat
from comarca.sources.records import METADATA_COLUMNS, parse_records
from comarca.sources.reports import Reports, lookup_by_name, expand_cells

BadRecordHandler = Callable[[DataFrame], object] | None


def scan_encoded(
    spark: SparkSession, folder: str, encoding: str, on_bad: BadRecordHandler = None
) -> DataFrame:
    """Read and decode the non-empty lines of every file."""
    return scan_trimmed(spark, folder, TextFormat(encoding=encoding), on_bad)


def scan_trimmed(
    spark: SparkSession, folder: str, fmt: TextFormat, on_bad: BadRecordHandler = None
) -> DataFrame:
    """Read the non-empty lines between each file's preamble and footer."""
    documents = read_folder(spark, folder, replace(fmt, header_rows=0))
    rejects = documents.heads.filter("problem IS NOT NULL").selectExpr(
        "file_id", "path", "bigint(NULL) AS line_no", "problem AS reason"
    )
    _handle_rejects(rejects, on_bad)
    return documents.records().select("file_id", "line_no", "text")


def scan_delimited(
    spark: SparkSession,
    folder: str,
    fmt: TextFormat,
    types: Mapping[str, str] | Literal["infer"] | None = None,
    on_bad: BadRecordHandler = None,
) -> DataFrame:
    """Read files with arbitrary headers into one table with the union of their columns.

    A blank header is named `unnamed`, and duplicate names are suffixed `_2`, `_3` and so on. Values
    are strings unless `types` gives another type for their column. With "infer", columns that hold
    only numbers become numeric, except codes with leading zeros.
    """
    documents = read_folder(spark, folder, fmt)
    header_names = headers.number_duplicate_headers(
        split_fields(F.get("header", 0), fmt.sep)
    )
    header_keys = collect_header_keys(
        documents.heads.filter("problem IS NULL"), header_names
    )
    column_names = dedupe_names(
        [*METADATA_COLUMNS, *map(headers.strip_duplicate_suffix, header_keys)]
    )[len(METADATA_COLUMNS) :]
    records = parse_records(
        documents, dict(zip(header_keys, column_names, strict=True))
    ).materialized()
    _handle_rejects(records.quarantine(), on_bad)
    df = records.accepted()
    if types == "infer":
        types = _infer_numeric_types(df, column_names)
    casts = {
        name: F.col(quote_identifier(name)).cast(dtype)
        for name, dtype in (types or {}).items()
    }
    return df.withColumns(casts)


def scan_spanning_header(
    spark: SparkSession, folder: str, fmt: TextFormat, on_bad: BadRecordHandler = None
) -> DataFrame:
    """Read reports in long format: one row per cell, as a string with its upper and lower labels."""
    lines = _read_validated_reports(spark, folder, fmt, on_bad).lines(with_clashes=True)
    cells = lines.filter("NOT overlong").select(
        "file_id", "line_no", "fields", F.inline("columns")
    )
    return cells.withColumn("cell", null_if_missing(F.get("fields", "column_no"))).drop(
        "fields"
    )


def scan_flat_header(
    spark: SparkSession,
    folder: str,
    fmt: TextFormat,
    joiner: str = "_",
    on_bad: BadRecordHandler = None,
) -> DataFrame:
    """Read reports in wide format: `label`, a string column per label pair, and the line's key.

    Duplicate pairs within a report are suffixed `_2`, `_3` and so on. A blank lower label is
    replaced by a placeholder that `drop_artifact_columns` recognises.
    """

    def flatten_labels(column: Column) -> Column:
        placeholder = F.format_string(
            f"{headers.UNNAMED}: %d_level_1", column["column_no"]
        )
        lower_label = F.coalesce(column["lower_label"], placeholder)
        return headers.flatten_header(column["upper_label"], lower_label, joiner)

    reports = _read_validated_reports(spark, folder, fmt, on_bad)
    flat_names = headers.number_duplicate_headers(
        F.transform(F.slice("columns", 2, F.size("columns")), flatten_labels)
    )
    header_keys = collect_header_keys(reports.readable_heads(), flat_names)
    positions = lookup_by_name(
        header_keys, flat_names, F.sequence(F.lit(1), F.size("columns"))
    )
    lines = reports.lines(with_clashes=True, positions=positions)
    wide_df = _cells_to_columns(lines, ["file_id", "line_no", "label"], header_keys)
    return wide_df.select(
        *map(quote_identifier, wide_df.columns[2:]), "file_id", "line_no"
    )


def scan_measures(
    spark: SparkSession, folder: str, fmt: TextFormat, on_bad: BadRecordHandler = None
) -> DataFrame:
    """Read reports into string columns with normalized names such as `Robos_con_fuerza_2019`.

    A normalized name omits the months it covers, so each line yields one row per `span` in its
    report, or one row with a null span if the report has no measures. Duplicate names within a
    span are suffixed `_2`, `_3` and so on.
    """

    def get_measure_names(measures: Column) -> Column:
        return headers.number_duplicate_headers(measures["measure"])

    def build_span_layout(measures: Column) -> Column:
        positions = lookup_by_name(
            header_keys, get_measure_names(measures), measures["column_no"]
        )
        return F.struct(measures[0]["span"].alias("span"), positions.alias("positions"))

    reports = _read_validated_reports(spark, folder, fmt, on_bad)
    measures_by_span = F.transform(
        F.array_distinct("measures.span"),
        lambda span: F.filter("measures", lambda measure: measure["span"] == span),
    )
    header_keys = collect_header_keys(
        reports.readable_heads(),
        F.flatten(F.transform(measures_by_span, get_measure_names)),
    )
    lines = reports.lines(
        with_clashes=True, layouts=F.transform(measures_by_span, build_span_layout)
    )
    lines = lines.select("*", F.inline_outer("layouts"))
    return _cells_to_columns(
        lines, ["file_id", "line_no", "label", "span"], header_keys
    )


def _read_validated_reports(
    spark: SparkSession, folder: str, fmt: TextFormat, on_bad: BadRecordHandler
) -> Reports:
    reports = Reports(read_folder(spark, folder, fmt))
    reason = "coalesce(nullif(reason, 'clashing_names'), if(overlong, 'overlong', NULL)) AS reason"
    lines = reports.lines(with_clashes=True, with_heads=True)
    validation_results = lines.selectExpr("file_id", "path", "line_no", reason, "text")
    _handle_rejects(validation_results.filter("reason IS NOT NULL"), on_bad)
    return reports


def _handle_rejects(rejects: DataFrame, on_bad: BadRecordHandler) -> None:
    if on_bad:
        on_bad(rejects)
    elif first_reject := rejects.first():
        line_suffix = f", line {first_reject.line_no}" if first_reject.line_no else ""
        raise ValueError(
            f"cannot read {first_reject.path}{line_suffix}: {first_reject.reason}"
        )


def _cells_to_columns(
    lines: DataFrame, passthrough_cols: list[str], header_keys: list[str]
) -> DataFrame:
    cells = F.transform("positions", lambda i: null_if_missing(F.get("fields", i)))
    rows = lines.filter("NOT overlong").select(*passthrough_cols, cells.alias("_cells"))
    return expand_cells(rows, list(map(headers.strip_duplicate_suffix, header_keys)))


def _infer_numeric_types(df: DataFrame, column_names: Sequence[str]) -> dict[str, str]:
    dtypes = ["long", "double", "string"]

    def infer_type_index(value: Column) -> Column:
        has_leading_zero = value.rlike(r"^ *0\d")
        is_integer = value.try_cast("long").isNotNull()
        type_index = (
            F.when(has_leading_zero | parse_number(value).isNull(), 2)
            .when(is_integer, 0)
            .otherwise(1)
        )
        return F.coalesce(F.max(F.when(value.isNotNull(), type_index)), F.lit(2))

    type_indices = df.agg(
        F.array(
            *(infer_type_index(F.col(quote_identifier(name))) for name in column_names)
        )
    ).first()[0]
    return {
        name: dtypes[type_index]
        for name, type_index in zip(column_names, type_indices, strict=True)
    }
