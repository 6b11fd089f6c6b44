"""Load source files with all their columns, using inferred or declared column types."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.delimited import has_extra_fields, null_if_missing, split_fields
from comarca.functions.headers import number_duplicate_headers, strip_duplicate_suffix
from comarca.functions.numbers import parse_integer, parse_number
from comarca.jobs.publish import write_quarantine
from comarca.operators.columns import (
    with_pushdown_barrier,
    collect_header_keys,
    quote_identifier,
    dedupe_names,
)
from comarca.operators.skew import broadcast_if_small, join_null_safe
from comarca.plans import contacts, income
from comarca.session import run_concurrently
from comarca.sources.documents import Documents
from comarca.sources.folders import read_folder
from comarca.sources.formats import FORMATS, TextFormat
from comarca.sources.records import Records
from comarca.sources.reports import Reports, lookup_by_name
from comarca.storage.scratch import materialize, cleanup_intermediates
from comarca.storage.tables import Table

# Ordered from narrowest to widest. A column gets the first type that fits all its values.
COLUMN_TYPES = ["empty", "integer", "decimal", "text"]
# Codes and IDs can look numeric, but parsing them as numbers would drop leading zeros.
CODE_COLUMN_TYPES = dict.fromkeys(("CP", "DNI", "sessionID", "phone_token"), "text")

_REQUIRED_COLUMNS = {"contact": contacts.REQUIRED_COLUMNS, "income": income.HEADER}
_RECORD_KEY = ["file_id", "record_no"]
_NUMBER_TYPES = ("integer", "decimal")


@cleanup_intermediates()
def load_typed_sources(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    formats: Mapping[str, TextFormat] = FORMATS,
    declared: Mapping[str, str] = CODE_COLUMN_TYPES,
) -> Table:
    """Write `<source>_typed` for each source folder and return the `source_schemas` table.

    `source_schemas` has one row per column of each valid file, with its non-null and numeric
    counts, numeric min and max, and inferred type at file and source level. `declared` overrides
    types by header. Blank headers are named `unnamed`, and duplicates get `_2`, `_3` and so on.

    Invalid files and records with extra fields go to `<source>_quarantine`. A value that cannot be
    parsed as its declared type is stored as null and reported in `<source>_misfits`.
    """
    if unknown_types := set(declared.values()) - set(COLUMN_TYPES):
        raise ValueError(
            f"unknown types {sorted(unknown_types)}; use one of {COLUMN_TYPES}"
        )

    def load_source(source: str) -> DataFrame:
        fmt = formats[source]
        prefix = f"{output}/{source}"
        rows = materialize(
            _split_records(
                read_folder(spark, folders[source], fmt), _REQUIRED_COLUMNS.get(source)
            )
        )
        # Header rows and rejects are interleaved with the records, so extract both in one scan.
        headers_and_rejects = materialize(
            rows.filter("record_no = 0 OR status <> 'ok'").drop("headers", "fields")
        )
        write_quarantine(
            Records(headers_and_rejects).quarantine(), f"{prefix}_quarantine"
        )
        keys = collect_header_keys(
            headers_and_rejects.filter("status = 'ok'"), F.col("keys")
        )
        file_profiles = materialize(_profile_columns(rows.filter("status = 'ok'"), fmt))
        # Safe to collect: distinct headers cannot outnumber the keys, whose count was just checked.
        schemas, inferred_types = _infer_source_types(file_profiles)
        _write_typed(
            rows.filter("status = 'ok'"), keys, inferred_types, declared, fmt, prefix
        )
        return schemas.select(F.lit(source).alias("source"), "*")

    schema_dfs = run_concurrently(
        spark, *(partial(load_source, source) for source in folders)
    )
    return Table(spark, f"{output}/source_schemas").replace(
        reduce(DataFrame.union, schema_dfs)
    )


def _parse_report_lines(documents: Documents) -> DataFrame:
    measure_map = F.map_from_arrays("measures.column_no", "measures.measure")

    def get_header(index: Column) -> Column:
        return F.when(index == 0, "Municipio").otherwise(
            F.coalesce(measure_map[index], F.lit(""))
        )

    headers = F.transform("columns.column_no", get_header)
    return Reports(documents).lines(
        with_heads=True,
        headers=headers,
        keys=number_duplicate_headers(headers),
        good=F.isnull("reason"),
    )


def _parse_record_lines(
    documents: Documents, required_columns: Sequence[str]
) -> DataFrame:
    sep = documents.fmt.sep
    header_df = with_pushdown_barrier(
        documents.heads, headers=split_fields(F.get("header", 0), sep)
    )
    has_required = F.size(
        F.array_except(F.lit(list(required_columns)), "headers")
    ).eqNullSafe(0)
    header_df = header_df.withColumns(
        {
            "keys": number_duplicate_headers(F.col("headers")),
            "good": F.isnull("problem") & has_required,
        }
    )
    lines = documents.with_heads(header_df).records(F.col("good"), with_heads=True)
    lines = with_pushdown_barrier(lines, fields=split_fields(F.col("text"), sep))
    return lines.withColumn(
        "overlong", has_extra_fields(F.col("fields"), F.size("headers"))
    )


def _split_records(
    documents: Documents, required_columns: Sequence[str] | None
) -> DataFrame:
    """Split each file into a header row (record 0) and its data records.

    The output columns include `status`, `headers`, the matching `keys` and `fields`.
    """
    lines = (
        _parse_record_lines(documents, required_columns)
        if required_columns
        else _parse_report_lines(documents)
    )
    return lines.selectExpr(
        *_RECORD_KEY,
        "path",
        "line_no",
        "if(good, if(overlong, 'overlong', 'ok'), coalesce(problem, 'bad_header')) AS status",
        "if(overlong, text, NULL) AS rejected_text",
        "headers",
        "keys",
        "fields",
    )


def _profile_columns(rows: DataFrame, fmt: TextFormat) -> DataFrame:
    cells = rows.select(
        "file_id", "fields", F.posexplode("headers").alias("column_no", "header")
    )
    cells = cells.withColumn("value", null_if_missing(F.get("fields", "column_no")))
    cells = cells.withColumns(
        {
            dtype: _parse_as_type(F.col("value"), dtype, fmt)
            for dtype in COLUMN_TYPES[1:]
        }
    )
    type_ranks = (
        F.when(F.isnotnull(dtype), COLUMN_TYPES.index(dtype))
        for dtype in COLUMN_TYPES[1:]
    )
    return cells.groupBy(
        "file_id", "column_no", F.expr("nullif(header, '') AS header")
    ).agg(
        F.count("value").alias("filled"),
        F.count("decimal").alias("numbers"),
        F.min("decimal").alias("min_number"),
        F.max("decimal").alias("max_number"),
        F.max(F.coalesce(*type_ranks, F.lit(0))).alias("file_type"),
    )


def _infer_source_types(file_profiles: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the column profiles with `source_type` added, and a header-to-type mapping."""
    widest_types = (
        file_profiles.groupBy("header")
        .agg(F.max("file_type").alias("source_type"))
        .toArrow()
    )
    type_by_header = {
        row["header"] or "": COLUMN_TYPES[row["source_type"]]
        for row in widest_types.to_pylist()
    }
    lookup_df = broadcast_if_small(
        file_profiles.sparkSession.createDataFrame(widest_types)
    )
    type_names = {
        c: F.get(F.lit(COLUMN_TYPES), c) for c in ("file_type", "source_type")
    }
    return (
        join_null_safe(file_profiles, lookup_df, ["header"], "inner").withColumns(
            type_names
        ),
        type_by_header,
    )


def _write_typed(
    rows: DataFrame,
    keys: list[str],
    inferred: Mapping[str, str],
    declared: Mapping[str, str],
    fmt: TextFormat,
    prefix: str,
) -> None:
    types = {**inferred, **declared}
    headers = list(map(strip_duplicate_suffix, keys))
    names = dedupe_names([*_RECORD_KEY, *headers])[len(_RECORD_KEY) :]

    cells = F.transform(
        lookup_by_name(keys, F.col("keys"), F.col("fields")), null_if_missing
    )
    raw_df = with_pushdown_barrier(rows.filter("record_no > 0"), _cells=cells)
    raw_df = raw_df.select(
        *_RECORD_KEY, *(F.col("_cells")[i].alias(n) for i, n in enumerate(names))
    )
    typed_cols = {
        n: _parse_as_type(F.col(quote_identifier(n)), types[h], fmt)
        for n, h in zip(names, headers, strict=True)
    }
    Table(rows.sparkSession, f"{prefix}_typed").replace(raw_df.withColumns(typed_cols))

    def build_parse_error(name: str, header: str) -> Column:
        invalid_text = F.when(typed_cols[name].isNull(), F.col(quote_identifier(name)))
        return F.struct(F.lit(name), F.lit(f"not_{types[header]}"), invalid_text)

    # Inferred types and text always parse, so only columns declared as numeric need checking.
    parse_errors = [
        build_parse_error(n, h)
        for n, h in zip(names, headers)
        if declared.get(h) in _NUMBER_TYPES
    ]
    error_array = F.array(*parse_errors).cast(
        "array<struct<column_name:string, reason:string, text:string>>"
    )
    rows_to_check = raw_df if parse_errors else raw_df.limit(0)
    write_quarantine(
        rows_to_check.select(*_RECORD_KEY, F.inline(error_array)).dropna(),
        f"{prefix}_misfits",
    )


def _parse_as_type(text: Column, dtype: str, fmt: TextFormat) -> Column:
    if dtype == "integer":
        return parse_integer(text)
    return (
        parse_number(text, fmt.thousands, fmt.decimal) if dtype == "decimal" else text
    )
