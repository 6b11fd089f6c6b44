"""Parse documents with a single header row into records of named string fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import string_array_literal
from comarca.functions.delimited import has_extra_fields, null_if_missing, split_fields
from comarca.functions.headers import number_duplicate_headers, get_occurrence_number
from comarca.operators.columns import with_pushdown_barrier
from comarca.sources.documents import Documents
from comarca.storage.scratch import materialize

_FILE_METADATA_COLUMNS = ("path", "received_at", "digest")
_RECORD_METADATA_COLUMNS = ("line_no", "status", "short", "rejected_text")
METADATA_COLUMNS = (
    "file_id",
    "record_no",
    *_FILE_METADATA_COLUMNS,
    *_RECORD_METADATA_COLUMNS,
)


@dataclass(frozen=True)
class Records:
    """The result of parsing a set of files.

    Attributes:
        rows: A record 0 for every file, with `status` ok, empty, bad_encoding or bad_header, plus
            the records of each valid file, with `status` ok or overlong (too many fields). An
            overlong record has its raw line in `rejected_text` instead of parsed values.
    """

    rows: DataFrame

    def files(self) -> DataFrame:
        """Return one row per file, with its metadata and `status`."""
        return self.rows.filter("record_no = 0").select(
            "file_id", *_FILE_METADATA_COLUMNS, "status"
        )

    def accepted(self) -> DataFrame:
        """Return the valid records: `file_id`, `record_no` and the parsed values."""
        return self.rows.filter("record_no > 0 AND status = 'ok'").drop(
            *_FILE_METADATA_COLUMNS, *_RECORD_METADATA_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records with a `reason`. `line_no` is null for a file."""
        return self.rows.filter("status <> 'ok'").selectExpr(
            "file_id",
            "path",
            "line_no",
            "nullif(record_no, 0) AS record_no",
            "status AS reason",
            "rejected_text AS text",
        )

    def narrowed(self, values: Column, needed: str) -> Self:
        """Project to the quarantine columns and the fields of the `values` struct.

        Valid records whose `needed` field is null are dropped.
        """
        is_rejected = F.col("status") != "ok"
        rows = with_pushdown_barrier(self.rows, _values=values)
        filtered = rows.filter(is_rejected | F.col("_values")[needed].isNotNull())
        location_cols = (
            F.when(is_rejected, F.col(name)).alias(name) for name in ("line_no", "path")
        )
        projected = filtered.select(
            "file_id",
            "record_no",
            *location_cols,
            "status",
            "rejected_text",
            "_values.*",
        )
        return replace(self, rows=projected)

    def materialized(self) -> Self:
        """Materialize the parsed rows, for jobs that read the result more than once."""
        return replace(self, rows=materialize(self.rows))


def parse_records(
    documents: Documents,
    column_mapping: Mapping[str, str],
    required: Sequence[str] = (),
) -> Records:
    """Parse each file by its own header. `column_mapping` maps header names to column names.

    A file whose header lacks a `required` name is rejected. A value is null if it is missing, lies
    beyond the end of a short record, or has no column in its file. For duplicate headers the first
    is used, unless a later one is requested by the name `number_duplicate_headers` gives it.
    """
    sep = documents.fmt.sep
    header_names = split_fields(F.get("header", 0), sep)
    needs_numbering = any(get_occurrence_number(name) > 1 for name in column_mapping)
    heads = with_pushdown_barrier(
        documents.heads,
        _names=(
            number_duplicate_headers(header_names) if needs_numbering else header_names
        ),
    )
    has_required = F.size(F.array_except(string_array_literal(required), "_names")) == 0
    field_indices = [
        F.array_position("_names", name).cast("int") - 1 for name in column_mapping
    ]
    heads = heads.withColumns(
        {
            "status": F.coalesce(
                "problem", F.when(has_required, "ok").otherwise("bad_header")
            ),
            "_width": F.size("_names"),
            "_places": F.array(*field_indices),
        }
    )

    lines = documents.with_heads(heads).records(
        F.col("status") == "ok", with_heads=True
    )
    lines = with_pushdown_barrier(lines, _fields=split_fields(F.col("text"), sep))
    is_overlong = has_extra_fields(F.col("_fields"), F.col("_width"))
    value_cols = [
        null_if_missing(F.expr(f"get(_values, _places[{i}])")).alias(name)
        for i, name in enumerate(column_mapping.values())
    ]
    rows = lines.withColumn("_overlong", is_overlong).selectExpr(
        "file_id",
        "record_no",
        *(
            f"if(record_no = 0 OR _overlong, {name}, NULL) AS {name}"
            for name in _FILE_METADATA_COLUMNS
        ),
        "line_no",
        "if(_overlong, 'overlong', status) AS status",
        "record_no > 0 AND size(_fields) < _width AS short",
        "if(_overlong, text, NULL) AS rejected_text",
        "if(_overlong, NULL, _fields) AS _values",
        "_places",
    )
    return Records(rows.select(*METADATA_COLUMNS, *value_cols))
