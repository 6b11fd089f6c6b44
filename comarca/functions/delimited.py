"""Column expressions that split delimited text into lines and fields.

Spark's CSV reader needs one schema for all files and does not expose a record's field count.
These expressions return arrays instead, so that each file can have its own schema.

A quote is special only at the start of a field, and `""` inside quotes is an escaped quote. All
regex quantifiers are possessive, to avoid backtracking and stack overflows on very long fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def null_if_missing(field: Column) -> Column:
    """Convert an empty field or a null marker such as `NA` to null."""
    return F.when(~F.array_contains(F.expr(f"array{NULL_MARKERS}"), field), field)


def split_lines(text: Column, sep: str, multiline: bool) -> Column:
    """Split text into lines, keeping empty lines and stripping LF or CRLF endings.

    With `multiline`, a line feed inside a quoted field does not end the line.
    """
    if multiline:
        field_pattern = (
            rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+{_until_line_end_pattern(sep)}'
        )
        line_pattern = rf"{field_pattern}(?:{re.escape(sep)}{field_pattern})*+"
    else:
        line_pattern = _until_line_end_pattern()
    return F.regexp_extract_all(text, F.lit(rf"(?!\z)({line_pattern})\r?(?:\n|\z)"), 1)


def split_fields(line: Column, sep: str) -> Column:
    """Split a line into fields, unquoting them without trimming whitespace."""
    escaped_sep = re.escape(sep)
    field_pattern = rf'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}")?+{_until_separator_pattern(sep)})'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, escaped_sep)
    )


def has_extra_fields(fields: Column, header_width: Column) -> Column:
    """Return whether any field beyond the header's width is non-empty."""
    field_count = F.size(fields)
    return (field_count > header_width) & (
        F.array_join(F.slice(fields, header_width + 1, field_count), "") != ""
    )


def has_unclosed_quote(line: Column, sep: str) -> Column:
    """Return whether the line ends inside a quoted field."""
    complete_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_until_separator_pattern(sep)}{re.escape(sep)}'
    return line.rlike(rf'^(?:{complete_field})*+"{_QUOTED_CONTENT_PATTERN}\z')


def _until_separator_pattern(sep: str, extra_stop_chars: str = "") -> str:
    first_char = re.escape(sep[:1])
    segment = rf"[^{first_char}{extra_stop_chars}]*+"
    return (
        rf"{segment}(?:(?!{re.escape(sep)}){first_char}{segment})*+"
        if len(sep) > 1
        else segment
    )


def _until_line_end_pattern(sep: str = "") -> str:
    segment = _until_separator_pattern(sep, r"\r\n")
    return rf"{segment}(?:\r(?!\n|\z){segment})*+"


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
