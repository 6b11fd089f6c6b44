"""Derive column names from header rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.text import extract_last_word

# Spreadsheet exports fill empty header cells with this prefix followed by a number.
UNNAMED = "Unnamed"
# Placeholder for an upper label that is still missing after forward filling.
MISSING_LABEL = "nan"
# Separates a duplicate name from its number. A Unicode noncharacter should not occur in real text.
_DUPLICATE_MARKER = "\uffff"


def number_duplicate_headers(names: Column) -> Column:
    """Make header names unique by numbering the second and later occurrences of each name."""

    def append_name(acc: Column, name: Column) -> Column:
        prior_count = F.size(
            F.filter(
                acc, lambda seen: F.substring_index(seen, _DUPLICATE_MARKER, 1) == name
            )
        )
        return F.concat(
            acc,
            F.array(
                F.concat_ws(
                    _DUPLICATE_MARKER, name, F.when(prior_count > 0, prior_count + 1)
                )
            ),
        )

    return F.aggregate(names, F.array().cast("array<string>"), append_name)


def strip_duplicate_suffix(name: str) -> str:
    """Return the original header name, without the suffix from `number_duplicate_headers`."""
    return name.partition(_DUPLICATE_MARKER)[0]


def get_occurrence_number(name: str) -> int:
    """Return the 1-based occurrence number of a name from `number_duplicate_headers`."""
    return int(name.partition(_DUPLICATE_MARKER)[2] or 1)


def forward_fill_labels(cells: Column) -> Column:
    """Forward-fill each label of a header row into the unlabelled cells to its right."""

    def append_label(acc: Column, cell: Column) -> Column:
        label = F.when((cell != "") & ~cell.startswith(UNNAMED), cell)
        return F.concat(
            acc, F.array(F.coalesce(label, F.try_element_at(acc, F.lit(-1))))
        )

    return F.aggregate(cells, F.array().cast("array<string>"), append_label)


def flatten_header(upper: Column, lower: Column, separator: str = "_") -> Column:
    """Flatten a two-level header into one name, e.g. `1.-Robos con fuerza_Enero-marzo 2019`."""
    return F.concat(F.coalesce(upper, F.lit(MISSING_LABEL)), F.lit(separator), lower)


def extract_measure_type(name: Column) -> Column:
    """Extract the measure type from a flattened name, without numbering, e.g. `Robos_con_fuerza`."""
    unnumbered = F.regexp_extract(name, r"^(?:[^._]*\.)?([^_]*)", 1)
    return F.translate(F.btrim(unnumbered, F.lit("- .")), " ", "_")


def extract_measure_year(name: Column) -> Column:
    """Extract the last word of the period in a flattened name, e.g. `2019`."""
    return extract_last_word(F.regexp_replace(name, "^[^_]*_", ""))


def normalize_measure_name(name: Column) -> Column:
    """Shorten a flattened name to e.g. `Robos_con_fuerza_2019`. Other names are unchanged."""
    short_name = F.concat(
        extract_measure_type(name), F.lit("_"), extract_measure_year(name)
    )
    return F.when(name.contains("_"), short_name).otherwise(name)
