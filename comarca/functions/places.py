"""Parse codes and names of municipalities, districts and census sections. Codes remain strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.arguments import as_column
from comarca.functions.text import WHITESPACE_PATTERN, strip

# Regex flags: match Unicode digits, and treat only a line feed as a line terminator.
_REGEX_FLAGS = "(?Ud)"


def split_code_name(label: Column | str, digits: int = 5) -> tuple[Column, Column]:
    """Split `28001 Álamo` into code and name. Both are null if the label does not match."""
    label = as_column(label)
    prefix = rf"{_REGEX_FLAGS}^\d{{{digits}}}{WHITESPACE_PATTERN}+"
    is_valid = label.rlike(prefix)
    code = F.when(is_valid, F.substring(label, 1, digits))
    name = F.when(is_valid, F.regexp_extract(label, f"{prefix}(.*)", 1))
    return code, name


def extract_district(label: Column | str) -> Column:
    """Extract the trailing code from a label like `Álamo distrito 01`, or null if absent."""
    return _extract_code_after(label, "distrito")


def extract_section(label: Column | str) -> Column:
    """Extract the trailing code from a label like `Álamo sección 01001`, or null if absent."""
    return _extract_code_after(label, "sección")


def parse_postal_code(text: Column | str) -> Column:
    """Return the stripped code if it is five digits, else null. Invalid codes are not repaired."""
    code = strip(text)
    return F.when(code.rlike(r"^\d{5}\z"), code)


def extract_province(postal_code: Column | str) -> Column:
    """Extract the province code, the first two digits of a postal code."""
    return F.substring(postal_code, 1, 2)


def _extract_code_after(label: Column | str, keyword: str) -> Column:
    code = F.regexp_extract(
        label, rf"{_REGEX_FLAGS}{keyword}{WHITESPACE_PATTERN}+(\d+)$", 1
    )
    return F.nullif(code, F.lit(""))
