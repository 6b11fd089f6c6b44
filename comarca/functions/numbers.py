"""Strict parsing of amounts, counts and years. Malformed values become null.

Every cast is guarded by a regex because Spark also parses `1d`, `0x1p3` and `NaN` as numbers.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.arguments import as_column

# Statistics offices use dots as a placeholder for unknown or suppressed values.
PLACEHOLDER_PATTERN = r"^\.+\z"


def nullify_placeholders(
    text: Column | str, pattern: str = PLACEHOLDER_PATTERN
) -> Column:
    """Replace missing-value placeholders with null."""
    text = as_column(text)
    return F.when(~text.rlike(pattern), text)


def parse_number(
    text: Column | str, thousands: str | None = None, decimal: str = "."
) -> Column:
    """Parse a finite number with an optional sign and surrounding spaces.

    By default `32.500` is 32.5 and an exponent is allowed. With `thousands`, digits may be
    grouped in threes instead, so `thousands=".", decimal=","` parses `32.500` as 32500.
    """
    text = as_column(text)
    decimal_pattern = re.escape(decimal)
    if thousands is None:
        pattern = (
            rf"(\d++({decimal_pattern}\d*+)?|{decimal_pattern}\d++)([eE][+-]?\d++)?"
        )
    else:
        pattern = rf"(\d++|\d{{1,3}}({re.escape(thousands)}\d{{3}})++)({decimal_pattern}\d++)?"
    separators = decimal + (thousands or "")
    normalized = text if separators == "." else F.translate(text, separators, ".")
    value = F.when(
        text.rlike(rf"^ *+[+-]?{pattern} *+\z"), normalized.try_cast("double")
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed ones into NaN.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_count(text: Column | str, thousands: str | None = None) -> Column:
    """Parse an unsigned integer of up to 18 digits, with optional surrounding spaces.

    With `thousands`, digits may be grouped in threes.
    """
    text = digits = as_column(text)
    pattern = r"\d{1,18}"
    if thousands is not None:
        pattern = rf"({pattern}|\d{{1,3}}({re.escape(thousands)}\d{{3}}){{1,5}})"
        digits = F.translate(text, thousands, "")
    return F.when(text.rlike(rf"^ *+{pattern} *+\z"), digits.try_cast("long"))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer of up to 18 digits, with an optional sign and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(r"^ *+[+-]?\d{1,18} *+\z"), text.try_cast("long"))


def parse_year(text: Column | str) -> Column:
    """Parse a year of exactly four digits."""
    text = as_column(text)
    return F.when(text.rlike(r"^\d{4}\z"), text.try_cast("long"))
