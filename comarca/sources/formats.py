"""Format options for delimited text files, and the formats of the three sources."""

from dataclasses import dataclass

from comarca.functions.encodings import normalize_encoding_name


@dataclass(frozen=True)
class TextFormat:
    """Options for splitting a file into preamble, header, body and footer, and parsing numbers.

    Attributes:
        sep: The field delimiter, one or more characters.
        encoding: Any encoding that Python supports. A byte order mark is dropped.
        skip_rows: Number of preamble lines, including empty ones.
        skip_footer: Number of footer lines, including empty ones.
        header_rows: Number of header lines.
        fixed_header: If true, the header directly follows the preamble, even if its lines are
            empty. Otherwise it consists of the first records, and empty lines are skipped.
        multiline: Whether a quoted field may contain line feeds.
        thousands: The thousands separator in counts and amounts, if any.
        decimal: The decimal separator in amounts.
        decimal_measures: Whether a report's measures are decimals, such as rates, instead of counts.
    """

    sep: str = ";"
    encoding: str = "utf-8"
    skip_rows: int = 0
    skip_footer: int = 0
    header_rows: int = 1
    fixed_header: bool = False
    multiline: bool = False
    thousands: str | None = None
    decimal: str = "."
    decimal_measures: bool = False

    def __post_init__(self) -> None:
        if not self.sep or set(self.sep) & set('"\r\n'):
            raise ValueError(f"{self.sep!r} cannot separate fields")
        if min(self.skip_rows, self.skip_footer, self.header_rows) < 0:
            raise ValueError("line counts cannot be negative")
        if self.thousands == self.decimal:
            raise ValueError("the thousands mark and the decimal mark must differ")
        normalize_encoding_name(self.encoding)

    @property
    def leading_lines(self) -> int:
        """The number of lines at the start of a file that are classified by position alone."""
        return self.skip_rows + (self.header_rows if self.fixed_header else 0)

    @property
    def header_records(self) -> int:
        """The number of non-empty lines after `leading_lines` that belong to the header."""
        return 0 if self.fixed_header else self.header_rows


CONTACT_FORMAT = TextFormat(multiline=True)
INCOME_FORMAT = TextFormat(encoding="utf-8-sig")
CRIME_FORMAT = TextFormat(
    encoding="latin1", skip_rows=5, skip_footer=7, header_rows=2, fixed_header=True
)
FORMATS = {"crime": CRIME_FORMAT, "contact": CONTACT_FORMAT, "income": INCOME_FORMAT}
