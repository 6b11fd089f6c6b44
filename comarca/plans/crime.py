"""Parsing of crime report lines into counts per municipality, crime type and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.functions.text import strip, strip_label_prefix
from comarca.operators.columns import quote_identifier, require_columns, tagged_columns
from comarca.operators.distinct import dedupe_by_precedence
from comarca.operators.ordered import split_into_blocks
from comarca.operators.skew import salted_join
from comarca.plans.income import YEARS
from comarca.sources.formats import CRIME_FORMAT, TextFormat
from comarca.sources.lines import classify_lines, documents_from_lines
from comarca.sources.reports import MEASURE, Reports

# Prefixes of the row labels in a report.
MUNICIPALITY_PREFIX = "- Municipio de"
REGION_PREFIX = "REGIÓN"

# The crime types of the standard report layout, in report order.
BURGLARIES = "Robos_en_vivienda"
TOTAL = "TOTAL_INFRACCIONES_PENALES"
STANDARD_CRIME_TYPES = (
    BURGLARIES,
    "Robos_en_comercio",
    "Robos_en_la_calle",
    "Hurtos_menores",
    "Robos_de_coches",
    "Robos_de_bicicletas",
    "Estafas",
    "Amenazas",
    "Agresiones",
    "Vandalismo",
    "Allanamientos",
    "Incendios_provocados",
    "Contrabando",
    "Otros_hechos",
    TOTAL,
)

EDITION_KEY = ["municipio", "crime_type", "span", "periodo"]
_LINE_COLUMNS = ["report_id", "line_no", "line_text"]


def trim_report_lines(lines: DataFrame, fmt: TextFormat = CRIME_FORMAT) -> DataFrame:
    """Classify landed report lines as preamble, header, body or footer by position alone."""
    require_columns(lines, _LINE_COLUMNS, "the report lines")
    return classify_lines(
        *split_into_blocks(lines, ["report_id"], ["line_no"]), fmt
    ).drop("_block")


def parse_landed_reports(lines: DataFrame, fmt: TextFormat = CRIME_FORMAT) -> Reports:
    """Parse reports from a table of `report_id`, `line_no` and `line_text`."""
    require_columns(lines, _LINE_COLUMNS, "the report lines")
    return Reports(documents_from_lines(lines, "report_id", fmt))


def municipality_label() -> Column:
    """Return a line's label as `municipio`, removing only the municipality prefix."""
    return strip_label_prefix("label", MUNICIPALITY_PREFIX).alias("municipio")


def is_main_type(crime_type: str) -> Column:
    """Check that a crime type is neither the total nor a sub-type already counted in its parent."""
    return (F.col(crime_type) != TOTAL) & ~F.col(crime_type).contains(".")


def crime_table(reports: Reports) -> DataFrame:
    """Return one row per body line, including region totals, with one column per measure."""
    return reports.table(municipality_label())


def corrected_crime_table(reports: Reports, counts: DataFrame) -> DataFrame:
    """Return the crime table with matching cells overwritten by the `current_counts` in `counts`."""
    # Collect measures separately from cases: most municipalities share them, so they compress well.
    measures = F.collect_list(F.struct("crime_type", "span", "periodo"))
    cases_by_measure = F.map_from_arrays(measures, F.collect_list("cases"))
    latest = (
        counts.filter("cases IS NOT NULL")
        .groupBy("municipio")
        .agg(cases_by_measure.alias("latest"))
    )

    def apply_correction(measure: Column, count: Column) -> Column:
        key = F.struct(measure["type"], measure["span"], measure["year"])
        return F.coalesce(F.col("latest")[key], count)

    report_rows = reports.rows().withColumn("municipio", _municipality_name())
    joined = salted_join(report_rows, latest, ["municipio"], "left")
    return reports.table(
        municipality_label(),
        joined.withColumn("counts", F.zip_with("measures", "counts", apply_correction)),
    )


def municipality_rows(reports: Reports) -> DataFrame:
    """Return the municipality lines, with the stripped name as `municipio`."""
    return (
        reports.rows()
        .withColumn("municipio", _municipality_name())
        .filter("municipio <> ''")
    )


def crime_labels(reports: Reports) -> DataFrame:
    """Return the crime table's rows without their counts, which is much cheaper to compute."""
    return reports.rows().select(reports.key, "line_no", municipality_label())


def crime_counts(reports: Reports) -> DataFrame:
    """Return one count of `cases` per municipality, crime type and year, for any report layout.

    Duplicate lines and municipalities that share a name are never summed: the first non-null count
    by report and line number is kept.
    """
    return (
        _municipality_cells(reports)
        .groupBy("municipio", "crime_type", "periodo")
        .agg(F.min_by("cases", F.struct(reports.key, "line_no")).alias("cases"))
    )


def edition_counts(reports: Reports) -> DataFrame:
    """Return every count in the delivered reports, with the columns `edition_precedence` needs."""
    cells = _municipality_cells(reports)
    return cells.select(*EDITION_KEY, "cases", "file_id", "received_at", "line_no")


def edition_precedence() -> Column:
    """Return the deduplication sort key, which prefers the latest delivery, then its first line."""
    return F.struct("received_at", "file_id", (-F.col("line_no")).alias("earliness"))


def current_counts(reports: Reports) -> DataFrame:
    """Return the latest count per municipality, crime type and period, after all corrections."""
    return dedupe_by_precedence(
        edition_counts(reports), EDITION_KEY, edition_precedence()
    )


def standard_measure_columns(df: DataFrame) -> list[Column]:
    """Return the standard measure columns of a crime table, with nulls for any that `df` lacks."""
    columns_by_measure: dict[str, list[str]] = {}
    for name, measure in tagged_columns(df, MEASURE).items():
        columns_by_measure.setdefault(measure.lower(), []).append(
            quote_identifier(name)
        )
    standard_names = [
        f"{crime_type}_{year}".lower()
        for crime_type in STANDARD_CRIME_TYPES
        for year in YEARS
    ]
    return [
        F.expr(
            f"coalesce({', '.join(columns_by_measure.get(name, ['bigint(NULL)']))}) AS {name}"
        )
        for name in standard_names
    ]


def _municipality_cells(reports: Reports) -> DataFrame:
    cells = reports.cells(municipality_rows(reports)).filter(
        all_not_null("year", "count")
    )
    return cells.withColumnsRenamed(
        {"type": "crime_type", "year": "periodo", "count": "cases"}
    )


def _municipality_name() -> Column:
    return F.when(
        F.col("label").startswith(MUNICIPALITY_PREFIX), strip(municipality_label())
    )
