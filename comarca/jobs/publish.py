"""Jobs that write the cleaned sources and the tables derived from them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from comarca.operators.columns import count_non_nulls, drop_empty_columns
from comarca.plans import areas, contacts, crime, income
from comarca.session import run_concurrently
from comarca.sources.reports import Reports
from comarca.storage.scratch import cleanup_intermediates
from comarca.storage.tables import CsvTable, Table

logger = logging.getLogger(__name__)

# Published tables use the source spelling for these columns.
PUBLISHED_COLUMN_NAMES = {
    "municipios": "Municipios",
    "municipio": "Municipio",
    "cp": "CP",
    "periodo": "Periodo",
    "total_dnis": "total_DNIs",
}


def publish[T: Table](df: DataFrame, path: str, table_cls: type[T] = Table) -> T:
    """Overwrite the table at `path` with `df`. An interrupted write keeps the previous data."""
    names = [
        f.name if f.metadata else PUBLISHED_COLUMN_NAMES.get(f.name, f.name)
        for f in df.schema
    ]
    table = table_cls(df.sparkSession, path).replace(df.toDF(*names))
    logger.info("published %s with %d columns", path, len(names))
    return table


def write_quarantine(rejects: DataFrame, path: str) -> Table:
    """Write the rejected rows and log a warning with the row count per reason."""
    table = publish(rejects, path)
    if counts := dict(table.read().groupBy("reason").count().collect()):
        logger.warning("set aside in %s: %s", path, counts)
    return table


@cleanup_intermediates()
def write_crime_table(reports: Reports, output: str) -> Table:
    """Write `crime_table`, and write rejected input with its reason to `crime_quarantine`."""
    reports = reports.materialized()
    table, _ = run_concurrently(
        reports.heads.sparkSession,
        lambda: publish(crime.crime_table(reports), f"{output}/crime_table"),
        lambda: write_quarantine(reports.quarantine(), f"{output}/crime_quarantine"),
    )
    return table


def write_contact_profile(contact_log: DataFrame, output: str) -> Table:
    """Write `contact_counts` (one row per code and answer) and pivot it into `contact_profile`.

    The profile has one column per distinct answer. If there are too many to pivot, the job fails
    instead of dropping answers; `contact_counts` is already fully written at that point.
    """
    counts_table = Table(contact_log.sparkSession, f"{output}/contact_counts")
    counts_table.replace(contacts.answer_counts(contact_log))
    return publish(
        contacts.pivot_answer_counts(counts_table.read()), f"{output}/contact_profile"
    )


@cleanup_intermediates()
def write_income_summary(
    raw: DataFrame, output: str, years: tuple[int, ...] = income.YEARS
) -> Table:
    """Write the `income_summary` table."""
    return publish(income.income_summary(raw, years), f"{output}/income_summary")


def write_enriched_areas(
    income_rows: DataFrame, crime_lines: DataFrame, contact_log: DataFrame, output: str
) -> Table:
    """Clean and write the three landed sources, then join them into `enriched_areas`."""
    cleaned_dfs = run_concurrently(
        income_rows.sparkSession,
        lambda: write_income_summary(income_rows, output).read(),
        lambda: write_crime_table(
            crime.parse_landed_reports(crime_lines), output
        ).read(),
        lambda: write_contact_profile(contact_log, output).read(),
    )
    return publish(areas.build_enriched_areas(*cleaned_dfs), f"{output}/enriched_areas")


def write_non_empty_columns(contact_log: DataFrame, output: str) -> Table:
    """Write `contact_log` without empty columns and return the non-null counts (`column_fill`)."""
    counts_table = publish(
        count_non_nulls(contact_log, keep=contacts.REQUIRED_COLUMNS),
        f"{output}/column_fill",
    )
    pruned_df = drop_empty_columns(contact_log, fill=counts_table.read())
    Table(contact_log.sparkSession, f"{output}/contact_log").replace(pruned_df)
    return counts_table


def export_csv(df: DataFrame, path: str) -> CsvTable:
    """Export `df` unchanged as CSV files, overwriting any previous export."""
    table = CsvTable(df.sparkSession, path).replace(df)
    logger.info("exported to %s", table.folder())
    return table


def write_predictions(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> Table:
    """Write a model's `predictions`, then write and log the small `quality` metrics table."""
    table = Table(predictions.sparkSession, f"{output}/predictions").replace(
        predictions
    )
    for row in publish(evaluate(table.read()), f"{output}/quality").read().collect():
        logger.info("held-out quality: %s", row.asDict())
    return table
