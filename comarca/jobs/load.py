"""Load folders of delivered files and build the final dataset.

Invalid files and records never fail a load. They are quarantined with the rejection reason.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.jobs import publish
from comarca.plans import areas, contacts, income
from comarca.session import run_concurrently
from comarca.sources.folders import read_folder
from comarca.sources.formats import (
    CONTACT_FORMAT,
    CRIME_FORMAT,
    INCOME_FORMAT,
    TextFormat,
)
from comarca.sources.records import Records
from comarca.sources.reports import Reports
from comarca.storage.scratch import cleanup_intermediates
from comarca.storage.tables import CsvTable, Table

logger = logging.getLogger(__name__)


@cleanup_intermediates()
def load_crime_reports(
    spark: SparkSession, folder: str, output: str, fmt: TextFormat = CRIME_FORMAT
) -> Table:
    """Load crime reports into `crime_table` and `crime_quarantine`."""
    logger.info("loading crime reports from %s", folder)
    return publish.write_crime_table(Reports(read_folder(spark, folder, fmt)), output)


@cleanup_intermediates()
def load_contact_exports(
    spark: SparkSession, folder: str, output: str, fmt: TextFormat = CONTACT_FORMAT
) -> Table:
    """Load contact exports into `contact_profile` and `contact_quarantine`."""
    logger.info("loading contact exports from %s", folder)
    exports = contacts.parse_exports(read_folder(spark, folder, fmt), optional=())
    return _write_with_quarantine(
        exports.narrowed(F.struct(*contacts.ANSWER_KEY), needed="cp"),
        lambda df: publish.write_contact_profile(df, output),
        f"{output}/contact_quarantine",
    )


@cleanup_intermediates()
def load_income_downloads(
    spark: SparkSession,
    folder: str,
    output: str,
    fmt: TextFormat = INCOME_FORMAT,
    years: tuple[int, ...] = income.YEARS,
) -> Table:
    """Load income downloads into `income_summary` and `income_quarantine`."""
    logger.info("loading income downloads from %s", folder)
    downloads = income.parse_downloads(read_folder(spark, folder, fmt))
    return _write_with_quarantine(
        downloads.narrowed(income.coded_row_struct(years), needed="cp"),
        lambda df: publish.publish(
            income.summarise_coded_rows(df), f"{output}/income_summary"
        ),
        f"{output}/income_quarantine",
    )


def build_final_dataset(
    spark: SparkSession,
    crime_folder: str,
    contact_folder: str,
    income_folder: str,
    output: str,
    *,
    crime_format: TextFormat = CRIME_FORMAT,
    contact_format: TextFormat = CONTACT_FORMAT,
    income_format: TextFormat = INCOME_FORMAT,
    years: tuple[int, ...] = income.YEARS,
) -> CsvTable:
    """Load the three sources, join them and write `final_dataset` as CSV.

    The formats specify each source's separator, encoding and skip counts. The cleaned source
    tables and their quarantine tables are written alongside the dataset.
    """
    cleaned_dfs = run_concurrently(
        spark,
        lambda: load_income_downloads(
            spark, income_folder, output, income_format, years
        ).read(),
        lambda: load_crime_reports(spark, crime_folder, output, crime_format).read(),
        lambda: load_contact_exports(
            spark, contact_folder, output, contact_format
        ).read(),
    )
    logger.info("joining income, crime and contacts")
    dataset = publish.publish(
        areas.build_enriched_areas(*cleaned_dfs), f"{output}/final_dataset", CsvTable
    )
    logger.info("the final dataset is in %s", dataset.folder())
    return dataset


def _write_with_quarantine(
    records: Records, write_fn: Callable[[DataFrame], Table], quarantine_path: str
) -> Table:
    records = records.materialized()
    table, _ = run_concurrently(
        records.rows.sparkSession,
        lambda: write_fn(records.accepted()),
        lambda: publish.write_quarantine(records.quarantine(), quarantine_path),
    )
    return table
