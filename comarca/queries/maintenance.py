"""Queries that validate, ingest, export and update stored data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.jobs import (
    contact_updates,
    crime_updates,
    income_history,
    income_updates,
    ingest,
    publish,
    typed,
    validate,
)
from comarca.plans import contacts, crime, income
from comarca.queries.inputs import Inputs
from comarca.session import run_concurrently
from comarca.sources.archive import read_archive
from comarca.sources.formats import CRIME_FORMAT
from comarca.sources.reports import Reports


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's status, its ragged records and the file it duplicates, if any."""
    data = Inputs(spark, data_dir)
    sources = ("contact", "income", "crime")
    documents = run_concurrently(
        spark, *(partial(data.documents, source) for source in sources)
    )
    return validate.validate_source_files(*documents, data.output()).read()


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources with inferred schemas and return the column types of each valid file."""
    data = Inputs(spark, data_dir)
    folders = {
        source: data.unpacked(source) for source in ("contact", "income", "crime")
    }
    return typed.load_typed_sources(spark, folders, data.output()).read()


def ingest_contact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid contact exports and return both accepted and quarantined records."""
    data = Inputs(spark, data_dir)
    store = ingest.ingest_contact_files(spark, data.unpacked("contact"), data.output())
    accepted_df = store.records().selectExpr(
        "file_id",
        "record_no",
        "'ok' AS status",
        "sessionid",
        "dni",
        "cp",
        "funnel_q",
        "notes",
    )
    rejected_df = (
        store.quarantine()
        .selectExpr("file_id", "record_no", "reason AS status")
        .dropna()
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def ingest_income_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each distinct income file and return the stored records."""
    data = Inputs(spark, data_dir)
    store = ingest.ingest_income_files(spark, data.unpacked("income"), data.output())
    return store.records().select(
        "file_id", "record_no", *income_updates.FIGURE_KEY, "total"
    )


def export_contacts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact log to CSV and read it back."""
    data = Inputs(spark, data_dir)
    return publish.export_csv(data.contact_log(), data.output()).read()


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact log without its empty columns and report each column's completeness."""
    data = Inputs(spark, data_dir)
    return publish.write_non_empty_columns(data.contact_log(), data.output()).read()


def upsert_income_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revisions into the stored income figures and return the result."""
    data = Inputs(spark, data_dir)
    output = data.output()
    income_updates.initialize_figures(data.income_rows(), output)
    figures = income_updates.apply_revisions(data.income_revisions(), output)
    return figures.read().drop("published_at")


def income_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each income figure with its validity period (SCD Type 2)."""
    data = Inputs(spark, data_dir)
    output = data.output()
    income_history.initialize_history(data.income_rows(), output)
    return income_history.merge_revisions(data.income_revisions(), output).read()


def refresh_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the income summary and return its values before and after the revisions."""
    data = Inputs(spark, data_dir)
    output = data.output()
    original = income_updates.initialize_figures(data.income_rows(), output).read()
    _, revised = run_concurrently(
        spark,
        lambda: income_updates.initialize_summary(original, output),
        lambda: income_updates.apply_revisions(data.income_revisions(), output),
    )
    return income_updates.refresh_summary(revised.read(), output)


def backfill_income_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the income summary for all available years, computing each independently."""
    data = Inputs(spark, data_dir)
    table = income_updates.backfill_years(data.income_rows(), data.output())
    return table.read().select(*income.AREA_YEAR_KEY, "total_imputed")


def upsert_crime_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crime reports in two batches by arrival time and return the current counts."""
    data = Inputs(spark, data_dir)
    archive = data.archive("crime")
    output = data.output()
    arrival_time = F.unix_seconds("received_at")
    cutoff = archive.agg(F.avg(arrival_time)).first()[0]
    for batch_df in (
        archive.filter(arrival_time <= cutoff),
        archive.filter(arrival_time > cutoff),
    ):
        reports = Reports(read_archive(batch_df, CRIME_FORMAT))
        table = crime_updates.merge_editions(reports, output)
    return table.read().select(*crime.EDITION_KEY, "cases", "file_id")


def merge_contact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact export files into the profile built from the contact log."""
    data = Inputs(spark, data_dir)
    output = data.output()
    _, exports = run_concurrently(
        spark,
        lambda: contact_updates.initialize_contact_tables(data.contact_log(), output),
        lambda: contacts.parse_exports(
            data.documents("contact"), optional=()
        ).materialized(),
    )
    contact_updates.get_quarantine_table(spark, output).upsert(exports.quarantine())
    profile = contact_updates.merge_contact_batch(exports.accepted(), output).read()
    return profile.select(
        "cp", "total_dnis", "new_dnis", *contacts.standard_answer_columns(profile)
    )
