"""Queries that build the cleaned sources and joined datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comarca.jobs import area_updates, load, publish
from comarca.operators.changes import diff_tables
from comarca.plans import areas, contacts, crime, income, namesakes, repairs
from comarca.queries.inputs import Inputs
from comarca.session import run_concurrently
from comarca.sources.reports import Reports

_SUMMARY_COLUMNS = [*income.AREA_YEAR_KEY, "total_imputed"]


def build_final_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from source files to the final CSV dataset and read it back."""
    data = Inputs(spark, data_dir)
    sources = ("crime", "contact", "income")
    folders = run_concurrently(
        spark, *(partial(data.unpacked, source) for source in sources)
    )
    dataset = load.build_final_dataset(spark, *folders, data.output())
    return _select_standard_columns(dataset.read(), "file_id")


def load_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crime report files and return each body line with the standard measures."""
    data = Inputs(spark, data_dir)
    table = load.load_crime_reports(spark, data.unpacked("crime"), data.output()).read()
    return table.select(
        "file_id", "line_no", "municipio", *crime.standard_measure_columns(table)
    )


def load_contact_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact export files and return the unpivoted contact profile."""
    data = Inputs(spark, data_dir)
    profile = load.load_contact_exports(spark, data.unpacked("contact"), data.output())
    return contacts.unpivot_profile(profile.read())


def load_income_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded income files and return the income summary."""
    data = Inputs(spark, data_dir)
    summary = load.load_income_downloads(spark, data.unpacked("income"), data.output())
    return summary.read().select(*_SUMMARY_COLUMNS)


def crime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body line of the landed crime reports with the standard measures."""
    data = Inputs(spark, data_dir)
    table = publish.write_crime_table(data.reports(), data.output()).read()
    return table.select(
        "report_id", "line_no", "municipio", *crime.standard_measure_columns(table)
    )


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct callers per postal code, in total and for each standard answer."""
    data = Inputs(spark, data_dir)
    profile = publish.write_contact_profile(data.contact_log(), data.output()).read()
    return profile.select(
        "cp", "total_dnis", *contacts.standard_answer_columns(profile)
    )


def repaired_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact profile after fixing data entry errors in postal codes, IDs and answers."""
    log = repairs.repair_contacts(Inputs(spark, data_dir).contact_log())
    profile = contacts.contact_profile(log, contacts.STANDARD_ANSWERS)
    return profile.select(
        "cp", "total_dnis", *contacts.standard_answer_columns(profile)
    )


def income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median household income per municipality, postal code and year, imputing nulls."""
    data = Inputs(spark, data_dir)
    return (
        publish.write_income_summary(data.income_rows(), data.output())
        .read()
        .select(*_SUMMARY_COLUMNS)
    )


def merge_income_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the income summary to the crime table on municipality name."""
    data = Inputs(spark, data_dir)
    income_df, crime_df = run_concurrently(
        spark,
        lambda: income.income_summary(data.income_rows()),
        lambda: crime.crime_table(data.reports()),
    )
    merged = areas.merge_income_crime(income_df, crime_df)
    measures = crime.standard_measure_columns(merged)
    return merged.select(
        *_SUMMARY_COLUMNS, "municipio", "report_id", "line_no", *measures
    )


def enriched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich income per municipality and year with crime counts and the contact profile."""
    data = Inputs(spark, data_dir)
    table = publish.write_enriched_areas(
        data.income_rows(), data.crime_lines(), data.contact_log(), data.output()
    )
    return _select_standard_columns(table.read(), "report_id")


def refresh_enriched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all source updates to the enriched areas and return each row with its change type."""
    data = Inputs(spark, data_dir)
    output = data.output()
    reports = data.reports().materialized()
    areas_table = area_updates.initialize_areas(
        data.income_rows(), reports, data.contact_log(), output
    )
    before_df = areas_table.read()
    area_updates.refresh_areas(
        reports,
        data.income_revisions(),
        Reports(data.documents("crime")),
        contacts.parse_exports(data.documents("contact"), optional=()),
        output,
    )
    snapshots = (
        _select_standard_columns(df, "report_id")
        for df in (before_df, areas_table.read())
    )
    return diff_tables(*snapshots, area_updates.ROW_KEY).select("row.*", "outcome")


def resolve_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one postal code to each crime report municipality, disambiguating shared names."""
    data = Inputs(spark, data_dir)
    return namesakes.resolve_namesakes(
        crime.municipality_rows(data.reports()), data.summary_keys()
    )


def crime_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime counts in long format, one row per municipality, crime type and year."""
    return Inputs(spark, data_dir).crime_counts()


def area_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality and year with income, crime rate and housing shares."""
    data = Inputs(spark, data_dir)
    panel = data.panel()
    return (
        publish.publish(panel, f"{data.output()}/area_year_panel")
        .read()
        .toDF(*panel.columns)
    )


def _select_standard_columns(enriched_df: DataFrame, report_key: str) -> DataFrame:
    return enriched_df.select(
        *_SUMMARY_COLUMNS,
        "municipio",
        report_key,
        "line_no",
        *crime.standard_measure_columns(enriched_df),
        "contact_cp",
        "total_dnis",
        *contacts.standard_answer_columns(enriched_df),
    )
