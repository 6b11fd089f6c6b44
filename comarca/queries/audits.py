"""Data quality audits for data dropped, duplicated or imputed during cleaning and joins."""

from pyspark.sql import DataFrame, SparkSession

from comarca.audits import contacts, crime, income, joins
from comarca.queries.inputs import Inputs


def unmatched_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched municipality names on either side of the income-crime join."""
    data = Inputs(spark, data_dir)
    return joins.find_unmatched_names(data.summary_keys(), data.crime_labels())


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest name in the income data for each unmatched name in the crime data."""
    return joins.suggest_matches(unmatched_municipalities(spark, data_dir))


def contact_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which contact log postal codes appear in the enriched table, and why others do not."""
    data = Inputs(spark, data_dir)
    return joins.compute_postal_code_coverage(
        data.contact_log(), data.summary_keys(), data.crime_labels()
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find income rows that fan out in the crime and contact joins."""
    data = Inputs(spark, data_dir)
    postal_codes = data.contact_log().select("cp").distinct()
    return joins.find_join_fanout(
        data.summary_keys(), data.crime_labels(), postal_codes
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of imputed values in each income median."""
    return income.compute_imputation_shares(Inputs(spark, data_dir).income_rows())


def income_level_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mixed-level median with the municipality, district and section medians."""
    return income.compare_level_medians(Inputs(spark, data_dir).income_rows())


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier income amounts within each municipality and year."""
    return income.find_outliers(Inputs(spark, data_dir).income_rows())


def report_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mapping from each report's two header rows to column names."""
    return crime.build_header_catalog(Inputs(spark, data_dir).reports())


def crime_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report lines whose stated total differs from the sum of their crime types."""
    return crime.find_total_mismatches(Inputs(spark, data_dir).reports())


def crime_region_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's region total with its detail lines."""
    return crime.reconcile_region_totals(Inputs(spark, data_dir).reports())


def repeat_contact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and conflicting contact log records per postal code."""
    return contacts.summarize_duplicates(Inputs(spark, data_dir).contact_log())


def frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caller IDs that occur so often that they are probably placeholders."""
    return contacts.find_frequent_callers(Inputs(spark, data_dir).contact_log())
