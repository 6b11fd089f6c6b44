"""Queries that run one reader, function or operator in isolation to inspect a cleaning step."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions import numbers, places, text
from comarca.jobs.publish import write_quarantine
from comarca.operators import columns, distinct, impute, joins, medians
from comarca.plans import contacts, income
from comarca.queries.inputs import Inputs
from comarca.sources import scans
from comarca.sources.formats import CONTACT_FORMAT, CRIME_FORMAT, TextFormat
from comarca.storage import csv
from comarca.storage.scratch import materialize


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contact export records using the union of all files' columns."""
    return _scan(
        scans.scan_delimited, Inputs(spark, data_dir), "contact", CONTACT_FORMAT
    )


def scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crime report lines, decoded from Latin-1."""
    return _scan(
        scans.scan_encoded, Inputs(spark, data_dir), "crime", CRIME_FORMAT.encoding
    )


def scan_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crime report lines, skipping the preamble and footer."""
    return _scan(scans.scan_trimmed, Inputs(spark, data_dir), "crime", CRIME_FORMAT)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the income rows to CSV and read them back."""
    data = Inputs(spark, data_dir)
    rows, folder = data.income_rows(), data.output()
    csv.write_csv(rows, folder)
    return csv.read_csv(spark, folder, rows.schema)


def scan_spanning_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each crime report cell with its two header labels."""
    return _scan(
        scans.scan_spanning_header, Inputs(spark, data_dir), "crime", CRIME_FORMAT
    )


def scan_flat_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crime reports as strings, with one column per pair of header labels."""
    return _scan(scans.scan_flat_header, Inputs(spark, data_dir), "crime", CRIME_FORMAT)


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the first column of the flattened crime reports to `Municipio`."""
    return columns.rename_by_position(scan_flat_header(spark, data_dir), 0, "Municipio")


def normalize_measure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crime reports with short column names and each row's month range in `span`."""
    return _scan(scans.scan_measures, Inputs(spark, data_dir), "crime", CRIME_FORMAT)


def drop_artifact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns created by trailing delimiters from the flattened crime reports."""
    return columns.drop_artifact_columns(scan_flat_header(spark, data_dir))


def filter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the income rows to the years covered by the crime reports."""
    return income.filter_periods(
        Inputs(spark, data_dir).income_rows(), "periodo", income.YEARS
    )


def strip_label_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the municipality prefix from each crime line's label."""
    return Inputs(spark, data_dir).crime_labels()


def clean_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw session ID with its cleaned value."""
    log = Inputs(spark, data_dir).contact_log()
    return log.select(
        "row_id", "sessionid", text.clean_session_id("sessionid").alias("session_id")
    )


def split_code_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each municipality label into its code and name."""
    code, name = places.split_code_name("municipios")
    rows = Inputs(spark, data_dir).income_rows()
    return rows.select("row_id", "municipios", code.alias("cp"), name.alias("name"))


def extract_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the code from each district label."""
    rows = Inputs(spark, data_dir).income_rows().select("row_id", "distritos")
    return rows.withColumn("distrito", places.extract_district("distritos"))


def extract_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the code from each section label."""
    rows = Inputs(spark, data_dir).income_rows().select("row_id", "secciones")
    return rows.withColumn("seccion", places.extract_section("secciones"))


def nullify_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace income totals that contain only dots with null."""
    rows = Inputs(spark, data_dir).income_rows()
    return rows.select("row_id", numbers.nullify_placeholders("total").alias("total"))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw income total with its parsed numeric value."""
    rows = Inputs(spark, data_dir).income_rows()
    return rows.select("row_id", "total", numbers.parse_number("total").alias("amount"))


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact log postal code with its normalized join key."""
    log = Inputs(spark, data_dir).contact_log()
    return log.select("row_id", "cp", text.normalize_key("cp").alias("join_key"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by caller, postal code and answer, keeping the lowest row ID."""
    log = Inputs(spark, data_dir).contact_log().select("row_id", *contacts.ANSWER_KEY)
    return distinct.dedupe_by_key(log, contacts.ANSWER_KEY, ["row_id"])


def count_distinct_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct callers per postal code."""
    log = Inputs(spark, data_dir).contact_log()
    return distinct.count_distinct_by(log, ["cp"], "dni", "total_dnis")


def pivot_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot distinct caller counts by standard answer, for postal codes that have an answer."""
    log = Inputs(spark, data_dir).contact_log()
    return distinct.pivot_distinct(
        log, "cp", "funnel_q", "dni", contacts.STANDARD_ANSWERS
    )


def join_totals_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the caller totals per postal code to the pivoted counts per answer."""
    totals = count_distinct_by(spark, data_dir)
    pivot = pivot_distinct(spark, data_dir)
    return distinct.join_totals_pivot(totals, pivot, "cp")


def median_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median amount per municipality, postal code and year before imputation."""
    return medians.median_by(
        _load_amounts(spark, data_dir), income.AREA_YEAR_KEY, "amount", "median_amount"
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts using only the median per municipality name and year."""
    amounts = _load_amounts(spark, data_dir)
    return impute.impute_group_median(
        amounts, income.NAME_YEAR_KEY, "amount", "total_imputed"
    )


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts using only the global median."""
    return impute.impute_global_median(_load_amounts(spark, data_dir), "amount")


def join_on_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the income summary keys to the crime lines on municipality name."""
    data = Inputs(spark, data_dir)
    return joins.join_on_name(
        data.summary_keys(), data.crime_labels(), "municipios", "municipio"
    )


def enrich_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each income summary key to the caller counts for every variant of its postal code."""
    caller_counts = count_distinct_by(spark, data_dir).withColumn(
        "contact_cp", F.col("cp")
    )
    return joins.enrich_by_code(
        Inputs(spark, data_dir).summary_keys(), caller_counts, "cp"
    )


def _load_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = income.parse_income(Inputs(spark, data_dir).income_rows())
    return materialize(rows.select("row_id", *income.AREA_YEAR_KEY, "amount"))


def _scan(
    scan_fn: Callable[..., DataFrame], data: Inputs, source: str, fmt: TextFormat | str
) -> DataFrame:
    """Scan a source's files, quarantining and logging unreadable input."""
    quarantine = partial(write_quarantine, path=f"{data.output()}/{source}_quarantine")
    return scan_fn(data.spark, data.unpacked(source), fmt, on_bad=quarantine)
