"""Row-level cleaning results for each source, for tracing individual records."""

from pyspark.sql import DataFrame, SparkSession

from comarca.functions.text import clean_session_id
from comarca.plans import contacts, crime, income, repairs
from comarca.queries.inputs import Inputs


def clean_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip wrapper characters and padding from each contact row's session ID."""
    log = Inputs(spark, data_dir).contact_log()
    return log.select("row_id", clean_session_id("sessionid").alias("session_id"))


def dedupe_contact_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the contact log by caller, postal code and answer, keeping the first row."""
    return contacts.dedupe_answers(Inputs(spark, data_dir).contact_log().drop("spare"))


def parse_income_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each income row's postal code, municipality name, district code and section code."""
    rows = income.parse_income(Inputs(spark, data_dir).income_rows())
    return rows.select("row_id", "cp", "municipios", "distrito", "seccion")


def parse_income_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each income amount in both plain and Spanish number formats."""
    rows = income.classify_amounts(Inputs(spark, data_dir).income_rows())
    return rows.select("row_id", "amount", "amount_spanish", "status")


def impute_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing income amounts for the crime report years and record each value's origin."""
    rows = income.impute_rows(Inputs(spark, data_dir).income_rows())
    return rows.select(
        "row_id", "cp", "municipios", "periodo", "amount", "total_imputed", "origin"
    )


def repair_income_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each income amount in the format (plain or Spanish) that fits its municipality."""
    return repairs.repair_amounts(Inputs(spark, data_dir).income_rows())


def trim_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with the report section it belongs to."""
    lines = crime.trim_report_lines(Inputs(spark, data_dir).crime_lines())
    return lines.select("report_id", "line_no", "line_kind", "body_no", "line_text")
