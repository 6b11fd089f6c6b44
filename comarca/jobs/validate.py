"""Validate source files before they are loaded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.jobs.publish import publish
from comarca.operators.skew import salted_join
from comarca.plans import contacts, income
from comarca.session import run_concurrently
from comarca.sources.documents import Documents
from comarca.sources.records import Records
from comarca.sources.reports import Reports
from comarca.storage.scratch import materialize
from comarca.storage.tables import Table

_COUNT_COLUMNS = ("records", "short_records", "overlong_records")


def validate_source_files(
    contact_files: Documents,
    income_files: Documents,
    crime_files: Documents,
    output: str,
) -> Table:
    """Write `file_validation`: one row per file with its status, record counts and `copy_of`.

    Validation failures are reported rather than raised, so one bad file cannot mask the others.
    """
    results = run_concurrently(
        contact_files.heads.sparkSession,
        lambda: _validate_records(
            "contact", contacts.parse_exports(contact_files, optional=())
        ),
        lambda: _validate_records("income", income.parse_downloads(income_files)),
        lambda: _validate_reports("crime", Reports(crime_files)),
    )
    file_stats = materialize(reduce(DataFrame.unionByName, results))
    originals = file_stats.groupBy("source", "digest").agg(
        F.min("file_id").alias("original")
    )
    report = salted_join(file_stats, originals, ["source", "digest"]).selectExpr(
        "source",
        "file_id",
        "status",
        *_COUNT_COLUMNS,
        "nullif(original, file_id) AS copy_of",
    )
    return publish(report, f"{output}/file_validation")


def _validate_records(source: str, records: Records) -> DataFrame:
    return _count_malformed_records(
        source, records.rows.withColumn("overlong", F.col("status") == "overlong")
    )


def _validate_reports(source: str, reports: Reports) -> DataFrame:
    status = F.expr("coalesce(problem, if(reason IS NULL, 'ok', 'bad_header'))")
    return _count_malformed_records(
        source, reports.lines(with_heads=True, status=status)
    )


def _count_malformed_records(source: str, lines: DataFrame) -> DataFrame:
    """Count total, short and overlong records per file.

    The status and digest come from the header row (record 0). Counts are null for invalid files.
    """
    file_stats = lines.groupBy("file_id").agg(
        F.expr("max(struct(status, digest)) FILTER (WHERE record_no = 0) AS head"),
        F.max("record_no").alias("records"),
        F.count_if("short").alias("short_records"),
        F.count_if("overlong").alias("overlong_records"),
    )
    count_exprs = (
        f"if(head.status = 'ok', {name}, NULL) AS {name}" for name in _COUNT_COLUMNS
    )
    return file_stats.selectExpr(
        f"'{source}' AS source", "file_id", "head.*", *count_exprs
    )
