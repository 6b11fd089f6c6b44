"""Incrementally update crime counts and their totals from new editions and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca import settings
from comarca.operators.skew import estimate_group_sizes
from comarca.plans import crime
from comarca.session import run_concurrently
from comarca.sources.reports import Reports
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import cleanup_intermediates
from comarca.storage.tables import PartitionedTable, Table

_TOTALS_KEY = ["crime_type", "span", "periodo"]
# Pending counts are merged once they reach this fraction of the target table's row count.
_PENDING_MERGE_RATIO = 0.5


def get_editions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `crime_editions` table: the latest count per municipality, crime type and period."""
    return KeyedTable(
        spark, f"{output}/crime_editions", crime.EDITION_KEY, bucket_by=["municipio"]
    )


def get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of rejected reports, lines and cells from all merged deliveries."""
    return KeyedTable(spark, f"{output}/crime_editions_quarantine", ["file_id"])


def get_totals_table(spark: SparkSession, output: str) -> Table:
    """Return the `crime_totals` table: cases across all municipalities per crime type and period."""
    return Table(spark, f"{output}/crime_totals")


@cleanup_intermediates()
def merge_editions(reports: Reports, output: str, may_wait: bool = False) -> KeyedTable:
    """Merge delivered reports into the stored counts. Idempotent and order-independent.

    The table is in long format (one row per count), so new crime types need no schema change.

    A large batch touches every bucket. With `may_wait`, its counts are staged until enough have
    accumulated to justify a rewrite, which bounds write amplification to a small factor for any
    number of batches. Call `merge_pending_counts` after the last batch.
    """
    spark, reports = reports.heads.sparkSession, reports.materialized()
    run_concurrently(
        spark,
        lambda: _merge_counts(reports, output, may_wait),
        lambda: get_quarantine_table(spark, output).upsert(reports.quarantine()),
    )
    return get_editions_table(spark, output)


def merge_pending_counts(spark: SparkSession, output: str) -> KeyedTable:
    """Merge the counts staged by `merge_editions`, in this run or an interrupted one."""
    table = get_editions_table(spark, output)
    pending = _get_pending_table(spark, output)
    if pending.parts():
        table.merge(pending.read().drop("lot"), crime.edition_precedence())
        pending.replace(pending.read().limit(0))
    return table


def refresh_totals(spark: SparkSession, output: str) -> Table:
    """Refresh the totals incrementally, reading only the buckets whose counts have changed.

    Subtotals are stored per bucket and recomputed on change, so a correction can lower a total.
    """
    counts = get_editions_table(spark, output)
    subtotals = Table(spark, f"{output}/crime_subtotals")
    if stale_buckets := counts.changed_buckets(since=subtotals.fact("shows", 0)):
        bucket = counts.bucket_number().alias("bucket")
        sums = counts.read_buckets(stale_buckets).groupBy(bucket, *_TOTALS_KEY)
        sums = sums.agg(
            F.count("*").alias("municipalities"), F.sum("cases").alias("cases")
        )
        if subtotals.exists():
            sums = sums.union(
                subtotals.read().filter(~F.col("bucket").isin(stale_buckets))
            )
        subtotals.replace(sums, shows=counts.version())
    totals = get_totals_table(spark, output)
    if totals.fact("shows") == counts.version():
        return totals
    sums = (F.sum(name).alias(name) for name in ("municipalities", "cases"))
    return totals.replace(
        subtotals.read().groupBy(_TOTALS_KEY).agg(*sums), shows=counts.version()
    )


def _get_pending_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/crime_editions_waiting", "lot")


def _estimate_max_rows_per_key(reports: Reports) -> int | None:
    """Estimate an upper bound on rows per key, or return None if line counts cannot rule out skew.

    Each line reports a measure once, so no key has more rows than its municipality has lines.
    """
    max_lines = estimate_group_sizes(
        crime.municipality_rows(reports), ["municipio"]
    ).largest
    return (
        max_lines
        if max_lines <= settings.max_group_rows(reports.heads.sparkSession)
        else None
    )


def _merge_counts(reports: Reports, output: str, may_wait: bool) -> None:
    spark = reports.heads.sparkSession
    counts = crime.edition_counts(reports)
    table = get_editions_table(spark, output)
    pending = _get_pending_table(spark, output)
    if not (may_wait and table.exists()):
        table.merge(
            counts,
            crime.edition_precedence(),
            copy=False,
            largest=_estimate_max_rows_per_key(reports),
        )
        return
    batch_id = len(pending.parts())
    pending.replace_parts(counts.withColumn("lot", F.lit(batch_id)), [batch_id])
    if pending.read().count() >= _PENDING_MERGE_RATIO * table.read().count():
        merge_pending_counts(spark, output)
