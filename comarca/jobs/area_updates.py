"""Incrementally update the enriched areas table from income, crime and contact changes."""

from pyspark.sql import DataFrame, SparkSession

from comarca.jobs import contact_updates, crime_updates, income_updates
from comarca.jobs.publish import write_quarantine
from comarca.operators.changes import diff_tables
from comarca.plans import areas, crime
from comarca.session import run_concurrently
from comarca.sources.records import Records
from comarca.sources.reports import Reports
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import materialize, cleanup_intermediates

ROW_KEY = ["municipios", "cp", "periodo", "report_id", "line_no", "contact_cp"]


def get_areas_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `current_enriched_areas` table, which includes every measure and answer found."""
    return KeyedTable(
        spark, f"{output}/current_enriched_areas", ROW_KEY, ["municipios", "cp"]
    )


@cleanup_intermediates()
def initialize_areas(
    income_rows: DataFrame, reports: Reports, log: DataFrame, output: str
) -> KeyedTable:
    """Initialize the source tables and the enriched areas table from landed historical data."""
    summary, crime_df, profile, _ = run_concurrently(
        log.sparkSession,
        lambda: income_updates.initialize_summary(
            income_updates.initialize_figures(income_rows, output).read(), output
        ),
        lambda: crime.crime_table(reports),
        lambda: contact_updates.initialize_contact_tables(log, output),
        lambda: write_quarantine(reports.quarantine(), f"{output}/crime_quarantine"),
    )
    return get_areas_table(log.sparkSession, output).replace(
        _join_sources(summary, crime_df, profile)
    )


@cleanup_intermediates()
def refresh_areas(
    reports: Reports,
    revisions: DataFrame,
    editions: Reports,
    delivery: Records,
    output: str,
) -> KeyedTable:
    """Merge changes from all three sources, then update the enriched areas table in one commit.

    `reports` are the landed reports whose counts `editions` correct. One revision can change the
    fallback value of every area, so the join is fully recomputed; only changed rows are written.
    """
    spark, delivery = revisions.sparkSession, delivery.materialized()
    _, counts, profile, _ = run_concurrently(
        spark,
        lambda: income_updates.refresh_summary(
            income_updates.apply_revisions(revisions, output).read(), output
        ),
        lambda: crime_updates.merge_editions(editions, output),
        lambda: contact_updates.merge_contact_batch(delivery.accepted(), output),
        lambda: contact_updates.get_quarantine_table(spark, output).upsert(
            delivery.quarantine()
        ),
    )
    crime_df = crime.corrected_crime_table(reports, counts.read())
    updated_df = _join_sources(
        income_updates.get_summary_table(spark, output), crime_df, profile
    )

    table = get_areas_table(spark, output)
    existing_df = table.read()
    if existing_df.columns != updated_df.columns:
        return table.replace(updated_df)
    changes = materialize(
        diff_tables(existing_df, updated_df, ROW_KEY).filter("outcome <> 'kept'")
    )
    deleted = changes.filter("outcome = 'deleted'").select("row.*")
    return table.upsert(
        changes.filter("outcome <> 'deleted'").select("row.*"), deleted, copy=False
    )


def _join_sources(
    summary: KeyedTable, crime_df: DataFrame, profile: KeyedTable
) -> DataFrame:
    return areas.build_enriched_areas(
        summary.read(), crime_df, profile.read().drop("new_dnis")
    )
