"""Incrementally update the income figures and their summary tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.columns import collect_pivot_values
from comarca.plans import income
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import materialize, cleanup_intermediates
from comarca.storage.tables import PartitionedTable

logger = logging.getLogger(__name__)

# A figure is identified by its raw labels and its year.
FIGURE_KEY = ["municipios", "distritos", "secciones", "periodo"]


def revision_precedence() -> Column:
    """Return the merge precedence: latest publication, then highest id. Null dates rank lowest."""
    return F.struct("published_at", "revision_id")


def get_figures_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `income_figures` table: one row per figure, with the revision that set its total."""
    return KeyedTable(spark, f"{output}/income_figures", FIGURE_KEY)


def get_summary_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `revised_income_summary` table, which aggregates the income figures."""
    return KeyedTable(spark, f"{output}/revised_income_summary", income.AREA_YEAR_KEY)


def build_initial_figures(raw: DataFrame, table: KeyedTable) -> DataFrame:
    """Build the initial rows for `table`, deduplicating to the first landed row per figure."""
    deduplicated = table.one_per_key(
        raw.select("row_id", *FIGURE_KEY, "total"), ["row_id"]
    ).drop("row_id")
    return deduplicated.selectExpr(
        "*", "bigint(NULL) AS revision_id", "timestamp(NULL) AS published_at"
    )


def initialize_figures(raw: DataFrame, output: str) -> KeyedTable:
    """Initialize the figures table from the landed rows."""
    table = get_figures_table(raw.sparkSession, output)
    return table.replace(
        build_initial_figures(raw, table).withColumn("outcome", F.lit("kept"))
    )


def apply_revisions(revisions: DataFrame, output: str) -> KeyedTable:
    """Merge revisions into the figures table, writing only the figures that change.

    Each row records the revision that set it, so older or duplicate revisions have no effect.
    """
    outcome = F.expr("if(stored.outcome IN ('kept', 'updated'), 'updated', 'inserted')")
    updates = revisions.select(*FIGURE_KEY, "total", "revision_id", "published_at")
    table = get_figures_table(revisions.sparkSession, output)
    return table.merge(updates, revision_precedence(), outcome=outcome)


def initialize_summary(figures: DataFrame, output: str) -> KeyedTable:
    """Initialize the summary table from the given figures."""
    return get_summary_table(figures.sparkSession, output).replace(
        income.income_summary(figures)
    )


def refresh_summary(figures: DataFrame, output: str) -> DataFrame:
    """Refresh the summary table from `figures` and return each row's old and new total.

    One revision can change the global fallback value, so all medians are recomputed. Only changed
    rows are written.
    """
    table = get_summary_table(figures.sparkSession, output)
    existing_df = table.read().selectExpr(
        *income.AREA_YEAR_KEY, "total_imputed AS old_total", "true AS stored"
    )
    comparison = materialize(
        income.income_summary(figures).join(existing_df, income.AREA_YEAR_KEY, "left")
    )
    changes = comparison.filter("stored IS NULL OR NOT old_total <=> total_imputed")
    table.upsert(changes.select(*income.AREA_YEAR_KEY, "total_imputed"))
    # These counts are not stored, so they trigger a scan only if the caller evaluates the result.
    revised = income.select_coded_rows(figures.filter("revision_id IS NOT NULL"))
    counts = revised.groupBy(*income.AREA_YEAR_KEY).count()
    return comparison.join(counts, income.AREA_YEAR_KEY, "left").selectExpr(
        *income.AREA_YEAR_KEY,
        "old_total",
        "total_imputed AS new_total",
        "coalesce(count, 0) AS revised_figures",
    )


@cleanup_intermediates()
def backfill_years(
    raw: DataFrame, output: str, rebuild: Sequence[int] = ()
) -> PartitionedTable:
    """Backfill the missing years of `yearly_income_summary` and overwrite those in `rebuild`.

    The source is read once and materialized, partitioned by year. Each year is then committed
    separately, so an interrupted backfill resumes with the years that are still missing.
    """
    table = PartitionedTable(
        raw.sparkSession, f"{output}/yearly_income_summary", "periodo"
    )
    pending_years = sorted(
        set(collect_pivot_values(raw, "periodo")) - table.parts() | set(rebuild)
    )
    coded_df = materialize(
        income.select_coded_rows(raw, "amount", years=pending_years),
        partition_by="periodo",
    )
    for year in pending_years:
        logger.info("summarising income for %d", year)
        table.replace_parts(
            income.summarise_coded_rows(coded_df.filter(F.col("periodo") == year)),
            [year],
        )
    return (
        table
        if table.exists()
        else table.replace(income.summarise_coded_rows(coded_df))
    )
