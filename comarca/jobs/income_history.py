"""Version history (SCD Type 2) of income figures, for reproducible point-in-time analysis.

A publication that repeats the previous total creates no version, unless a late-arriving revision
falls between the two. All publications are therefore stored, and versions are derived from them.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.jobs.income_updates import FIGURE_KEY, build_initial_figures
from comarca.operators.ordered import split_into_blocks, running_maxima, running_sums
from comarca.operators.skew import has_large_group
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import materialize, cleanup_intermediates

_PUBLICATION_COLUMNS = [*FIGURE_KEY, "total", "revision_id", "published_at"]


def get_history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `income_history` table: each figure's versions and their validity intervals.

    A null `valid_from` means no lower bound. `valid_to` is exclusive, and null for the current
    version.
    """
    return KeyedTable(spark, f"{output}/income_history", FIGURE_KEY)


@cleanup_intermediates()
def initialize_history(raw: DataFrame, output: str) -> KeyedTable:
    """Initialize the history with one version per figure in the landed rows."""
    spark = raw.sparkSession
    publications = _get_publications_table(spark, output)
    publications.replace(build_initial_figures(raw, publications))
    history = get_history_table(spark, output)
    return history.replace(
        _build_versions(history, publications.read()), shows=publications.version()
    )


@cleanup_intermediates()
def merge_revisions(revisions: DataFrame, output: str) -> KeyedTable:
    """Merge revisions into the history. Idempotent and order-independent.

    Ties on publication time are broken by the highest revision id. Only the buckets containing
    revised figures are read and written.
    """
    spark = revisions.sparkSession
    publications = _get_publications_table(spark, output)
    history = get_history_table(spark, output)
    publications.merge(revisions.select(_PUBLICATION_COLUMNS), F.struct("revision_id"))
    return history.catch_up(publications, partial(_build_versions, history))


def get_figures_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each figure's version valid at `as_of`, excluding figures first published later."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    return history.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def _get_publications_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/income_publications",
        [*FIGURE_KEY, "published_at"],
        FIGURE_KEY,
    )


def _build_versions(history: KeyedTable, publications: DataFrame) -> DataFrame:
    """Derive versions from publications, reusing the shuffle needed to write `history`."""
    if has_large_group(publications, FIGURE_KEY):
        return _build_versions_for_skewed_keys(publications)
    partitioned_df, partition_cols = history.arrange(publications)
    window = Window.partitionBy(partition_cols).orderBy("published_at")
    with_previous = partitioned_df.withColumn(
        "last", F.lag(F.struct("total")).over(window)
    )
    return with_previous.filter("last IS NULL OR NOT total <=> last.total").select(
        *partition_cols,
        F.row_number().over(window).cast("long").alias("version_no"),
        "total",
        "revision_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(window).alias("valid_to"),
    )


def _build_versions_for_skewed_keys(publications: DataFrame) -> DataFrame:
    """Derive versions when a figure has too many publications for a single task."""
    oldest_first = split_into_blocks(publications, FIGURE_KEY, ["published_at"])
    with_previous = running_maxima(
        *oldest_first, last=F.struct("published_at", "total")
    )
    changes = with_previous.filter(
        "last_before IS NULL OR NOT total <=> last_before.total"
    )
    age = F.expr(
        "struct(published_at IS NULL AS undated, -unix_micros(published_at) AS micros)"
    )
    changes = materialize(changes.select(*_PUBLICATION_COLUMNS, age.alias("age")))

    changes, newest_first = split_into_blocks(changes, FIGURE_KEY, ["age"])
    with_counts = running_sums(changes, newest_first, versions=F.lit(1))
    return running_maxima(
        with_counts, newest_first, next=F.struct("age", "published_at")
    ).selectExpr(
        *FIGURE_KEY,
        "versions_total - versions_before AS version_no",
        "total",
        "revision_id",
        "published_at AS valid_from",
        "next_before.published_at AS valid_to",
    )
