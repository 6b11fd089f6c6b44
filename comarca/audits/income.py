"""Audits of the income summary: imputation, mixed geographic levels and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.medians import median_by
from comarca.operators.skew import estimate_group_sizes, salted_join
from comarca.plans.income import (
    AREA_YEAR_KEY,
    NAME_YEAR_KEY,
    select_coded_rows,
    summarise_coded_rows,
)
from comarca.storage.scratch import materialize

_LEVELS = ("municipality", "district", "section")


def compute_imputation_shares(raw: DataFrame) -> DataFrame:
    """Report observed and imputed row counts per area and year, and the observed-only median."""
    rows = materialize(select_coded_rows(raw, "amount"))
    counts = rows.groupBy(*AREA_YEAR_KEY).agg(
        F.count("amount").alias("observed_rows"),
        F.expr("count_if(amount IS NULL) AS gaps"),
    )
    imputation_groups = counts.groupBy(*NAME_YEAR_KEY).agg(
        F.expr("max(observed_rows) > 0 AS has_median")
    )
    return (
        summarise_coded_rows(rows)
        .join(
            median_by(rows, AREA_YEAR_KEY, "amount", "observed_median"), AREA_YEAR_KEY
        )
        .join(counts, AREA_YEAR_KEY)
        .join(imputation_groups, NAME_YEAR_KEY)
        .selectExpr(
            *AREA_YEAR_KEY,
            "observed_rows",
            "if(has_median, gaps, 0) AS group_rows",
            "if(has_median, 0, gaps) AS overall_rows",
            "gaps / (gaps + observed_rows) AS imputed_share",
            "observed_median",
            "total_imputed",
        )
    )


def compare_level_medians(raw: DataFrame) -> DataFrame:
    """Compare the summary, which mixes geographic levels, with each level's unimputed median."""
    level = (
        F.when(F.col("secciones").isNotNull(), "section")
        .when(F.col("distritos").isNotNull(), "district")
        .otherwise("municipality")
    )
    rows = materialize(
        select_coded_rows(raw.withColumn("level", level), "level", "amount")
    )
    medians = (
        median_by(rows, [*AREA_YEAR_KEY, "level"], "amount")
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            *(
                F.expr(f"max(if(level = '{n}', median, NULL)) AS {n}_median")
                for n in _LEVELS
            )
        )
    )
    return summarise_coded_rows(rows).join(medians, AREA_YEAR_KEY)


def find_outliers(
    raw: DataFrame, min_group_size: int = 5, max_deviations: float = 5.0
) -> DataFrame:
    """Find outlier amounts per area and year using the median absolute deviation (MAD).

    An outlier lies more than `max_deviations` MADs from its group's median. Groups with fewer than
    `min_group_size` amounts or a MAD of zero are skipped.
    """
    rows = materialize(select_coded_rows(raw, "row_id", "amount", years=None).dropna())
    eligible_groups = (
        rows.groupBy(*AREA_YEAR_KEY).count().filter(F.col("count") >= min_group_size)
    )
    max_group_size = estimate_group_sizes(rows, AREA_YEAR_KEY).largest
    medians = median_by(
        rows, AREA_YEAR_KEY, "amount", "group_median", largest=max_group_size
    )
    medians = medians.join(eligible_groups, AREA_YEAR_KEY, "semi")
    rows = materialize(
        salted_join(rows, medians, AREA_YEAR_KEY, largest=max_group_size)
    )
    deviation = F.abs(F.col("amount") - F.col("group_median"))
    group_mads = median_by(
        rows, AREA_YEAR_KEY, deviation, "group_mad", largest=max_group_size
    )
    return (
        salted_join(
            rows,
            group_mads.filter("group_mad > 0"),
            AREA_YEAR_KEY,
            largest=max_group_size,
        )
        .filter(deviation > max_deviations * F.col("group_mad"))
        .select("row_id", *AREA_YEAR_KEY, "amount", "group_median", "group_mad")
    )
