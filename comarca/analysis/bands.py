"""Crime and housing comparisons across income bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.operators.distinct import count_distinct_by
from comarca.operators.medians import median_by
from comarca.operators.ordered import with_ntile
from comarca.operators.skew import broadcast_if_small
from comarca.plans.contacts import DWELLING_TYPES
from comarca.storage.scratch import materialize


def compute_crime_by_income_decile(panel: DataFrame) -> DataFrame:
    """Compute crime rates per year and municipal income decile, with decile 1 the poorest."""
    group_keys = ["periodo", "decile"]
    areas = materialize(
        with_ntile(
            _filter_areas_with_income_and_crime(panel),
            ["periodo"],
            ["income", "municipio"],
            10,
            "decile",
        )
    )
    area_count, *crime_aggs = _crime_aggregates()
    income_bounds = F.min("income").alias("min_income"), F.max("income").alias(
        "max_income"
    )
    totals = areas.groupBy(*group_keys).agg(area_count, *income_bounds, *crime_aggs)
    return totals.join(
        median_by(areas, group_keys, "crime_rate", "median_rate"), group_keys
    )


def compute_crime_by_income_band_and_dwelling(
    panel: DataFrame, profile: DataFrame
) -> DataFrame:
    """Compute crime rates per year, income band and most common dwelling type.

    Subtotal rows are labelled `all`.
    """
    areas = _filter_areas_with_income_and_crime(panel)
    medians = broadcast_if_small(median_by(areas, ["periodo"], "income"))
    max_count = F.greatest(*DWELLING_TYPES)
    top_dwelling = F.coalesce(
        *(F.when(F.col(name) == max_count, name) for name in DWELLING_TYPES)
    )
    dwellings = profile.filter(max_count > 0).select(
        "cp", top_dwelling.alias("dwelling")
    )
    banded = (
        areas.join(medians, "periodo")
        .join(dwellings, "cp", "left")
        .fillna({"dwelling": "unknown"})
        .withColumn("income_band", F.expr("if(income > median, 'high', 'low')"))
    )
    grouping_sets = [[], ["income_band"], ["dwelling"], ["income_band", "dwelling"]]
    return (
        banded.groupingSets(
            [["periodo", *s] for s in grouping_sets], "periodo", *grouping_sets[-1]
        )
        .agg(*_crime_aggregates())
        .fillna("all", subset=grouping_sets[-1])
    )


def compute_answer_shares_by_quintile(
    summary: DataFrame, log: DataFrame, year: int = 2020
) -> DataFrame:
    """Compute the share of callers who gave each answer, per income quintile of postal codes.

    A caller is identified by (`dni`, `cp`), so distinct counts are taken per postal code and then
    summed.
    """
    incomes = materialize(
        summary.filter(F.col("periodo") == year).filter(all_not_null("total_imputed"))
    )
    income_by_code = materialize(
        median_by(incomes, ["periodo", "cp"], "total_imputed", "income")
    )
    quintiles = with_ntile(income_by_code, ["periodo"], ["income", "cp"], 5, "quintile")
    answers = log.filter("dni IS NOT NULL").withColumnRenamed("funnel_q", "answer")

    def count_callers(alias: str, *keys: str) -> DataFrame:
        per_code = count_distinct_by(answers, ["cp", *keys], "dni", alias).join(
            quintiles, "cp"
        )
        return per_code.groupBy("quintile", *keys).agg(F.sum(alias).alias(alias))

    return (
        count_callers("answer_callers", "answer")
        .join(count_callers("callers"), "quintile")
        .selectExpr(
            "quintile",
            "answer",
            "callers",
            "answer_callers",
            "answer_callers / callers AS share",
        )
    )


def _filter_areas_with_income_and_crime(panel: DataFrame) -> DataFrame:
    return materialize(panel.filter(all_not_null("income", "crime_rate")))


def _crime_aggregates() -> list[Column]:
    return [
        F.count("*").alias("areas"),
        F.sum("crimes").alias("crimes"),
        F.sum("sections").alias("sections"),
        (F.sum("crimes") / F.sum("sections")).alias("pooled_rate"),
    ]
