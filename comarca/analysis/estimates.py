"""Approximate distinct counts and quantiles, computed cheaply from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.functions.dates import utc_date
from comarca.functions.places import parse_postal_code, extract_province
from comarca.operators.skew import salted_join
from comarca.plans.income import (
    AREA_YEAR_KEY,
    NAME_YEAR_KEY,
    select_coded_rows,
    parse_income,
)
from comarca.storage.scratch import materialize

# 2**14 registers: a standard error of 0.8% in at most 16 KB, and far less at low cardinality.
_HLL_LG_CONFIG_K = 14
PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def contact_profile(log: DataFrame) -> DataFrame:
    """Estimate distinct callers per postal code and answer, and per postal code overall."""
    sketches = (
        log.filter("cp IS NOT NULL").groupBy("cp", "funnel_q").agg(_person_sketch())
    )
    # Also emit each sketch under a null answer, whose union gives the total for the postal code.
    counts = materialize(
        sketches.withColumn("answer", F.explode(F.array("funnel_q", F.lit(None))))
        .groupBy("cp", "answer")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("dnis"))
    )
    totals = counts.filter("answer IS NULL").selectExpr("cp", "dnis AS total_dnis")
    return counts.filter("answer IS NOT NULL").join(totals, "cp")


def build_monthly_sketches(log: DataFrame) -> DataFrame:
    """Build one HLL `sketch` of callers per province and UTC month, to be persisted."""
    rows = log.select(
        extract_province(parse_postal_code("cp")).alias("province"),
        F.trunc(utc_date("answered_at"), "month").alias("month_start"),
        "dni",
    )
    return rows.dropna().groupBy("province", "month_start").agg(_person_sketch())


def estimate_rolling_callers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct callers per month and over the trailing `months`, using only sketches."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy("province", F.add_months("month_start", "age").alias("month_start"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS month_dnis"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("year_dnis"),
        )
        .filter("month_dnis IS NOT NULL")
    )


def income_summary(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Build the income summary with approximate medians (relative rank error <= 1 / `accuracy`)."""
    approx_median = F.percentile_approx("amount", 0.5, accuracy)
    rows = materialize(select_coded_rows(raw, "row_id", "amount"))
    observed = rows.filter("amount IS NOT NULL")
    group_medians = observed.groupBy(*NAME_YEAR_KEY).agg(approx_median.alias("amount"))
    imputed = salted_join(
        rows.filter("amount IS NULL").drop("amount"),
        group_medians,
        NAME_YEAR_KEY,
        "left",
    )
    combined = observed.unionByName(materialize(imputed))
    summary = combined.groupBy(*AREA_YEAR_KEY).agg(approx_median.alias("total_imputed"))
    global_median = combined.agg(approx_median).scalar()
    return summary.withColumn(
        "total_imputed", F.coalesce("total_imputed", global_median)
    )


def estimate_income_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate section income percentiles per year; `figures` is the exact non-null count."""
    probabilities = [percent / 100 for percent in percentiles]
    return (
        parse_income(raw)
        .filter(all_not_null("periodo", "secciones"))
        .groupBy("periodo")
        .agg(
            F.count("amount").alias("figures"),
            F.percentile_approx("amount", probabilities, accuracy).alias("income"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("periodo", "figures", F.inline(F.arrays_zip("pct", "income")))
        .select("periodo", "pct", "figures", "income")
    )


def _person_sketch() -> Column:
    # Hash the ID first because the HLL sketch ignores empty strings.
    dni_hash = F.when(F.col("dni").isNotNull(), F.xxhash64("dni"))
    return F.hll_sketch_agg(dni_hash, _HLL_LG_CONFIG_K).alias("sketch")
