"""Crime trends and municipality rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.operators.skew import salted_join
from comarca.storage.scratch import materialize

# Periods covered by the four quarterly reports. Their counts are cumulative from January.
YEAR_TO_DATE_PERIODS = [
    "Enero-marzo",
    "Enero-junio",
    "Enero-septiembre",
    "Enero-diciembre",
]


def compute_year_over_year_change(
    counts: DataFrame, base_year: int = 2019, target_year: int = 2020
) -> DataFrame:
    """Compute the change in cases between two years per municipality and crime type.

    `overall_ratio` is the ratio across all municipalities that have data for both years.
    """
    year_cols = [f"cases_{year}" for year in (base_year, target_year)]
    pivoted = materialize(
        counts.filter(F.col("periodo").isin(base_year, target_year))
        .groupBy("municipio", "crime_type")
        .agg(
            *(
                F.expr(f"max(if(periodo = {y}, cases, NULL)) cases_{y}")
                for y in (base_year, target_year)
            )
        )
    )
    base_cases, target_cases = map(F.col, year_cols)
    overall_ratios = (
        pivoted.filter(all_not_null(*year_cols))
        .groupBy("crime_type")
        .agg(
            F.try_divide(F.sum(target_cases), F.sum(base_cases)).alias("overall_ratio")
        )
    )
    return salted_join(pivoted, overall_ratios, ["crime_type"], "left").select(
        *pivoted.columns,
        (target_cases - base_cases).alias("difference"),
        F.try_divide(target_cases, base_cases).alias("ratio"),
        "overall_ratio",
    )


def rank_top_municipalities(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top municipalities by cases per crime type and year, with their share of cases.

    Spark applies the rank limit in each task before the shuffle, so the window receives only a few
    rows per task.
    """
    counts = materialize(counts.filter("cases > 0"))
    group_keys = ["crime_type", "periodo"]
    window = Window.partitionBy(*group_keys).orderBy(F.desc("cases"), "municipio")
    top = counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("cases").alias("all_cases"))
    return top.join(totals, group_keys).selectExpr(
        *group_keys, "place", "municipio", "cases", "cases / all_cases AS share"
    )


def compute_quarterly_counts(ytd_counts: DataFrame) -> DataFrame:
    """Derive quarterly cases from year-to-date counts; null if the previous quarter is missing."""
    series_keys = ["municipio", "crime_type", "periodo"]
    quarter = F.array_position(F.lit(YEAR_TO_DATE_PERIODS), F.col("span")).cast("int")
    prev_quarter_window = (
        Window.partitionBy(*series_keys).orderBy("quarter_no").rangeBetween(-1, -1)
    )
    prev_ytd = F.when(F.col("quarter_no") == 1, 0).otherwise(
        F.max("cases").over(prev_quarter_window)
    )
    return (
        ytd_counts.withColumn("quarter_no", quarter)
        .filter("quarter_no > 0")
        .select(
            *series_keys,
            "quarter_no",
            F.col("cases").alias("year_to_date"),
            (F.col("cases") - prev_ytd).alias("quarter_cases"),
        )
    )
