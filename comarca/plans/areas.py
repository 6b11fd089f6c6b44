"""Joins of the three sources into the enriched table and the analysis panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import strip
from comarca.operators.columns import dedupe_names
from comarca.operators.distinct import count_distinct_by, dedupe_by_key
from comarca.operators.joins import enrich_by_code, join_on_name
from comarca.plans.crime import BURGLARIES, TOTAL
from comarca.plans.income import parse_income

MUNICIPALITY_YEAR_KEY = ["municipio", "periodo"]
# Maps each housing share column of the panel to the answer it counts.
HOUSING_SHARES = {
    "chalet_share": "Chalet",
    "rent_share": "Alquiler",
    "alarm_share": "Alarma",
}

# An answer or measure name may collide with another column; the later one gets a numeric suffix.
_SUFFIXES = ("", "_2")


def merge_income_crime(summary: DataFrame, crime: DataFrame) -> DataFrame:
    """Inner join the income summary to the crime lines on the stripped municipality name.

    Unmatched rows are dropped, which removes region totals. The year is not part of the join key:
    each income year gets the crime columns of all years.
    """
    return join_on_name(summary, crime, "municipios", "municipio", _SUFFIXES)


def merge_contacts(areas: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join all profile rows on the stripped postal code, keeping the raw code as `contact_cp`.

    Areas without callers are kept, with nulls rather than zeros.
    """
    with_raw_code = profile.select("cp", "*").toDF(
        *dedupe_names(["contact_cp", *profile.columns])
    )
    return enrich_by_code(areas, with_raw_code, "cp", _SUFFIXES)


def build_enriched_areas(
    summary: DataFrame, crime: DataFrame, profile: DataFrame
) -> DataFrame:
    """Enrich income per municipality and year with crime counts and the contact profile."""
    return merge_contacts(merge_income_crime(summary, crime), profile)


def section_counts(raw_income: DataFrame) -> DataFrame:
    """Count the distinct census `sections` per name and code, as a proxy for population."""
    return count_distinct_by(
        parse_income(raw_income), ["municipios", "cp"], "seccion", "sections"
    )


def yearly_crimes(counts: DataFrame) -> DataFrame:
    """Return total `crimes` and home `burglaries` for each municipality and year with a total."""
    crime_type = F.col("crime_type")
    cases = F.col("cases")
    return (
        counts.filter(crime_type.isin(TOTAL, BURGLARIES))
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            F.max(F.when(crime_type == TOTAL, cases)).alias("crimes"),
            F.max(F.when(crime_type == BURGLARIES, cases)).alias("burglaries"),
        )
        .filter("crimes IS NOT NULL")
    )


def income_crime_panel(
    summary: DataFrame, sections: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Return one row per municipality and year with its income and that year's crimes.

    Unlike the enriched table, the panel never double counts: municipalities that share a name are
    deduplicated, keeping the first by raw name and code.
    """
    incomes = dedupe_by_key(
        summary.withColumn("municipio", strip("municipios")),
        MUNICIPALITY_YEAR_KEY,
        ["municipios", "cp"],
    )
    return (
        incomes.join(crimes, MUNICIPALITY_YEAR_KEY)
        .join(sections, ["municipios", "cp"], "left")
        .selectExpr(
            *MUNICIPALITY_YEAR_KEY,
            "cp",
            "total_imputed AS income",
            "coalesce(sections, 0) AS sections",
            "crimes",
            "burglaries",
            "try_divide(crimes, sections) AS crime_rate",
        )
    )


def with_answer_shares(
    panel: DataFrame, profile: DataFrame, shares: dict[str, str]
) -> DataFrame:
    """Add the number of `callers` per postal code and the share who gave each answer in `shares`."""
    share_cols = [
        F.try_divide(answer, "total_dnis").alias(name)
        for name, answer in shares.items()
    ]
    shares_by_code = profile.select(
        "cp", F.col("total_dnis").alias("callers"), *share_cols
    )
    return panel.join(shares_by_code, "cp", "left").select(
        *panel.columns, "callers", *shares
    )
