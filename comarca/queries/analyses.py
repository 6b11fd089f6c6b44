"""Exact and approximate descriptive analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.analysis import (
    bands,
    contacts,
    correlations,
    crime,
    estimates,
    income,
    linking,
)
from comarca.plans.crime import current_counts
from comarca.plans.income import income_summary, yearly_income_summary
from comarca.queries.inputs import Inputs
from comarca.sources.reports import Reports
from comarca.storage.scratch import materialize
from comarca.storage.tables import Table


def income_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between household income and the rate of each crime type."""
    data = Inputs(spark, data_dir)
    counts = materialize(data.crime_counts())
    return correlations.income_crime_correlation(
        data.income_crime_panel(counts), counts
    )


def property_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each property characteristic and the burglary rate."""
    return correlations.property_crime_correlation(
        *Inputs(spark, data_dir).panel_and_profile()
    )


def correlation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the income-crime rate correlation with a 95% bootstrap confidence interval."""
    return correlations.bootstrap_interval(Inputs(spark, data_dir).income_crime_panel())


def crime_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crime rates by municipality income decile, from lowest to highest income."""
    return bands.compute_crime_by_income_decile(
        Inputs(spark, data_dir).income_crime_panel()
    )


def crime_by_income_and_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crime rates by income band and most common dwelling type, with subtotals."""
    return bands.compute_crime_by_income_band_and_dwelling(
        *Inputs(spark, data_dir).panel_and_profile()
    )


def answers_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each housing answer by postal code income quintile."""
    data = Inputs(spark, data_dir)
    return bands.compute_answer_shares_by_quintile(
        income_summary(data.income_rows()), data.contact_log()
    )


def crime_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in cases from 2019 to 2020 per municipality and crime type."""
    return crime.compute_year_over_year_change(Inputs(spark, data_dir).crime_counts())


def crime_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by case count for each crime type and year."""
    return crime.rank_top_municipalities(Inputs(spark, data_dir).crime_counts())


def crime_quarterly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly counts from the year-to-date counts of successive report editions."""
    reports = Reports(Inputs(spark, data_dir).documents("crime"))
    return crime.compute_quarterly_counts(current_counts(reports))


def income_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's year-over-year income change and overall rank."""
    return income.year_change(
        yearly_income_summary(Inputs(spark, data_dir).income_rows())
    )


def section_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of census section income per municipality and year."""
    return income.compute_section_gini(
        income.compute_section_incomes(Inputs(spark, data_dir).income_rows())
    )


def income_median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly median section income by district, municipality, province and country."""
    return income.rollup_median_income(Inputs(spark, data_dir).income_rows())


def callers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct callers per answer by postal code, province and country."""
    return contacts.rollup_distinct_callers(Inputs(spark, data_dir).contact_log())


def contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per call with its caller, timestamps and ordered answers."""
    calls = contacts.aggregate_calls(Inputs(spark, data_dir).contact_log())
    path_columns = {
        "answers": F.size("route"),
        "answer_path": F.array_join("route", ">"),
    }
    return calls.withColumns(path_columns).drop("route")


def questionnaire_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that follow each questionnaire path and show where they drop off."""
    return contacts.build_call_funnel(
        contacts.aggregate_calls(Inputs(spark, data_dir).contact_log())
    )


def answer_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between housing characteristics."""
    return contacts.mine_association_rules(Inputs(spark, data_dir).contact_log())


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers into households by shared phone lines."""
    return linking.assign_households(Inputs(spark, data_dir).contact_log())


def link_area_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked postal codes and municipality names into connected components."""
    return linking.resolve_linked_areas(Inputs(spark, data_dir).income_rows())


def approx_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers per postal code and answer."""
    return estimates.contact_profile(Inputs(spark, data_dir).contact_log())


def approx_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income summary using approximate medians."""
    return estimates.income_summary(Inputs(spark, data_dir).income_rows())


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate national quantiles of section income per year."""
    return estimates.estimate_income_quantiles(Inputs(spark, data_dir).income_rows())


def approx_rolling_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate callers per province over the trailing year from stored monthly sketches."""
    data = Inputs(spark, data_dir)
    sketches = Table(spark, f"{data.output()}/monthly_caller_sketches")
    sketches.replace(estimates.build_monthly_sketches(data.contact_log()))
    return estimates.estimate_rolling_callers(sketches.read())
