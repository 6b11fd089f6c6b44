"""Census section income estimates based on each section's history and the overall trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.medians import median_by, global_median
from comarca.operators.polish import median_polish
from comarca.operators.skew import salted_join
from comarca.plans.income import NAME_YEAR_KEY, select_coded_rows
from comarca.storage.scratch import materialize

SECTION_KEY = ["cp", "municipios", "seccion"]
_AREA_KEY = ["cp", "municipios"]
# sinh overflows above this value.
_MAX_LOG_INCOME = 710.0


def fit_income_history(sections: DataFrame, num_iter: int = 5) -> DataFrame:
    """Return the `observed` income, if any, and the `fitted` income for every section and year."""
    polish = median_polish(sections, SECTION_KEY, "periodo", "income", F.log, num_iter)
    year_effects = F.explode(polish.column_effects).alias("periodo", "trend")
    return polish.rows.select("*", year_effects).selectExpr(
        *SECTION_KEY,
        "periodo",
        "cells[periodo] AS observed",
        "exp(effect + trend) AS fitted"
    )


def predict_section_incomes(raw_df: DataFrame, hold_out_every: int = 10) -> DataFrame:
    """Return every section row with a `predicted` income, fitted without the `held_out` rows.

    The model multiplies a section effect by a yearly trend, and is fitted by median polish to be
    robust to misparsed amounts. A section with no training rows falls back to the median effect of
    its municipality, then to the global median effect.
    """
    is_held_out = F.col("amount").isNotNull() & (F.col("row_id") % hold_out_every == 0)
    df = select_coded_rows(raw_df, "row_id", "seccion", "amount", years=None).filter(
        "seccion IS NOT NULL"
    )
    df = materialize(df.withColumn("held_out", is_held_out))
    medians_df = median_by(
        _training_rows(df), [*SECTION_KEY, "periodo"], "amount", "income"
    )
    # asinh behaves like a log transform, but accepts zero and negative amounts.
    polish = median_polish(
        medians_df, SECTION_KEY, "periodo", "income", F.asinh, sweeps=3
    )
    effects_df = materialize(polish.rows.drop("cells"))

    trend = F.coalesce(polish.column_effects[F.col("periodo")], F.lit(0.0))
    log_income = (
        F.coalesce("effect", "area_effect", global_median(effects_df, "effect")) + trend
    )
    predicted = F.sinh(
        F.signum(log_income) * F.least(F.abs(log_income), F.lit(_MAX_LOG_INCOME))
    )
    joined_df = salted_join(df, effects_df, SECTION_KEY, "left")
    joined_df = salted_join(
        joined_df,
        median_by(effects_df, _AREA_KEY, "effect", "area_effect"),
        _AREA_KEY,
        "left",
    )
    return joined_df.select(*df.columns, predicted.alias("predicted"))


def evaluate_income_predictions(predictions: DataFrame) -> DataFrame:
    """Return the holdout median absolute error of the model and of a group median baseline."""
    train_df = _training_rows(predictions)
    medians_df = median_by(train_df, NAME_YEAR_KEY, "amount", "group_median")
    holdout_df = salted_join(
        predictions.filter("held_out"), medians_df, NAME_YEAR_KEY, "left"
    ).select(
        "amount",
        F.col("predicted").alias("model"),
        F.coalesce("group_median", global_median(train_df, "amount")).alias("baseline"),
    )
    estimates_df = materialize(holdout_df).unpivot(
        "amount", ["model", "baseline"], "method", "estimate"
    )
    abs_error = F.abs(F.col("estimate") - F.col("amount"))
    return median_by(estimates_df, ["method"], abs_error, "median_abs_error")


def _training_rows(df: DataFrame) -> DataFrame:
    return df.filter("amount IS NOT NULL AND NOT held_out")
