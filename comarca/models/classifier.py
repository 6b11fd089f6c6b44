"""Binary classification of high-crime municipalities from income and housing features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.models.common import complete_rows, feature_vector
from comarca.operators.medians import median_by
from comarca.operators.ordered import with_ranks
from comarca.plans.areas import HOUSING_SHARES
from comarca.storage.scratch import materialize


def predict_high_crime(panel: DataFrame) -> DataFrame:
    """Predict each row's `probability` of a crime rate above the training median.

    Uses logistic regression. The holdout set consists of whole postal codes (those ending in 0 or
    5) to avoid leakage, because all rows of a postal code have the same housing shares.
    """
    is_held_out = F.substring("cp", -1, 1).isin("0", "5")
    df = materialize(
        complete_rows(panel, "crime_rate").withColumn("held_out", is_held_out)
    )
    train_df = df.filter("NOT held_out").unpivot(
        [], ["crime_rate", "income"], "name", "value"
    )
    medians = dict(median_by(train_df, ["name"], "value").collect())
    df = df.withColumn("high_crime", F.col("crime_rate") > medians.get("crime_rate"))
    output_cols = ["municipio", "periodo", "held_out", "high_crime"]
    if not medians:
        return df.select(*output_cols, F.lit(0.5).alias("probability"))

    # Clip outliers: some incomes are misparsed by a factor of 10 or 1000 and would bias the fit.
    centered_income = F.asinh("income") - math.asinh(medians["income"])
    clipped_income = F.least(F.greatest(centered_income, F.lit(-1.0)), F.lit(1.0))
    df = df.select(
        *output_cols,
        feature_vector(clipped_income, *HOUSING_SHARES, "periodo"),
        F.col("high_crime").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=1e-3).fit(
        df.filter("NOT held_out")
    )
    positive_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*output_cols, positive_prob.alias("probability"))


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy, log loss and ROC AUC on the holdout set."""
    holdout_df = predictions.filter("held_out AND probability IS NOT NULL")
    ranked_df = with_ranks(holdout_df, ["held_out"], "average", rank="probability")
    return ranked_df.selectExpr(
        "count(*) AS held_out_rows",
        "count_if(high_crime) AS high",
        "avg(int(high_crime = (probability > 0.5))) AS accuracy",
        "-avg(ln(greatest(if(high_crime, probability, 1 - probability), 1e-15))) AS log_loss",
        "avg(rank) FILTER (WHERE high_crime) AS high_rank",
    ).selectExpr(
        "held_out_rows",
        "accuracy",
        "log_loss",
        "try_divide(high_rank - (high + 1) / 2, held_out_rows - high) AS area_under_roc",
    )
