"""Poisson regression of home burglary counts on municipality size, income and housing."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.models.common import (
    PREDICTORS,
    NotConverged,
    complete_rows,
    feature_vector,
)
from comarca.storage.scratch import materialize


def predict_burglaries(panel: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit a Poisson model and return each row's `expected` count and observed-to-expected ratio.

    The number of sections is the exposure. The panel covers two years, so a linear year term acts
    as a year fixed effect. Raises `NotConverged` if the fit does not converge within `max_iter`
    iterations.
    """
    train_df = materialize(complete_rows(panel, "burglaries").filter("sections > 0"))
    feature_columns = [*PREDICTORS, "periodo"]
    means, stddevs, base_rate = train_df.agg(
        F.array(*map(F.avg, feature_columns)),
        F.array(
            *(F.when(F.min(c) < F.max(c), F.stddev_pop(c)) for c in feature_columns)
        ),
        F.try_divide(F.sum("burglaries"), F.sum("sections")),
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_columns, means, stddevs, strict=True)
        if stddev
    ]
    if base_rate and standardised:
        train_df = train_df.select(
            "*", feature_vector(*standardised), F.log("sections").alias("offset")
        )
        glm = GeneralizedLinearRegression(
            family="poisson", labelCol="burglaries", offsetCol="offset", tol=1e-9
        )
        model = glm.setMaxIter(max_iter).fit(train_df)
        predictions = model.transform(train_df)
        if model.summary.numIterations >= max_iter and not _has_converged(
            predictions, standardised
        ):
            raise NotConverged("the Poisson model", max_iter)
    else:
        predictions = train_df.withColumn(
            "prediction", F.col("sections") * (base_rate or 0.0)
        )
    return predictions.selectExpr(
        "municipio",
        "periodo",
        "sections",
        "burglaries",
        "prediction AS expected",
        "try_divide(burglaries, prediction) AS excess_ratio",
    )


def _has_converged(predictions: DataFrame, features: list[Column]) -> bool:
    """Return whether the log-likelihood gradient is approximately zero.

    The gradient is checked because the coefficients diverge when there is no finite maximum.
    """
    residual = F.col("burglaries") - F.col("prediction")
    gradients = (
        F.abs(F.sum(residual * x)) / F.sum("burglaries") for x in [F.lit(1), *features]
    )
    return max(predictions.agg(*gradients).first()) < 1e-8
