"""K-means clustering of municipalities by income, crime and housing."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.models.common import (
    PREDICTORS,
    NotConverged,
    complete_rows,
    feature_vector,
)
from comarca.operators.ordered import with_ranks
from comarca.session import run_concurrently
from comarca.storage.scratch import materialize

_ROWS_PER_TASK = 20_000
_NUM_RESTARTS = 3


def segment_areas(
    panel: DataFrame, year: int = 2020, num_segments: int = 6, max_iter: int = 500
) -> DataFrame:
    """Return each municipality's k-means `segment` and its `distance` from the segment centroid.

    The features are percentile ranks, so that no variable or outlier dominates. Raises
    `NotConverged` if any run reaches `max_iter` iterations.
    """
    df = materialize(
        complete_rows(panel, "crime_rate").filter(F.col("periodo") == year)
    )
    num_rows = df.count()
    if not num_rows:
        return df.selectExpr("municipio", "0 AS segment", "0D AS distance")

    rank_specs = {f"{name}_rank": name for name in ["crime_rate", *PREDICTORS]}
    feature_cols = list(rank_specs)
    ranked_df = with_ranks(df, ["periodo"], "average", **rank_specs)
    features_df = materialize(
        ranked_df.select(
            "municipio", *((F.col(c) / num_rows).alias(c) for c in feature_cols)
        )
    )
    # K-means samples its initial centroids per partition, so partitioning must be deterministic.
    features_df = features_df.select("*", feature_vector(*feature_cols))
    num_partitions = math.ceil(num_rows / _ROWS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "municipio"
    ).sortWithinPartitions("municipio")
    estimators = [
        KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=seed,
            maxIter=max_iter,
            tol=2e-3,
        )
        for seed in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        panel.sparkSession, *(partial(e.fit, train_df) for e in estimators)
    )
    if any(model.summary.numIter >= max_iter for model in models):
        raise NotConverged("k-means", max_iter)
    # Round the cost so that ties between runs with identical clusters always go to the first run.
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 8)
    )

    clustered_df = best_model.transform(features_df)
    centroids_df = clustered_df.groupBy("segment").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in feature_cols)
    )
    squared_distance = " + ".join(f"pow({c} - mean_{c}, 2)" for c in feature_cols)
    # The centroids are safe to broadcast: there is only one row per segment.
    return clustered_df.join(F.broadcast(centroids_df), "segment").selectExpr(
        "municipio", "segment", f"sqrt({squared_distance}) AS distance"
    )
