"""Principal component analysis of the crime type distribution across municipalities."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.models.common import parameter_frame
from comarca.operators.columns import collect_pivot_values
from comarca.plans.crime import is_main_type
from comarca.storage.scratch import materialize

_SCHEMA = "component int, crime_type string, loading double, variance_share double"
# An explained variance ratio below this is rounding error.
_MIN_VARIANCE = 1e-12


def crime_mix_pca(
    counts: DataFrame, year: int = 2020, num_components: int = 3
) -> DataFrame:
    """Return the top principal components of the main crime types' shares per municipality.

    Each component's sign is chosen so that its largest absolute loading is positive. Components
    with zero variance are dropped.
    """
    cases_df = materialize(
        counts.filter((F.col("periodo") == year) & is_main_type("crime_type"))
    )
    crime_types = collect_pivot_values(cases_df, "crime_type")
    shares = F.transform(
        F.lit(crime_types).cast("array<string>"),
        lambda name: F.coalesce(F.try_element_at("by_type", name), F.lit(0))
        / F.col("all_cases"),
    )
    shares_df = materialize(
        cases_df.groupBy("municipio")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("crime_type", "cases"))).alias(
                "by_type"
            ),
            F.sum("cases").alias("all_cases"),
        )
        .filter("all_cases > 0")
        .select(shares.alias("shares"))
    )
    if not shares_df.agg(F.min("shares") < F.max("shares")).first()[0]:
        return parameter_frame(counts.sparkSession, [], _SCHEMA)

    pca = PCA(k=min(num_components, len(crime_types)), inputCol="features")
    model = pca.fit(
        shares_df.select(array_to_vector(F.col("shares")).alias("features"))
    )
    rows = []
    for component, pc in enumerate(model.pc.toArray().T, start=1):
        variance_share = model.explainedVariance[component - 1]
        if variance_share > _MIN_VARIANCE:
            loadings = zip(
                crime_types, pc * np.sign(pc[np.abs(pc).argmax()]), strict=True
            )
            rows += [
                (component, name, loading, variance_share) for name, loading in loadings
            ]
    return parameter_frame(counts.sparkSession, rows, _SCHEMA)
