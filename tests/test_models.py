"""Test the models against NumPy references, optimality conditions and held-out rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from comarca.models import (
    crime_mix,
    income,
)
from comarca.plans.contacts import STANDARD_ANSWERS
from comarca.queries.inputs import Inputs
from comarca.storage.scratch import materialize
from tests.helpers import assert_rows, collect_rows
from tests.odd_landing import write_landing


def generate_income_rows(size=300):
    """Generate trending section incomes, with mis-scaled, missing, duplicate and invalid rows."""
    rng = np.random.default_rng(3)
    rows = []
    for section, base_income in enumerate(rng.lognormal(10.3, 0.25, size)):
        for year in [2018, 2019, 2020, 2020, None][section % 5 :]:
            amount = base_income * 1.05 ** ((year or 0) - 2019) * rng.lognormal(0, 0.02)
            total = rng.choice(
                [f"{amount:.0f}"] * 30 + [f"{amount / 1000:.3f}", ".", "0", "-1"]
            )
            rows.append(
                (f"2800{section % 7} Aldea", None, f"sección {section}", year, total)
            )
    return [(row_id, *rows[i]) for row_id, i in enumerate(rng.permutation(len(rows)))]


@pytest.fixture(params=["landed", "made up"])
def raw(request, spark, data_dir, tmp_path):
    if request.param == "made up":
        data_dir = write_landing(tmp_path, {"income_rows": generate_income_rows()})
    return Inputs(spark, data_dir).income_rows()


def area_under_roc(scores, labels):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_crime_mix_pca_matches_numpy(spark, data_dir):
    counts_df = materialize(Inputs(spark, data_dir).crime_counts())
    rows = counts_df.where(
        "periodo = 2020 AND crime_type NOT RLIKE '^TOTAL|[.]'"
    ).toPandas()
    pivoted = rows.pivot(
        index="municipio", columns="crime_type", values="cases"
    ).fillna(0)
    variances, components = np.linalg.eigh(
        pivoted.div(pivoted.sum(axis=1), axis=0).dropna().cov()
    )
    expected = [
        (
            n,
            crime_type,
            loading * np.sign(max(components[:, -n], key=abs)),
            variances[-n] / variances.sum(),
        )
        for n in (1, 2, 3)
        for crime_type, loading in zip(pivoted.columns, components[:, -n], strict=True)
    ]
    assert_rows(crime_mix.crime_mix_pca(counts_df), expected)


def test_income_model_beats_median_baseline_without_target_leakage(raw):
    predictions_df = materialize(income.predict_section_incomes(raw))
    rows = predictions_df.toPandas()
    held_out = rows[rows.held_out]
    training = rows[~rows.held_out]
    medians = (
        training.groupby(["municipios", "periodo"]).amount.median().rename("baseline")
    )
    baseline = held_out.join(medians, on=medians.index.names).baseline
    estimates = {
        "model": held_out.predicted,
        "baseline": baseline.fillna(training.amount.median()),
    }
    errors = {
        name: (estimate - held_out.amount).abs().median()
        for name, estimate in estimates.items()
    }
    assert np.isfinite(rows.predicted).all()
    assert errors["model"] < 0.8 * errors["baseline"]
    assert_rows(income.evaluate_income_predictions(predictions_df), errors.items())

    perturbed_df = raw.withColumn("total", F.expr("if(row_id % 10 = 0, '1', total)"))
    perturbed_predictions_df = income.predict_section_incomes(perturbed_df).select(
        "row_id", "predicted"
    )
    assert_rows(
        perturbed_predictions_df,
        collect_rows(predictions_df.select("row_id", "predicted")),
    )
