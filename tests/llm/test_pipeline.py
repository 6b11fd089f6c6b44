"""End-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from comarca.llm import queries
from tests.helpers import assert_rows, capture_plans, collect_rows, fail_at_commit


def test_resumed_run_matches_fresh_run_and_avoids_cross_joins(
    spark, data_dir, tmp_path
):
    with fail_at_commit(4):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    resumed_rows = collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    assert resumed_rows and len(list(tmp_path.glob("toxicity/v*"))) == 1
    with capture_plans() as plans:
        assert_rows(corpus_pipeline.run(spark, data_dir), resumed_rows)
    assert not plans.naming("BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.source_mix])
def test_url_rules_and_mixing_run_no_python_on_executors(spark, data_dir, query):
    with capture_plans() as plans:
        collect_rows(query(spark, data_dir))
    assert len(plans) > 3 and not plans.naming(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian"
    )
