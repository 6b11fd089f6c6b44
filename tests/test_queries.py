"""Test every query on landed data, edge-case rows with hot keys, and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from comarca import settings
from comarca.queries import sql
from comarca.queries.catalog import QUERIES
from tests.helpers import (
    assert_same_rows,
    capture_plans,
    collect_rows,
    run_sql,
    override_spark_conf,
)
from tests.odd_landing import generate_edge_case_tables, write_landing

SLOW_OPERATOR_PATTERN = "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture(scope="module", params=["landed", "odd", "empty"])
def landing(request, spark, tmp_path_factory):
    if request.param == "landed":
        yield request.getfixturevalue("data_dir")
    elif request.param == "empty":
        yield write_landing(tmp_path_factory.mktemp("empty"), {})
    else:
        conf_overrides = {
            settings.MAX_GROUP_ROWS: 60,
            "spark.sql.session.timeZone": "America/Lima",
        }
        with override_spark_conf(spark, conf_overrides):
            yield write_landing(
                tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
            )


@pytest.fixture(scope="module")
def results(request, spark, landing):
    """Yield a future for each selected query, keyed by name.

    Queries run concurrently because each spends most of its time waiting on small Spark jobs.
    """

    def run_query(name):
        with capture_plans() as plans:
            df = QUERIES[name](spark, landing)
            return df, collect_rows(df), plans

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = {item.callspec.params["name"] for item in module_items}
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_and_matches_reference_sql(name, landing, results):
    df, rows, plans = results[name].result()
    assert plans and not plans.naming(SLOW_OPERATOR_PATTERN)
    if sql.has_statement(name):
        columns, expected = run_sql(sql.build_statement(name), landing)
        assert df.columns == columns
        assert_same_rows(rows, expected)
