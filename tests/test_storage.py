"""Tests that table writes are atomic and leave the stored data complete."""

import csv

import pytest
from pyspark.sql import functions as F
from comarca.storage.commits import CommitLog
from comarca.storage.keyed import KeyedTable
from comarca.storage.tables import Table
from tests.helpers import capture_plans


def test_second_concurrent_commit_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), commit_log.commit(
        writer="slow"
    ), commit_log.commit(writer="fast"):
        pass
    assert (commit_log.latest().version, commit_log.latest().facts) == (
        1,
        {"writer": "fast"},
    )


@pytest.mark.parametrize(
    "add", [KeyedTable.insert_new, lambda table, df: table.merge(df, F.struct("v"))]
)
def test_large_batch_insert_or_merge_uses_one_shuffle_and_no_join(spark, tmp_path, add):
    def make_range_df(start, end):
        return spark.range(start, end).selectExpr("id AS key", "id % 7 AS v")

    table = KeyedTable(spark, tmp_path, ["key"]).replace(make_range_df(0, 1000))
    with capture_plans() as plans:
        add(table, make_range_df(500, 120_000))
    assert (
        not plans.naming("Join")
        and len(plans.naming(r"Exchange .*\b(key|_part)#")) == 1
    )
    assert (
        table.read().count() == 120_000
        and make_range_df(0, 120_000).exceptAll(table.read()).isEmpty()
    )
