"""Test the physical plan properties that keep the jobs efficient at scale."""

import pytest

from comarca import settings
from comarca.analysis.contacts import rollup_distinct_callers
from comarca.analysis.crime import rank_top_municipalities
from comarca.jobs import load, typed
from comarca.plans import contacts, crime, income
from comarca.queries.inputs import Inputs
from comarca.session import run_concurrently
from comarca.sources.folders import read_folder
from comarca.sources.formats import CONTACT_FORMAT, CRIME_FORMAT, INCOME_FORMAT
from comarca.sources.reports import Reports
from comarca.storage.scratch import materialize
from comarca.storage.tables import Table
from tests import samples
from tests.helpers import (
    assert_rows,
    write_delivery_file,
    capture_plans,
    collect_rows,
    override_spark_conf,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_income_scan_pushes_down_year_filter_and_prunes_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(
        income.select_coded_rows(Inputs(spark, data_dir).income_rows(), "amount"),
        "formatted",
    )
    assert "PushedFilters: [In(periodo, [2019,2020])]" in plan
    assert "ReadSchema: struct<municipios:string,periodo:bigint,total:string>" in plan


def test_contact_profile_scans_three_columns_once(spark, data_dir, plan_of):
    log_df = Inputs(spark, data_dir).contact_log()
    plan = plan_of(contacts.contact_profile(log_df, contacts.STANDARD_ANSWERS))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert (
        "[IsNotNull(cp)], ReadSchema: struct<dni:string,cp:string,funnel_q:string>"
        in plan
    )


def test_callers_are_pre_aggregated_before_rollup(spark, data_dir, plan_of):
    plan = plan_of(rollup_distinct_callers(Inputs(spark, data_dir).contact_log()))
    assert plan.count("FileScan") == 1
    assert not [
        line for line in plan.splitlines() if "Expand" in line and "dni#" in line
    ]
    assert "HashAggregate" in plan.rpartition("Exchange")[2]


def test_small_files_are_parsed_without_shuffle(spark, tmp_path, plan_of):
    exports = read_folder(
        spark, write_delivery_file(tmp_path / "a", 1, samples.CONTACT), CONTACT_FORMAT
    )
    reports = read_folder(
        spark, write_delivery_file(tmp_path / "b", 1, samples.CRIME), CRIME_FORMAT
    )
    for parsed_df in (
        contacts.parse_exports(exports).rows,
        crime.crime_table(Reports(reports)),
    ):
        assert "Exchange" not in plan_of(parsed_df)


def test_top_municipalities_apply_partial_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(rank_top_municipalities(Inputs(spark, data_dir).crime_counts()))
    assert "row_number(), 10, Partial" in plan


def test_capture_plans_detects_slow_join_in_materialized_query(spark):
    with capture_plans() as plans:
        run_concurrently(
            spark,
            lambda: materialize(spark.range(2).crossJoin(spark.range(2).toDF("b"))),
        )
    assert plans.naming("BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    ("job", "content"),
    [
        (load.load_crime_reports, samples.CRIME),
        (load.load_contact_exports, samples.CONTACT),
        (load.load_income_downloads, samples.INCOME),
    ],
    ids=["crime", "contact", "income"],
)
def test_load_scans_source_files_once(spark, tmp_path, any_file_size, job, content):
    with capture_plans() as plans:
        job(
            spark,
            write_delivery_file(tmp_path / "in", 1, content),
            str(tmp_path / "out"),
        )
    assert len(plans.naming(r"FileScan binaryFile \[content")) == 1
    assert len(plans.naming("FileScan text")) <= 1


@pytest.mark.parametrize(
    ("kind", "scans", "misfits"),
    [("text", 2, []), ("integer", 3, [(1, 1, "n_2", "not_integer", "x")] * 2)],
)
def test_typed_load_scans_for_type_mismatches_only_when_they_can_occur(
    spark, tmp_path, kind, scans, misfits
):
    # Synthetic exports: one file ID delivered three times, blank and duplicate column names,
    # and malformed files and records.
    header = "sessionID;DNI;CP;funnel_Q"
    folder = tmp_path / "in"
    for received in (1, 2):
        write_delivery_file(
            folder, 1, f"{header};n;n\ns;NA;08001;;1;x\ns\n1;2;3;4;5;6;7\n", received
        )
    write_delivery_file(folder, 1, f"{header};;n\ns;A;;Piso;0.5;2\n", received=3)
    for file_id, content in [(2, f"{header};unused\n"), (3, "other\n1\n"), (4, "")]:
        write_delivery_file(folder, file_id, content)
    with capture_plans() as plans:
        schemas = typed.load_typed_sources(
            spark,
            {"contact": str(folder)},
            str(tmp_path),
            declared={"CP": "text", "n": kind},
        )

    def read_table(name):
        return Table(spark, tmp_path / f"contact_{name}").read()

    assert_rows(read_table("misfits"), misfits)
    assert read_table("misfits").columns == [
        "file_id",
        "record_no",
        "column_name",
        "reason",
        "text",
    ]
    expected_quarantine = [
        (1, "overlong"),
        (1, "overlong"),
        (3, "bad_header"),
        (4, "empty"),
    ]
    assert_rows(
        read_table("quarantine").select("file_id", "reason"), expected_quarantine
    )
    assert read_table("typed").columns[6:] == ["unnamed", "unused", "n", "n_2"]
    expected_records = [("08001", None), (None, None)] * 2 + [(None, 0.5)]
    assert_rows(read_table("typed").select("CP", "unnamed"), expected_records)
    assert_rows(
        schemas.read().filter("column_no > 3").drop("source"),
        [
            (1, 4, "n", 2, 2, 1.0, 1.0, "integer", "text"),
            (1, 4, None, 1, 1, 0.5, 0.5, "decimal", "decimal"),
            (1, 5, "n", 3, 1, 2.0, 2.0, "text", "text"),
            (2, 4, "unused", 0, 0, None, None, "empty", "empty"),
        ],
    )
    assert len(plans.naming("FileScan parquet .*fields#")) == scans
    assert len(plans.naming("FileScan parquet .*header#")) == 2


def test_narrowed_income_keeps_only_required_years_and_columns(spark, tmp_path):
    folder = write_delivery_file(tmp_path, 1, samples.INCOME + b"1;2;3;2018;5;6")
    downloads = income.parse_downloads(read_folder(spark, folder, INCOME_FORMAT))
    narrowed = downloads.narrowed(income.coded_row_struct([2020]), needed="cp")
    accepted_df = narrowed.accepted().drop("file_id", "record_no")
    assert_rows(
        accepted_df, [("Álamo", "28001", 2020, 300.0), ("Brezal", "28002", 2020, 400.0)]
    )
    assert_rows(narrowed.quarantine(), collect_rows(downloads.quarantine()))
    assert narrowed.rows.count() == 3


def test_large_file_lines_are_numbered_without_shuffle(spark, tmp_path, plan_of):
    with override_spark_conf(spark, {settings.WHOLE_FILE_BYTES: 0}):
        lines_df = read_folder(
            spark, write_delivery_file(tmp_path, 1, samples.CRIME), CRIME_FORMAT
        ).records()
    assert "Exchange hashpartitioning" not in plan_of(lines_df)
