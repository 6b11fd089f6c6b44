"""Test incremental jobs with reruns, out-of-order input and failures. Inputs are synthetic."""

import os

import pytest

from comarca import settings
from comarca.jobs import (
    crime_updates,
    ingest,
    publish,
)
from comarca.plans import crime
from comarca.sources.folders import read_folder
from comarca.sources.formats import CRIME_FORMAT
from comarca.sources.reports import Reports
from comarca.storage.tables import Table
from tests import samples
from tests.helpers import (
    assert_rows,
    write_delivery_file,
    capture_plans,
    override_spark_conf,
    fail_at_commit,
)

INCOME_SCHEMA = (
    "municipios string, distritos string, secciones string, periodo long, total string"
)
CONTACT_LOG_SCHEMA = "sessionid string, dni string, cp string, funnel_q string"
INCOME_HEADER = "Municipios;Distritos;Secciones;Periodo;Total\n"


def test_contact_ingest_resumes_after_failed_commit(spark, tmp_path):
    input_dir = write_delivery_file(tmp_path / "in", 1, samples.CONTACT)
    output_dir = tmp_path / "out"
    ingest.ingest_contact_files(spark, input_dir, output_dir)
    write_delivery_file(
        tmp_path / "in", 2, "CP;DNI;funnel_Q;sessionID\n08001;Z;Piso;s\n1;2;3;4;5\n"
    )
    write_delivery_file(tmp_path / "in", 3, b"")
    with fail_at_commit(1):
        ingest.ingest_contact_files(spark, input_dir, output_dir)
    ingest.ingest_contact_files(spark, input_dir, output_dir)
    store = ingest.ingest_contact_files(spark, input_dir, output_dir)
    record_keys_df = store.records().select("file_id", "record_no")
    assert_rows(record_keys_df, [(2, 1), *((1, n) for n in range(1, 9))])
    assert_rows(
        store.quarantine().select("file_id", "reason"), [(2, "overlong"), (3, "empty")]
    )


def test_compaction_merges_small_batches_and_skips_large_ones(
    spark, tmp_path, monkeypatch
):
    header = "Municipios;Distritos;Secciones;Periodo;Total\n"
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(ingest, "BATCHES_PER_MERGE", 2)
    input_dir = write_delivery_file(tmp_path / "in", 1, header + "28001 A;;;2019;1")
    with override_spark_conf(spark, {settings.BUCKET_BYTES: 1}):
        large_batch_files = (
            ingest.ingest_income_files(spark, input_dir, output_dir)
            .records()
            .inputFiles()
        )
    write_delivery_file(
        tmp_path / "in",
        2,
        header + "28001 A;;;2020;2\n28001 A;;;;3\n1;2;3;4;5;overlong",
    )
    write_delivery_file(tmp_path / "in", 3, header + "28001 A;;;2020;4")
    with fail_at_commit(3):
        ingest.ingest_income_files(spark, input_dir, output_dir, files_per_batch=1)
    write_delivery_file(tmp_path / "in", 4, header + "28001 A;;;2020;4")
    store = ingest.ingest_income_files(spark, input_dir, output_dir)

    expected = [(1, 2019, "1"), (2, 2020, "2"), (2, None, "3"), (3, 2020, "4")]
    assert_rows(store.records().select("file_id", "periodo", "total"), expected)
    assert_rows(store.files().groupBy("status").count(), [("ok", 3), ("repeat", 1)])
    assert_rows(store.quarantine().select("file_id", "reason"), [(2, "overlong")])
    data_files = set(store.records().inputFiles())
    assert (
        data_files > set(large_batch_files)
        and len(data_files) == len(large_batch_files) + 2
    )
    assert len(store.superseded_folders()) == 4


def test_income_ingest_deduplicates_files_by_content(spark, tmp_path):
    download = INCOME_HEADER + "28001 A;;;2019;1\n28001 A;;;2020 (avance);2\n"
    write_delivery_file(tmp_path / "in", 1, download, received=20)
    input_dir = write_delivery_file(tmp_path / "in", 2, download, received=10)
    output_dir = tmp_path / "out"
    ingest.ingest_income_files(spark, input_dir, output_dir)
    write_delivery_file(tmp_path / "in", 3, download, received=30)
    write_delivery_file(tmp_path / "in", 4, INCOME_HEADER + "28002 B;;;2019;3\n")
    store = ingest.ingest_income_files(spark, input_dir, output_dir)
    loaded_df = store.records().select("file_id", "periodo", "total")
    assert_rows(loaded_df, [(2, 2019, "1"), (2, None, "2"), (4, 2019, "3")])
    expected_statuses = [(1, "repeat"), (2, "ok"), (3, "repeat"), (4, "ok")]
    assert_rows(store.files().select("file_id", "status"), expected_statuses)
    assert all("/periodo=" in file for file in store.records().inputFiles())


def test_late_arriving_edition_does_not_overwrite_correction(spark, tmp_path):
    original = samples.make_crime_report(
        ";1.-Robos;", ";Enero-marzo 2019;Enero-marzo 2020", "- Municipio de A;1;2"
    )
    corrected = samples.make_crime_report(
        ";1.-Robos;;9.-Nuevo",
        ";Enero-marzo 2019;Enero-marzo 2020;Enero-marzo 2020",
        "- Municipio de A ;3;n.d.;4",
        "- Municipio de A;5;;6",
        "REGIÓN;9;9;9",
    )
    corrected_dir = write_delivery_file(tmp_path / "late", 2, corrected)
    original_dir = write_delivery_file(tmp_path / "early", 1, original)
    for input_dir in (corrected_dir, original_dir, corrected_dir):
        reports = Reports(read_folder(spark, input_dir, CRIME_FORMAT))
        table = crime_updates.merge_editions(reports, str(tmp_path))
    assert_rows(
        table.read().select("crime_type", "periodo", "cases", "file_id"),
        [("Robos", 2019, 3, 2), ("Robos", 2020, 2, 1), ("Nuevo", 2020, 4, 2)],
    )
    assert crime_updates.get_quarantine_table(spark, str(tmp_path)).read().count() == 1


def test_contact_ingest_ignores_mtime_changes_but_loads_renamed_copies(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(samples.CONTACT + b"1;2;3;4;5;6")
    (input_dir / "bad.csv").write_text("x")
    ingest.ingest_contact_files(spark, str(input_dir), output_dir)
    for file in input_dir.iterdir():
        os.utime(file, (1e9, 1e9))
    (input_dir / "b.csv").write_bytes((input_dir / "a.csv").read_bytes())
    store = ingest.ingest_contact_files(spark, str(input_dir), output_dir)
    assert store.records().count() == 16
    assert_rows(
        store.quarantine().select("reason"), zip(["overlong", "overlong", "bad_header"])
    )


def test_backlog_is_batched_oldest_first_regardless_of_file_size(spark, tmp_path):
    for file_id in range(5):
        download = f"{INCOME_HEADER}28001 A;;;{2019 + file_id % 2};1\n"
        input_dir = write_delivery_file(
            tmp_path / "in", file_id, download, received=9 - file_id
        )
    with fail_at_commit(2):
        ingest.ingest_income_files(
            spark, input_dir, tmp_path / "out", files_per_batch=2
        )
    with override_spark_conf(spark, {settings.WHOLE_FILE_BYTES: 0}):
        store = ingest.ingest_income_files(
            spark, input_dir, tmp_path / "out", files_per_batch=2
        )
    assert_rows(store.records().select("file_id", "periodo"), [(4, 2019), (3, 2020)])
    assert store.files().count() == 5


@pytest.mark.parametrize(
    ("cells", "is_hot"), [("123456", True), ("12????", False), ("1", False)]
)
def test_merge_pre_aggregates_only_for_hot_keys(spark, tmp_path, cells, is_hot):
    lines = [*(f"- Municipio de A;{cell}" for cell in cells), "- Municipio de ;8", ";9"]
    input_dir = write_delivery_file(
        tmp_path / "in",
        1,
        samples.make_crime_report(";1.-Robos", ";Enero-marzo 2019", *lines),
    )
    reports = Reports(read_folder(spark, input_dir, CRIME_FORMAT))
    with override_spark_conf(
        spark, {settings.MAX_GROUP_ROWS: 5}
    ), capture_plans() as plans:
        table = crime_updates.merge_editions(reports, str(tmp_path))
    assert bool(plans.naming("partial_max_by")) == is_hot
    assert_rows(table.read().select("municipio", "cases"), [("A", 1)])
