"""End-to-end CLI tests, from the sample files to the final CSV dataset."""

import csv
from pathlib import Path

import pytest

from comarca.cli import main
from comarca.jobs.load import load_contact_exports
from comarca.queries.catalog import QUERIES
from comarca.storage.tables import CsvTable, Table
from tests import samples
from tests.helpers import assert_rows, write_delivery_file

HEADER = (
    "Municipios,CP,Periodo,total_imputed,Municipio,Robos_con_fuerza_2019,Robos_con_fuerza_2020,"
    "1.-Daños_leves_2019,1.-Daños_leves_2020,contact_cp,total_DNIs,Chalet,Piso"
)
EXPECTED = [
    "Brezal,28002,2019,250.0,Brezal,20,18,,4,28002,1,,",
    "Brezal,28002,2020,400.0,Brezal,20,18,,4,28002,1,,",
    "Cañada,28003,2019,550.0,Cañada,5,6,0,1,28003,0,0,0",
    "Cañada,28004,2019,700.0,Cañada,5,6,0,1,,,,",
    "Álamo,28001,2019,150.0,Álamo,10,12,1,2,28001,3,1,2",
    "Álamo,28001,2020,300.0,Álamo,10,12,1,2,28001,3,1,2",
]


@pytest.fixture(scope="module")
def arguments(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    sources = {
        "crime": samples.CRIME,
        "contact": samples.CONTACT,
        "income": samples.INCOME,
    }
    for source, content in sources.items():
        (folder / f"{source}.csv").write_bytes(content)
    return [f"--{source}={folder / source}.csv" for source in sources]


@pytest.fixture(scope="module")
def output(arguments, tmp_path_factory):
    folder = tmp_path_factory.mktemp("output")
    main(["build", *arguments, f"--output={folder}", "--years", "2018"])
    main(["build", *arguments, f"--output={folder}"])
    return folder


def test_final_dataset_reflects_latest_run(spark, output):
    lines = []
    for file in Path(CsvTable(spark, output / "final_dataset").folder()).glob("*.csv"):
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines()):
            del row["file_id"], row["line_no"]
            assert ",".join(row) == HEADER
            lines.append(",".join(row.values()))
    assert sorted(lines) == EXPECTED


def test_fallback_median_is_computed_after_group_imputation(spark, output):
    assert_rows(
        Table(spark, output / "income_summary").read(),
        [
            ("Álamo", "28001", 2019, 150.0),
            ("Álamo", "28001", 2020, 300.0),
            ("Brezal", "28002", 2019, 250.0),
            ("Brezal", "28002", 2020, 400.0),
            ("Cañada", "28003", 2019, 550.0),
            ("Cañada", "28004", 2019, 700.0),
            ("Dehesa", "28005", 2019, 32.5),
        ],
    )


def test_contact_profile_has_one_column_per_distinct_answer(spark, output):
    profile_df = Table(spark, output / "contact_profile").read()
    assert profile_df.columns == ["CP", "total_DNIs", "Chalet", "Piso"]
    assert_rows(
        profile_df,
        [
            ("28001", 3, 1, 2),
            ("28002", 1, None, None),
            ("28003", 0, 0, 0),
            ("28099", 1, 1, 0),
        ],
    )


def test_validation_uses_configured_encodings(spark, arguments, tmp_path):
    main(["validate", *arguments, f"--output={tmp_path}", "--crime-encoding=utf-8"])
    report_df = (
        Table(spark, tmp_path / "file_validation")
        .read()
        .select("source", "status", "records")
    )
    expected = [
        ("contact", "ok", 8),
        ("income", "ok", 13),
        ("crime", "bad_encoding", None),
    ]
    assert_rows(report_df, expected)


def test_load_warns_about_quarantined_files(spark, tmp_path, caplog):
    folder = write_delivery_file(
        tmp_path / "in", 1, samples.CONTACT.replace(b";", b",")
    )
    assert load_contact_exports(spark, folder, str(tmp_path)).read().isEmpty()
    assert "{'bad_header': 1}" in caplog.text


def test_conflicting_options_raise_usage_error(arguments, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["build", *arguments, f"--output={tmp_path}", "--thousands=."])
    assert "must differ" in capsys.readouterr().err


def test_cli_lists_queries_and_writes_results(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "clean_session_ids", f"--data={data_dir}", f"--output={tmp_path}"])
    assert Table(spark, tmp_path).read().columns == ["row_id", "session_id"]


def test_sources_are_loaded_with_inferred_and_declared_types(
    spark, arguments, tmp_path
):
    export = "sessionID;DNI;CP;funnel_Q;n;;n\ns;1;08001;Piso; -1 ;;x\ns;2;28001;Piso;2;0.5;\n"
    contact_arg = (
        f"--contact={write_delivery_file(tmp_path / 'in', 1, export.encode('utf-16'))}"
    )
    options = (
        "--contact-encoding utf-16 --declare Total decimal --declare n integer".split()
    )
    main(["load-typed", *arguments, contact_arg, f"--output={tmp_path}", *options])

    def read_table(name):
        return Table(spark, tmp_path / name).read()

    assert read_table("contact_typed").columns[6:] == ["n", "unnamed", "n_2"]
    assert_rows(
        read_table("contact_typed").select("CP", "n", "unnamed", "n_2"),
        [("08001", -1, None, None), ("28001", 2, 0.5, None)],
    )
    assert_rows(read_table("contact_misfits"), [(1, 1, "n_2", "not_integer", "x")])
    assert_rows(read_table("income_misfits").select("text"), zip([".", "..", "n.d."]))
    assert dict(read_table("crime_typed").dtypes)["Robos_con_fuerza_2019"] == "bigint"
    assert_rows(
        read_table("source_schemas")
        .filter("source = 'contact' AND column_no > 3")
        .drop("source"),
        [
            (1, 4, "n", 2, 2, -1.0, 2.0, "integer", "text"),
            (1, 5, None, 1, 1, 0.5, 0.5, "decimal", "decimal"),
            (1, 6, "n", 1, 0, None, None, "text", "text"),
        ],
    )
