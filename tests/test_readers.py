"""Tests for whole-file and split reads. All files, including the malformed ones, are synthetic."""

import bz2
import gzip
import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from comarca import settings
from comarca.operators import columns
from comarca.plans import contacts, crime, income
from comarca.queries import datasets, maintenance, steps
from comarca.sources import folders, records, reports, scans
from comarca.sources.archive import read_archive, extract_archive
from comarca.sources.formats import CONTACT_FORMAT, CRIME_FORMAT, TextFormat
from comarca.sources.landing import LandingZone
from tests import samples
from tests.helpers import (
    assert_rows,
    write_delivery_file,
    collect_rows,
    override_spark_conf,
)

HEADER_ONLY_FORMAT = TextFormat(header_rows=2, fixed_header=True)
LONG_NOTE = 'line;""x""\n' * 30
MESSY_CSV = (
    "\ufeff\n"
    '"b";a;a\r\n'
    '"x;""y""";08001;second\r\n'
    "\n"
    f'"{LONG_NOTE}";"\r\n"\n'
    '5" tall;"NA"\n'
    "short\n"
    ";;\n"
    '1;2;3;;""\n'
    "1;2;3;NA\n"
    " ñ ;null"
)


def parse(spark, folder):
    documents = folders.read_folder(spark, folder, CONTACT_FORMAT)
    return records.parse_records(
        documents, {n: n for n in "abc"}, required="ab"
    ).materialized()


def test_parses_valid_records_and_quarantines_invalid_input(
    spark, tmp_path, any_file_size
):
    contents = [MESSY_CSV, b"", "a;b\nñ;1\n".encode("latin-1"), "a;c\n1;2\n", "a;b"]
    for file_id, content in enumerate(contents, start=1):
        folder = write_delivery_file(tmp_path / "in box", file_id, content)
    parsed = parse(spark, folder)
    assert_rows(
        parsed.accepted(),
        [
            (1, 1, "08001", 'x;"y"', None),
            (1, 2, "\r\n", LONG_NOTE.replace('""', '"'), None),
            (1, 3, None, '5" tall', None),
            (1, 4, None, "short", None),
            (1, 5, None, None, None),
            (1, 6, "2", "1", None),
            (1, 8, None, " ñ ", None),
        ],
    )
    assert_rows(
        parsed.quarantine().select("file_id", "record_no", "reason", "text"),
        [
            (1, 7, "overlong", "1;2;3;NA"),
            (2, None, "empty", None),
            (3, None, "bad_encoding", None),
            (4, None, "bad_header", None),
        ],
    )


def test_unclosed_quote_does_not_consume_following_records(
    spark, tmp_path, any_file_size
):
    folder = write_delivery_file(tmp_path, 1, 'a;b\n"open;1\n' + "x;y\n" * 60)
    accepted_df = parse(spark, folder).accepted().select("a", "b")
    assert_rows(accepted_df, [('"open', "1")] + [("x", "y")] * 60)


@pytest.mark.parametrize("sep", [";", ";;"])
def test_whole_file_and_split_reads_match_with_unbalanced_quotes(spark, tmp_path, sep):
    rng = random.Random(5)
    for file_id in range(60):
        size = 1500 if file_id < 6 else 30
        write_delivery_file(
            tmp_path, file_id, "".join(rng.choices('aa;;"\r\n\n', k=size))
        )
    write_delivery_file(
        tmp_path, 60, 'h\ns;A;28001;Piso;"one\ntwo";"open\ns;B;28001;Piso\n'
    )

    def read_records():
        documents = folders.read_folder(
            spark, str(tmp_path), replace(CONTACT_FORMAT, sep=sep)
        )
        return documents.records().select("file_id", "line_no", "record_no", "text")

    whole_file_rows = collect_rows(read_records())
    split_conf = {
        settings.WHOLE_FILE_BYTES: 0,
        "spark.sql.files.maxPartitionBytes": 400,
    }
    with override_spark_conf(spark, split_conf):
        assert_rows(read_records(), whole_file_rows)


def test_digests_match_only_for_identical_bytes_regardless_of_splits(spark, tmp_path):
    lines = [b'a;"b\nc"\n', *(b"%d;%d\n" % (i, i) for i in range(40))]
    text = b"".join(lines)
    swapped = b"".join([*lines[:-2], lines[-1], lines[-2]])
    variants = [
        swapped,
        text[:-1],
        text + b"\n",
        text + b"\xf1",
        text + b"\xf2",
        b"",
        b"\n",
    ]
    variants += [b"\xef\xbb\xbf", b"\xef\xbb\xbf" + text, text.replace(b"\n", b"\r\n")]
    for file_id, content in enumerate([text, text, *variants]):
        write_delivery_file(tmp_path, file_id, content)

    def read_digests():
        heads_df = folders.read_folder(spark, str(tmp_path), CONTACT_FORMAT).heads
        return dict(heads_df.select("file_id", "digest").collect())

    digests = read_digests()
    assert digests[0] == digests[1] and len(set(digests.values())) == len(variants) + 1
    split_conf = {
        settings.WHOLE_FILE_BYTES: 0,
        "spark.sql.files.maxPartitionBytes": 100,
    }
    with override_spark_conf(spark, split_conf):
        assert read_digests() == digests


def test_quarantines_corrupt_compressed_files_and_reads_valid_ones(spark, tmp_path):
    content = b"a;b\n" + b"".join(b"%d;x\n" % i for i in range(500))
    files = {
        "good.gz": gzip.compress(content),
        "good.bz2": bz2.compress(content),
        "cut.gz": gzip.compress(content)[:-50],
        "cut.bz2": bz2.compress(content)[:-50],
        "plain.gz": content,
        "plain.bz2": content,
        "hollow.gz": gzip.compress(b""),
        "zero.gz": b"",
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    parsed = parse(spark, str(tmp_path))
    statuses = {"good": "ok", "hollow": "empty", "zero": "empty"}
    expected = [
        (name, statuses.get(name.split(".")[0], "bad_compression")) for name in files
    ]
    assert_rows(
        parsed.files().selectExpr("substring_index(path, '/', -1)", "status"), expected
    )
    assert parsed.accepted().count() == 1000
    assert parsed.files().filter("digest IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("encoding", "sep"),
    [("utf-16", ";"), ("utf-16-be", "\t"), ("cp850", "||"), ("utf-8", "¦ ")],
)
def test_reads_custom_encodings_and_separators(
    spark, tmp_path, any_file_size, encoding, sep
):
    lines = [["año", "b"], ["ñ|a", "x|"], [f'"1{sep}2"', "é"]]
    text = "\r\n".join(map(sep.join, lines))
    folder = write_delivery_file(tmp_path, 1, text.encode(encoding))
    df = scans.scan_delimited(spark, folder, TextFormat(sep=sep, encoding=encoding))
    assert df.columns[2:] == ["año", "b"]
    assert_rows(df, [(1, 1, "ñ|a", "x|"), (1, 2, f"1{sep}2", "é")])


def test_duplicate_and_blank_headers_get_unique_column_names(spark, tmp_path):
    write_delivery_file(tmp_path, 1, "a;;a;a_2;\n1;2;3;4;5\n")
    df = scans.scan_delimited(
        spark, write_delivery_file(tmp_path, 2, "a\n6\n"), TextFormat()
    )
    assert df.columns[2:] == ["a", "unnamed", "a_2", "a_3", "unnamed_2"]
    assert_rows(df, [(1, 1, *"12435"), (2, 1, "6", None, None, None, None)])


def test_parses_decimal_measures(spark, tmp_path):
    folder = write_delivery_file(
        tmp_path,
        1,
        samples.make_crime_report(";Tasa;", ";Enero 2019;Enero 2020", "A;12,5;-3"),
    )
    decimal_format = replace(CRIME_FORMAT, decimal=",", decimal_measures=True)
    parsed = reports.Reports(folders.read_folder(spark, folder, decimal_format))
    assert_rows(crime.crime_table(parsed), [(1, 8, "A", 12.5, -3.0)])
    assert parsed.quarantine().isEmpty()


@pytest.mark.parametrize(
    ("scan", "reasons"),
    [
        (partial(scans.scan_encoded, encoding="utf-8"), []),
        (partial(scans.scan_trimmed, fmt=TextFormat(skip_rows=1)), []),
        (partial(scans.scan_delimited, fmt=TextFormat()), ["overlong"]),
        (
            partial(scans.scan_spanning_header, fmt=HEADER_ONLY_FORMAT),
            ["overlong", "no_header"],
        ),
        (
            partial(scans.scan_flat_header, fmt=HEADER_ONLY_FORMAT),
            ["overlong", "no_header"],
        ),
        (
            partial(scans.scan_measures, fmt=HEADER_ONLY_FORMAT),
            ["overlong", "no_header"],
        ),
    ],
    ids=["encoded", "trimmed", "delimited", "spanning", "flat", "measures"],
)
def test_scans_raise_or_report_invalid_input(spark, tmp_path, scan, reasons):
    contents = [";a\n;2020\nA;1\nB;1;2\n", b"x;1\n" * 100 + b"\xf1", b"", "one line"]
    for file_id, content in enumerate(contents):
        folder = write_delivery_file(tmp_path, file_id, content)
    with pytest.raises(ValueError, match="cannot read .*delivery_"):
        scan(spark, folder)
    rejected_dfs = []
    assert (
        scan(spark, folder, on_bad=rejected_dfs.append).filter("file_id = 0").count()
        > 0
    )
    assert_rows(
        rejected_dfs[0].select("reason"), zip([*reasons, "bad_encoding", "empty"])
    )


def test_duplicate_labels_get_suffixes_and_periods_stay_distinct(spark, tmp_path):
    write_delivery_file(
        tmp_path, 1, ";1.-Robos;;\n;Enero 2019;Enero 2019;Abril 2019\nA;1;2;3\n"
    )
    folder = write_delivery_file(tmp_path, 2, ";7.-Robos\n;Abril 2019\nB;4\n")
    flat_df = scans.scan_flat_header(spark, folder, HEADER_ONLY_FORMAT)
    first_row = flat_df.filter("file_id = 1").first()
    assert (first_row["1.-Robos_Enero 2019"], first_row["1.-Robos_Enero 2019_2"]) == (
        "1",
        "2",
    )
    with pytest.raises(ValueError, match="Robos_2019"):
        columns.normalize_measure_names(flat_df)
    measures_df = scans.scan_measures(spark, folder, HEADER_ONLY_FORMAT).drop(
        "file_id", "line_no"
    )
    assert measures_df.columns == ["label", "span", "Robos_2019", "Robos_2019_2"]
    expected = [
        ("A", "Enero", "1", "2"),
        ("A", "Abril", "3", None),
        ("B", "Abril", "4", None),
    ]
    assert_rows(measures_df, expected)


def test_reads_small_large_and_compressed_files_in_one_folder(spark, tmp_path):
    (tmp_path / "small.csv").write_text("code,n\n08001,1\n")
    (tmp_path / "large.csv").write_text("n,extra,code\n" + "2,x,08002\n" * 20)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"code,n\n08003,3\n"))
    with override_spark_conf(spark, {settings.WHOLE_FILE_BYTES: 100}):
        df = scans.scan_delimited(
            spark, str(tmp_path), TextFormat(sep=","), {"n": "long"}
        )
    expected = [("08001", None, 1), ("08003", None, 3)] + [("08002", "x", 2)] * 20
    assert_rows(df.select("code", "extra", "n"), expected)


def test_schema_inference_keeps_zero_padded_codes_as_strings(spark, tmp_path):
    folder = write_delivery_file(
        tmp_path, 1, "code;n;none;text;x\n28001;-1;;1d;2\n08001;NA;;7;0.5\n"
    )
    df = scans.scan_delimited(spark, folder, TextFormat(), types="infer")
    assert [
        dtype for _, dtype in df.dtypes[2:]
    ] == "string bigint string string double".split()


def test_read_files_handles_special_characters_in_paths(spark, tmp_path):
    for name in ("l'any [2020]%+{ñ}*.csv", "other.csv"):
        (tmp_path / name).write_text(f"a\n{name}\n")
    paths = [row.path for row in folders.list_files(spark, str(tmp_path)).collect()]
    documents = folders.read_files(spark, [min(paths)], TextFormat())
    assert_rows(documents.records().select("text"), [("l'any [2020]%+{ñ}*.csv",)])


def test_parses_numbers_with_configured_separators(spark, tmp_path):
    spanish_separators = {"thousands": ".", "decimal": ","}
    report = samples.make_crime_report(
        ";Robos;", ";Enero 2019;Enero 2020", "A;1.234;1.23"
    )
    folder = write_delivery_file(tmp_path / "crime", 1, report)
    documents = folders.read_folder(
        spark, folder, replace(CRIME_FORMAT, **spanish_separators)
    )
    assert_rows(
        crime.crime_table(reports.Reports(documents)), [(1, 8, "A", 1234, None)]
    )

    folder = write_delivery_file(tmp_path / "income", 1, samples.INCOME)
    downloads = income.parse_downloads(
        folders.read_folder(spark, folder, TextFormat(**spanish_separators))
    )
    amounts_df = (
        income.parse_income(downloads.accepted())
        .filter("cp = '28005'")
        .select("amount")
    )
    assert_rows(amounts_df, [(32500.0,)])


def test_whole_file_and_split_reads_match_for_large_archived_files(spark, data_dir):
    def parse_archive():
        archive_df = LandingZone(spark, data_dir).archive("contact")
        return contacts.parse_exports(
            read_archive(archive_df, CONTACT_FORMAT)
        ).accepted()

    whole_file_rows = collect_rows(parse_archive())
    split_conf = {
        settings.WHOLE_FILE_BYTES: 10_000,
        "spark.sql.files.maxPartitionBytes": 9_000,
    }
    with override_spark_conf(spark, split_conf):
        assert_rows(parse_archive(), whole_file_rows)


def test_strict_scan_error_includes_line_number(spark, tmp_path):
    folder = write_delivery_file(tmp_path, 1, "a;b\n1;2\n1;2;3\n")
    with pytest.raises(ValueError, match="line 3: overlong"):
        scans.scan_delimited(spark, folder, TextFormat())


@pytest.mark.parametrize("options", [{"sep": ""}, {"sep": '"'}, {"skip_rows": -1}])
def test_text_format_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        TextFormat(**options)


def test_each_report_is_parsed_with_its_own_header(spark, tmp_path, any_file_size):
    header = [";1.-Robos;Unnamed: 2;", ";Enero 2019;Enero 2020 ;"]
    body = [
        '"- Municipio de A; B";1; 2 ;',
        "",
        "- Municipio de Ñ;1.234",
        "x;1;2;;extra",
        "NA;NA;3",
    ]
    write_delivery_file(
        tmp_path, 1, samples.make_crime_report(*header, *body, ending="\r\n")
    )
    write_delivery_file(
        tmp_path,
        2,
        samples.make_crime_report(
            ";2.-Hurtos;1.-Robos", ";Enero 2020;Enero 2019", "C;4;5"
        ),
    )
    write_delivery_file(
        tmp_path,
        3,
        samples.make_crime_report(";1.-Otros;", ";Enero 2019;Abril 2019", "D;6;7"),
    )
    write_delivery_file(tmp_path, 4, samples.make_crime_report(*header))
    write_delivery_file(tmp_path, 5, "cut short\n")
    parsed = reports.Reports(folders.read_folder(spark, str(tmp_path), CRIME_FORMAT))
    crime_df = crime.crime_table(parsed)
    assert crime_df.columns[3:] == ["Hurtos_2020", "Robos_2019", "Robos_2020"]
    assert_rows(
        crime_df,
        [
            (1, 8, "A; B", None, 1, 2),
            (1, 10, "Ñ", None, None, None),
            (1, 12, None, None, None, 3),
            (2, 8, "C", 4, 5, None),
        ],
    )
    assert_rows(
        parsed.quarantine().drop("path"),
        [
            (1, 10, "unreadable_count", "Robos_2019", "1.234"),
            (1, 11, "overlong", None, "x;1;2;;extra"),
            (3, None, "clashing_names", None, None),
            (5, None, "no_header", None, None),
        ],
    )


def test_footer_longer_than_body_returns_empty_table(spark, tmp_path):
    content = "\n" * 5 + "1.-Prueba;Unnamed: 1\nEnero 2019;Enero 2020\nPueblo;10\n"
    folder = write_delivery_file(tmp_path, 1, content)
    for footer_rows, expected in [(7, []), (0, [(1, 8, "Pueblo", 10)])]:
        documents = folders.read_folder(
            spark, folder, replace(CRIME_FORMAT, skip_footer=footer_rows)
        )
        crime_df = crime.crime_table(reports.Reports(documents))
        assert crime_df.columns == ["file_id", "line_no", "municipio", "Prueba_2020"]
        assert_rows(crime_df, expected)


def test_flat_header_operators_produce_crime_table_column_names(spark, tmp_path):
    flat_df = scans.scan_flat_header(
        spark, write_delivery_file(tmp_path, 1, samples.CRIME), CRIME_FORMAT
    )
    assert "5.1.-Daños leves_Unnamed: 5_level_1" in flat_df.columns
    normalized_df = columns.drop_artifact_columns(
        columns.normalize_measure_names(
            columns.rename_by_position(flat_df, 0, "Municipio")
        ),
        names=["file_id", "absent"],
    )
    assert normalized_df.filter("line_no = 10").first().asDict() == {
        "Municipio": "- Municipio de Brezal",
        "Robos_con_fuerza_2019": "20",
        "Robos_con_fuerza_2020": "18",
        "1.-Daños_leves_2019": None,
        "1.-Daños_leves_2020": "4",
        "line_no": 10,
    }


def test_extract_archive_preserves_file_bytes_and_metadata(spark, data_dir, tmp_path):
    archive_df = LandingZone(spark, data_dir).archive("contact")
    folder = extract_archive(archive_df, str(tmp_path / "a folder"))
    extracted_bytes = [
        path.read_bytes() for path in Path(folder.removeprefix("file:")).iterdir()
    ]
    assert sorted(extracted_bytes) == sorted(
        row.file_bytes for row in archive_df.collect()
    )
    metadata_df = folders.list_files(spark, folder).drop("path", "size")
    assert_rows(metadata_df, collect_rows(archive_df.drop("file_bytes")))


def test_generic_scan_matches_contact_ingestion(spark, data_dir):
    ingested_df = maintenance.ingest_contact_files(spark, data_dir)
    ingested_df = ingested_df.filter("status = 'ok'").drop("status")
    scanned_df = steps.scan_delimited(spark, data_dir).select(*ingested_df.columns)
    assert_rows(
        scanned_df.join(ingested_df, "file_id", "semi"), collect_rows(ingested_df)
    )


def test_flat_header_scans_include_all_crime_table_rows(spark, data_dir):
    expected_keys = set(
        collect_rows(
            datasets.load_crime_reports(spark, data_dir).select("file_id", "line_no")
        )
    )
    for step, column in [
        (steps.rename_by_position, "Municipio"),
        (steps.normalize_measure_names, "Estafas_2019"),
        (steps.drop_artifact_columns, "7.-Estafas_Enero-marzo 2019"),
    ]:
        df = step(spark, data_dir)
        assert column in df.columns
        assert expected_keys <= set(collect_rows(df.select("file_id", "line_no")))
