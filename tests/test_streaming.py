"""Tests for streaming jobs with restarts, failed batches and late data. Inputs are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from comarca.jobs import crime_updates
from comarca.queries import streams
from comarca.sources.landing import LandingZone
from comarca.streaming import crime, income
from comarca.streaming.runner import for_each_batch, replay_as_stream
from tests import samples
from tests.helpers import assert_rows, write_delivery_file, collect_rows, fail_at_commit

CONTACTS_SCHEMA = (
    "row_id long, dni string, cp string, funnel_q string, answered_at timestamp"
)


def timestamp_at(minutes):
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path):
    batches = []
    stream_df = replay_as_stream(spark.range(1000))
    for_each_batch(
        stream_df,
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
        str(tmp_path),
    )
    assert len(batches) > 1
    assert sorted(row for batch in batches for row in batch) == [
        (i,) for i in range(1000)
    ]


def test_contact_stream_deduplicates_answers(spark, data_dir):
    source_rows = collect_rows(
        LandingZone(spark, data_dir)
        .contact_log()
        .select("dni", "cp", "funnel_q", "row_id")
    )
    deduplicated_df = streams.stream_contact_dedupe(spark, data_dir)
    assert_rows(deduplicated_df.drop("row_id"), {row[:3] for row in source_rows})
    assert set(collect_rows(deduplicated_df)) <= set(source_rows)


def test_corrected_report_lowers_crime_totals(spark, tmp_path):
    header = [";1.-Robos", ";Enero-marzo 2020"]
    initial_report = samples.make_crime_report(
        *header, "- Municipio de A;5", "- Municipio de B;7", "REGIÓN;12"
    )
    input_dir = write_delivery_file(tmp_path / "in", 1, initial_report)
    output_dir = str(tmp_path / "out")
    totals_table = crime.update_crime_totals(spark, input_dir, output_dir)
    assert_rows(totals_table.read(), [("Robos", "Enero-marzo", 2020, 2, 12)])
    write_delivery_file(
        tmp_path / "in", 2, samples.make_crime_report(*header, "- Municipio de A;1")
    )
    write_delivery_file(tmp_path / "in", 3, "not a report")
    write_delivery_file(tmp_path / "in", 4, b"")
    with fail_at_commit(3):
        crime.update_crime_totals(spark, input_dir, output_dir)
    crime.update_crime_totals(spark, input_dir, output_dir)
    assert_rows(totals_table.read(), [("Robos", "Enero-marzo", 2020, 2, 8)])
    quarantine_df = crime_updates.get_quarantine_table(spark, output_dir).read()
    assert_rows(
        quarantine_df.select("file_id", "reason"), [(3, "no_header"), (4, "empty")]
    )


def test_restart_applies_pending_counts_to_totals(spark, tmp_path):
    header = [";1.-Robos", ";Enero-marzo 2020"]
    output_dir = str(tmp_path / "out")
    municipality_lines = [f"- Municipio de {name};5" for name in "ABC"]
    input_dir = write_delivery_file(
        tmp_path / "in", 1, samples.make_crime_report(*header, *municipality_lines)
    )
    totals_table = crime.update_crime_totals(spark, input_dir, output_dir)
    write_delivery_file(
        tmp_path / "in", 2, samples.make_crime_report(*header, "- Municipio de A;1")
    )
    with fail_at_commit(2):
        crime.update_crime_totals(spark, input_dir, output_dir)
    assert_rows(totals_table.read(), [("Robos", "Enero-marzo", 2020, 3, 15)])
    committed_folders = crime.update_crime_totals(
        spark, input_dir, output_dir
    ).folders()
    assert_rows(totals_table.read(), [("Robos", "Enero-marzo", 2020, 3, 11)])
    assert (
        crime.update_crime_totals(spark, input_dir, output_dir).folders()
        == committed_folders
    )
