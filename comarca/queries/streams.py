"""Queries that run the streaming jobs by replaying landed data in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.contacts import standard_answer_columns
from comarca.queries.inputs import Inputs
from comarca.session import run_concurrently
from comarca.streaming import contacts, crime, income
from comarca.streaming.runner import REPLAY_BATCHES, replay_as_stream


def stream_contact_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the contact stream by caller, postal code and answer."""
    data = Inputs(spark, data_dir)
    stream = replay_as_stream(
        data.contact_log().select("row_id", "dni", "cp", "funnel_q")
    )
    return contacts.append_distinct_answers(stream, data.output())


def stream_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the contact profile incrementally with each micro-batch."""
    data = Inputs(spark, data_dir)
    stream = replay_as_stream(data.contact_log().select("dni", "cp", "funnel_q"))
    profile = contacts.update_contact_profile(stream, data.output()).read()
    return profile.select("cp", "total_dnis", *standard_answer_columns(profile))


def stream_daily_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily answer and caller counts, updating them as late data arrives."""
    data = Inputs(spark, data_dir)
    stream = replay_as_stream(
        data.contact_log().select("dni", "funnel_q", "answered_at")
    )
    return contacts.update_daily_answers(stream, data.output()).read()


def stream_caller_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each caller's answers into visits based on an inactivity gap."""
    data = Inputs(spark, data_dir)
    stream = replay_as_stream(data.contact_log().select("dni", "answered_at"))
    return contacts.update_caller_visits(stream, data.output()).read()


def stream_enrich_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each contact row with the income and crime rate for its postal code and year."""
    data = Inputs(spark, data_dir)
    log = data.contact_log().select("row_id", "cp", "funnel_q", "answered_at")
    stream, panel = run_concurrently(
        spark, lambda: replay_as_stream(log), data.income_crime_panel
    )
    return contacts.enrich_contacts(stream, panel, data.output())


def stream_income_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest published amount for each income figure."""
    data = Inputs(spark, data_dir)
    return income.update_latest_figures(
        replay_as_stream(data.income_revisions()), data.output()
    ).read()


def stream_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain national crime totals from a watched folder of reports."""
    data = Inputs(spark, data_dir)
    target_batch_size = math.ceil(data.archive("crime").count() / REPLAY_BATCHES)
    batch_size = min(max(target_batch_size, 1), crime.FILES_PER_BATCH)
    folder = data.unpacked("crime")
    return crime.update_crime_totals(
        spark, folder, data.output(), files_per_batch=batch_size
    ).read()
