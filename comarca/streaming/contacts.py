"""Streaming jobs on contact rows. Results are independent of batch size and arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.functions.dates import utc_date
from comarca.functions.text import strip
from comarca.operators.columns import dedupe_names
from comarca.operators.distinct import PIVOT_VALUE, dedupe_stream
from comarca.operators.intervals import events_to_intervals, merge_intervals
from comarca.operators.medians import median_by
from comarca.operators.skew import broadcast_if_small
from comarca.plans.contacts import ANSWER_KEY, STANDARD_ANSWERS
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import materialize
from comarca.streaming.runner import append_to, for_each_batch, upsert_into


def append_distinct_answers(contacts: DataFrame, output: str) -> DataFrame:
    """Deduplicate on person, postal code and answer, and append new rows to `distinct_answers`."""
    deduped = dedupe_stream(contacts.select(*ANSWER_KEY, "row_id"), ANSWER_KEY)
    return append_to(deduped, f"{output}/distinct_answers")


def update_contact_profile(
    contacts: DataFrame, output: str, answers: Sequence[str] = STANDARD_ANSWERS
) -> KeyedTable:
    """Update `live_contact_profile` with distinct persons per postal code, in total and by answer."""
    # Emit each row a second time with a null answer, which is used to count the total.
    answer_and_null = F.explode(F.array("funnel_q", F.lit(None))).alias("funnel_q")
    exploded = contacts.filter("cp IS NOT NULL").select("dni", "cp", answer_and_null)
    deduped = dedupe_stream(exploded, ANSWER_KEY)
    answer, person = F.col("funnel_q"), F.col("dni")
    pivot_names = dedupe_names(["cp", "total_dnis", *answers])[2:]
    pivot_cols = [
        F.when(F.count(answer) > 0, F.count(F.when(answer == value, person))).alias(
            name, metadata={PIVOT_VALUE: value}
        )
        for value, name in zip(answers, pivot_names, strict=True)
    ]
    total = F.count(F.when(answer.isNull(), person)).alias("total_dnis")
    table = KeyedTable(contacts.sparkSession, f"{output}/live_contact_profile", ["cp"])
    return upsert_into(deduped.groupBy("cp").agg(total, *pivot_cols), table)


def update_daily_answers(contacts: DataFrame, output: str) -> KeyedTable:
    """Update `daily_answers` with row and person counts per UTC day and answer, including late rows."""
    group_keys = ["answer_date", "answer"]
    rows = contacts.select(
        utc_date("answered_at").alias("answer_date"),
        F.col("funnel_q").alias("answer"),
        "dni",
    ).filter(all_not_null(*group_keys))
    distinct_persons = dedupe_stream(rows.dropna(), rows.columns)
    counts = (
        rows.withColumn("is_row", F.lit(True))
        .unionByName(distinct_persons.withColumn("is_row", F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_row").alias("log_rows"),
            F.count_if(~F.col("is_row")).alias("dnis"),
        )
    )
    table = KeyedTable(contacts.sparkSession, f"{output}/daily_answers", group_keys)
    return upsert_into(counts, table)


def update_caller_visits(
    contacts: DataFrame, output: str, idle_seconds: int = 30 * 60
) -> KeyedTable:
    """Update `caller_visits` by sessionizing each person's answers with an `idle_seconds` gap.

    A late row may extend a visit or bridge two, so the stored visits of every person in a batch
    are merged with the new rows and upserted. Spark's session windows would need either a
    watermark or a rewrite of all visits after every batch.
    """
    table = KeyedTable(contacts.sparkSession, f"{output}/caller_visits", ["dni"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.fact("batch_id") == batch_id:
            return
        visits = materialize(
            events_to_intervals(batch, "dni", "answered_at", idle_seconds)
        )
        if table.exists():
            visits = visits.unionByName(table.lookup(visits))
        table.upsert(merge_intervals(visits, "dni", idle_seconds), batch_id=batch_id)

    for_each_batch(
        contacts.select("dni", "answered_at").dropna(), merge_batch, table.path
    )
    return table


def enrich_contacts(contacts: DataFrame, panel: DataFrame, output: str) -> DataFrame:
    """Join income and crime rate on postal code and year, and append to `enriched_contacts`.

    The panel is first aggregated to one row per postal code and year, and materialized. With
    five-digit codes that is small enough to broadcast, which avoids shuffling the stream and
    makes key skew harmless.
    """
    lookup = broadcast_if_small(
        materialize(_aggregate_panel_by_code_year(materialize(panel))),
        max_rows=1_000_000,
    )
    join_condition = [
        strip("cp") == F.col("code"),
        F.year(utc_date("answered_at")) == F.col("periodo"),
    ]
    enriched = contacts.join(lookup, join_condition, "left").selectExpr(
        "row_id",
        "cp",
        "funnel_q",
        "coalesce(areas, 0) AS areas",
        "income",
        "crime_rate",
    )
    return append_to(enriched, f"{output}/enriched_contacts")


def _aggregate_panel_by_code_year(panel: DataFrame) -> DataFrame:
    group_keys = ["cp", "periodo"]
    crime_rate = F.expr(
        "try_divide(sum(crimes) FILTER (WHERE sections > 0), sum(sections))"
    )
    totals = panel.groupBy(*group_keys).agg(
        F.count("*").alias("areas"), crime_rate.alias("crime_rate")
    )
    median_incomes = median_by(panel, group_keys, "income", "income")
    return totals.join(median_incomes, group_keys).withColumnRenamed("cp", "code")
