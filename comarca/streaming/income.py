"""Streaming job on income revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.numbers import parse_number
from comarca.jobs.income_updates import FIGURE_KEY, revision_precedence
from comarca.operators.distinct import dedupe_stream
from comarca.storage.keyed import KeyedTable
from comarca.streaming.runner import upsert_into


def update_latest_figures(revisions: DataFrame, output: str) -> KeyedTable:
    """Update `latest_figures` with each figure's latest published amount and revision count.

    Duplicate revisions are counted once, and a late-arriving revision never overwrites a newer one.
    """
    revision = F.struct(
        "revision_id", "published_at", parse_number("total").alias("amount")
    )
    figures = (
        dedupe_stream(revisions, ["revision_id"])
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max_by(revision, revision_precedence()).alias("winner"),
            F.count("*").alias("n"),
        )
        .selectExpr(*FIGURE_KEY, "winner.*", "n AS revisions")
    )
    table = KeyedTable(revisions.sparkSession, f"{output}/latest_figures", FIGURE_KEY)
    return upsert_into(figures, table)
