"""Sessionization using intervals (`started_at`, `ended_at`) with a `log_rows` count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def events_to_intervals(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one interval per key and time bucket of `gap_seconds`.

    Events in the same bucket always belong to the same session. This caps a key's intervals at the
    number of buckets, so even a hot key can be sorted in a single task.
    """
    bucket = F.floor(F.unix_seconds(time_col) / gap_seconds).alias("_slot")
    intervals = events.groupBy(key, bucket).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("log_rows"),
    )
    return intervals.drop("_slot")


def merge_intervals(intervals: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(prev_max_end)
    return (
        intervals.withColumn("_starts", idle_micros > gap_seconds * 1_000_000)
        .withColumn("_session", F.count_if("_starts").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("log_rows").alias("log_rows"),
        )
        .drop("_session")
    )
