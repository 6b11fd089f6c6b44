"""Audits of duplicates and placeholder IDs in the contact log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import clean_session_id
from comarca.operators.distinct import count_distinct_by
from comarca.plans.contacts import ANSWER_KEY, DWELLING_TYPES


def summarize_duplicates(log: DataFrame) -> DataFrame:
    """Summarise duplicate rows, repeat callers and conflicting dwelling answers per postal code."""
    rows = log.filter("cp IS NOT NULL").withColumn(
        "session", clean_session_id("sessionid")
    )
    answer_stats = rows.groupBy(*ANSWER_KEY).agg(
        F.count("*").alias("log_rows"),
        F.min("session").alias("first_session"),
        F.max("session").alias("last_session"),
    )
    caller_stats = answer_stats.groupBy("cp", "dni").agg(
        F.sum("log_rows").alias("log_rows"),
        F.count("*").alias("kept_rows"),
        (F.min("first_session") < F.max("last_session")).alias("called_again"),
        (F.count_if(F.col("funnel_q").isin(*DWELLING_TYPES)) > 1).alias("conflicts"),
    )
    code_stats = caller_stats.groupBy("cp").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("kept_rows").alias("kept_rows"),
        F.expr("count(dni) FILTER (WHERE called_again) AS repeat_callers"),
        F.expr("count(dni) FILTER (WHERE conflicts) AS conflicting_callers"),
    )
    return code_stats.join(
        count_distinct_by(rows, ["cp"], "session", "sessions"), "cp"
    ).select(
        "cp",
        "log_rows",
        "kept_rows",
        "sessions",
        "repeat_callers",
        "conflicting_callers",
    )


def find_frequent_callers(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find likely placeholder IDs: those on at least `min_share` of the rows with a non-null ID.

    A frequent-items sketch returns at most `2 / min_share` candidates, with no false negatives.
    Only the candidates are counted exactly, which avoids shuffling all IDs.
    """
    ids = log.select("dni").dropna()
    candidates = ids.freqItems(["dni"], support=min_share / 2).first()[0]
    counts = ids.groupBy(
        F.when(F.col("dni").isin(candidates), F.col("dni")).alias("dni")
    ).count()
    total_rows = counts.agg(F.sum("count")).scalar()
    frequent_ids = counts.dropna().filter(F.col("count") >= min_share * total_rows)
    return frequent_ids.withColumnRenamed("count", "log_rows")
