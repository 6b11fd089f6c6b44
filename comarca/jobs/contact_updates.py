"""Incrementally merge contact deliveries into the contact profile without double counting.

Distinct counts are not additive, so the deduplicated answers behind the profile are stored too.
The counts table records the answers version it reflects (`shows`) and is refreshed from the
buckets changed since then. If a job fails between two table writes, the next run completes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.columns import require_columns, tagged_columns
from comarca.operators.distinct import PIVOT_VALUE
from comarca.plans import contacts
from comarca.storage.keyed import KeyedTable


def get_profile_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the contact profile table. `new_dnis` counts the persons added by deliveries."""
    return KeyedTable(spark, f"{output}/merged_contact_profile", ["cp"])


def get_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the profile counts in long format, with one row per postal code and answer.

    This format supports any number of distinct answers.
    """
    return KeyedTable(spark, f"{output}/merged_contact_counts", ["cp"])


def get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of rejected files and records from all merged deliveries."""
    return KeyedTable(spark, f"{output}/contact_deliveries_quarantine", ["file_id"])


def initialize_contact_tables(log: DataFrame, output: str) -> KeyedTable:
    """Initialize the answers, counts and profile tables from the contact log."""
    require_columns(log, contacts.REQUIRED_COLUMNS, "the contact log")
    spark = log.sparkSession
    answers = _get_answers_table(spark, output)
    answers.replace(
        answers.one_per_key(_select_answers(log)).withColumn("in_history", F.lit(True))
    )
    counts = get_counts_table(spark, output).replace(
        _count_persons_per_answer(answers.read()), shows=answers.version()
    )
    return get_profile_table(spark, output).replace(
        _pivot_counts(counts.read()), shows=counts.version()
    )


def merge_contact_batch(records: DataFrame, output: str) -> KeyedTable:
    """Insert new answers and recompute the counts for the affected postal code buckets."""
    spark = records.sparkSession
    incoming_df = (
        _select_answers(records).distinct().withColumn("in_history", F.lit(False))
    )
    answers = _get_answers_table(spark, output).insert_new(incoming_df)
    counts = get_counts_table(spark, output)
    profile = get_profile_table(spark, output)
    if stale_buckets := answers.changed_buckets(since=counts.fact("shows")):
        counts.upsert(
            _count_persons_per_answer(answers.read_buckets(stale_buckets)),
            shows=answers.version(),
        )
    if stale_buckets := counts.changed_buckets(since=profile.fact("shows")):
        changed_df = counts.read_buckets(stale_buckets)
        pivot_values = sorted(
            tagged_columns(profile.read_buckets([]), PIVOT_VALUE).values()
        )
        if set(contacts.collect_answers(changed_df)) <= set(pivot_values):
            profile.upsert(
                _pivot_counts(changed_df, pivot_values), shows=counts.version()
            )
        else:
            # A new answer adds a pivot column, so the schema change requires a full rewrite.
            profile.replace(_pivot_counts(counts.read()), shows=counts.version())
    return profile


def _get_answers_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/contact_answers", contacts.ANSWER_KEY, bucket_by=["cp"]
    )


def _select_answers(df: DataFrame) -> DataFrame:
    return df.filter("cp IS NOT NULL").select(*contacts.ANSWER_KEY)


def _count_persons_per_answer(answers: DataFrame) -> DataFrame:
    # Stored answers are already deduplicated, so only the total rows need grouping by person.
    person = F.when(F.isnull("answer"), F.col("dni")).alias("person")
    grouped = contacts.with_total_rows(answers).groupBy("cp", "answer", person)
    grouped = grouped.agg(
        F.expr("count(dni) AS given"),
        F.expr("count(dni) FILTER (WHERE in_history) AS known"),
    )
    dnis = F.expr("sum(if(answer IS NULL, least(given, 1), given))")
    historical_dnis = F.expr("sum(if(answer IS NULL, least(known, 1), known))")
    return grouped.groupBy("cp", "answer").agg(
        dnis.alias("dnis"), (dnis - historical_dnis).alias("new_dnis")
    )


def _pivot_counts(counts: DataFrame, answers: list[str] | None = None) -> DataFrame:
    return contacts.pivot_answer_counts(counts, answers, totals=["new_dnis"])
