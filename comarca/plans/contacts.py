"""Deduplication of contact-centre answers and distinct person counts per postal code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.arguments import string_array_literal
from comarca.operators.columns import (
    collect_pivot_values,
    quote_identifier,
    require_columns,
    tagged_columns,
    dedupe_names,
)
from comarca.operators.distinct import PIVOT_VALUE, dedupe_by_key, distinct_profile
from comarca.sources.documents import Documents
from comarca.sources.records import Records, parse_records

# Columns present in every contact export: session ID, person ID, postal code and answer.
REQUIRED_COLUMNS = ("sessionID", "DNI", "CP", "funnel_Q")
OPTIONAL_COLUMNS = ("phone_token", "answered_at", "notes")

# The questionnaire's predefined options. Agents also enter free-text answers.
DWELLING_TYPES = ("Piso", "Chalet", "Adosado", "Estudio")
TENURE_TYPES = ("Propiedad", "Alquiler")
USE_TYPES = ("Habitual", "Vacacional")
PROTECTION_TYPES = ("Alarma", "Rejas", "Perro", "Ninguna")
STANDARD_ANSWERS = tuple(
    sorted(DWELLING_TYPES + TENURE_TYPES + USE_TYPES + PROTECTION_TYPES)
)

ANSWER_KEY = ["dni", "cp", "funnel_q"]


def parse_exports(
    documents: Documents, optional: Sequence[str] = OPTIONAL_COLUMNS
) -> Records:
    """Parse contact exports into string columns named as in the landed contact log."""
    column_mapping = {name: name.lower() for name in (*REQUIRED_COLUMNS, *optional)}
    return parse_records(documents, column_mapping, required=REQUIRED_COLUMNS)


def dedupe_answers(contact_log: DataFrame) -> DataFrame:
    """Deduplicate by person, postal code and answer, keeping the first row logged."""
    return dedupe_by_key(contact_log, ANSWER_KEY, order_by=["row_id"])


def contact_profile(
    contact_log: DataFrame, answers: Sequence[str] | None = None
) -> DataFrame:
    """Count distinct persons per postal code, overall (`total_dnis`) and per answer.

    If `answers` is omitted, every answer in the data gets a column. An answer that nobody in a
    postal code gave is 0, but all answer columns are null for a code with no answers at all.
    """
    require_columns(contact_log, REQUIRED_COLUMNS, "the contact log")
    return distinct_profile(contact_log, "cp", "funnel_q", "dni", "total_dnis", answers)


def with_total_rows(df: DataFrame) -> DataFrame:
    """Emit each row that has a postal code twice: with its `answer`, and with null for the total."""
    answer_and_total = F.explode(F.array("funnel_q", F.lit(None)))
    return df.filter("cp IS NOT NULL").withColumn("answer", answer_and_total)


def answer_counts(contact_log: DataFrame) -> DataFrame:
    """Return the profile in long format: `dnis` per `cp` and `answer`, where null is the total."""
    require_columns(contact_log, ANSWER_KEY, "the contact log")
    return (
        with_total_rows(contact_log)
        .groupBy("cp", "answer")
        .agg(F.count_distinct("dni").alias("dnis"))
    )


def collect_answers(counts: DataFrame) -> list[str]:
    """Collect the distinct answers that become columns when `counts` is pivoted."""
    return collect_pivot_values(counts, "answer")


def pivot_answer_counts(
    counts: DataFrame, answers: Sequence[str] | None = None, totals: Sequence[str] = ()
) -> DataFrame:
    """Pivot `answer_counts` into a `contact_profile`. `totals` names extra per-code counts."""
    answers = collect_answers(counts) if answers is None else list(answers)
    answer_array = string_array_literal(answers)
    indexed = counts.withColumn(
        "place", F.array_position(answer_array, F.col("answer"))
    )
    total_cols = {"total_dnis": "dnis", **{name: name for name in totals}}
    column_names = dedupe_names(["cp", *total_cols, *answers])[len(total_cols) + 1 :]
    # `place` is null on total rows, so a code without any answers gets null in every answer column.
    answer_aggs = (
        F.expr(f"sum(int(place = {position}) * dnis)").alias(
            name, metadata={PIVOT_VALUE: answer}
        )
        for position, (answer, name) in enumerate(
            zip(answers, column_names, strict=True), start=1
        )
    )
    total_aggs = (
        F.expr(f"max({c}) FILTER (WHERE answer IS NULL) AS {n}")
        for n, c in total_cols.items()
    )
    return indexed.groupBy("cp").agg(*total_aggs, *answer_aggs)


def unpivot_profile(profile: DataFrame) -> DataFrame:
    """Unpivot a profile to one row per postal code and answer, including the source column name."""
    answer_cols = tagged_columns(profile, PIVOT_VALUE)
    entries = F.arrays_zip(
        string_array_literal(answer_cols.values()).alias("answer"),
        string_array_literal(answer_cols).alias("column_name"),
        F.array(*map(quote_identifier, answer_cols)).cast("array<long>").alias("dnis"),
    )
    return profile.select("cp", "total_dnis", F.inline(entries)).select(
        "cp", "answer", "column_name", "total_dnis", "dnis"
    )


def standard_answer_columns(df: DataFrame) -> list[Column]:
    """Return the twelve standard answer columns of a profile, filling in any that `df` lacks."""
    answer_cols = {
        answer: quote_identifier(name)
        for name, answer in tagged_columns(df, PIVOT_VALUE).items()
    }
    # A missing answer defaults to 0 where the other answers are non-null, and to null elsewhere.
    default_expr = f"{next(iter(answer_cols.values()), 'bigint(NULL)')} * 0"
    return [
        F.expr(f"{answer_cols.get(answer, default_expr)} AS {answer.lower()}")
        for answer in STANDARD_ANSWERS
    ]
