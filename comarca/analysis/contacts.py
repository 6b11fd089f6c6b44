"""Contact log analyses: distinct callers, call funnels and association rules."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.arguments import all_not_null
from comarca.functions.places import parse_postal_code, extract_province
from comarca.functions.text import clean_session_id
from comarca.operators.skew import broadcast_if_small, has_large_group
from comarca.plans.contacts import ANSWER_KEY, with_total_rows
from comarca.storage.scratch import materialize


def rollup_distinct_callers(log: DataFrame) -> DataFrame:
    """Compute exact distinct caller counts per answer at postal code, province and country level.

    Rows with a null `answer` hold the distinct count across all answers.
    """
    grouping_sets = [["province", "cp"], ["province"], []]
    geo_level = (
        F.when(F.col("cp").isNotNull(), "code")
        .when(F.col("province").isNotNull(), "province")
        .otherwise("country")
    )
    caller_count = (
        F.when(F.col("cp").isNotNull(), F.col("in_code"))
        .when(F.col("province").isNotNull(), F.col("in_province"))
        .otherwise(F.col("in_country"))
    )
    return (
        _count_persons_per_code(log)
        .withColumn("province", extract_province("cp"))
        .groupingSets(
            [[*keys, "answer"] for keys in grouping_sets], "province", "cp", "answer"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("in_code", "in_province", "in_country")
            )
        )
        .select(
            geo_level.alias("geo_level"),
            "province",
            "cp",
            "answer",
            caller_count.alias("dnis"),
        )
    )


def _count_persons_per_code(log: DataFrame) -> DataFrame:
    """Compute the person counts `in_code`, `in_province` and `in_country` per `cp` and `answer`.

    Each person is counted only on their first row in each area, ordered by postal code, which makes
    the counts additive. Rows are deduplicated first, so a person has one row per postal code and
    answer however often they call.
    """

    def count_first_in_area(area: Column, previous_area: Column) -> Column:
        return F.count_if(~area.eqNullSafe(previous_area))

    rows = log.select("dni", parse_postal_code("cp").alias("cp"), "funnel_q").filter(
        all_not_null("dni", "cp")
    )
    window = Window.partitionBy("dni", "answer").orderBy("cp")
    return (
        with_total_rows(rows.distinct())
        .withColumn("previous", F.lag("cp").over(window))
        .groupBy("cp", "answer")
        .agg(
            count_first_in_area(F.col("cp"), F.col("previous")).alias("in_code"),
            count_first_in_area(
                extract_province("cp"), extract_province("previous")
            ).alias("in_province"),
            F.count_if(F.isnull("previous")).alias("in_country"),
        )
    )


def aggregate_calls(log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per call, with its caller, postal code and start and end times.

    `route` holds the call's distinct answers in the order they were given.
    """
    rows = (
        log.withColumn("session_id", clean_session_id("sessionid"))
        .filter("sessionid IS NOT NULL")
        .selectExpr(
            "session_id",
            "struct(answered_at IS NULL, answered_at, row_id, dni, cp, funnel_q) AS turn",
            "1L AS log_rows",
            "answered_at AS ended_at",
        )
    )
    if has_large_group(rows, ["session_id"]):
        rows = _compact_call_rows(rows)
    sessions = rows.groupBy("session_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.sum("log_rows").alias("log_rows"),
        F.max("ended_at").alias("ended_at"),
    )
    return sessions.selectExpr(
        "session_id",
        "get(array_compact(turns.dni), 0) AS dni",
        "get(array_compact(turns.cp), 0) AS cp",
        "log_rows",
        "turns[0].answered_at AS started_at",
        "ended_at",
        "array_distinct(array_compact(turns.funnel_q)) AS route",
    )


def _compact_call_rows(rows: DataFrame) -> DataFrame:
    """Pre-aggregate each call to at most four rows per distinct answer.

    The final result is unchanged, because the only turns it depends on are the first with each
    answer, the first with a non-null `dni` and the first with a non-null `cp`.
    """
    dedup_key = F.expr("struct(turn.funnel_q, turn.dni IS NULL, turn.cp IS NULL)")
    return rows.groupBy("session_id", dedup_key).agg(
        F.min("turn").alias("turn"),
        F.sum("log_rows").alias("log_rows"),
        F.max("ended_at").alias("ended_at"),
    )


def build_call_funnel(calls: DataFrame) -> DataFrame:
    """Count the calls that reach each route prefix and the calls that end there.

    `step_share` is the conversion rate from the parent prefix, which is one answer shorter.
    """
    route_counts = materialize(calls.groupBy("route").count())
    steps = materialize(
        route_counts.selectExpr("*", "explode(sequence(0, size(route))) AS depth")
        .selectExpr(
            "depth",
            "array_join(slice(route, 1, depth), '>') AS route",
            "array_join(slice(route, 1, greatest(depth - 1, 0)), '>') AS parent",
            "count",
            "if(depth = size(route), count, 0) AS stopped",
        )
        .groupBy("depth", "route")
        .agg(
            F.sum("count").alias("sessions"),
            F.sum("stopped").alias("stopped"),
            F.min("parent").alias("parent"),
        )
    )
    parents = steps.selectExpr(
        "depth + 1 AS depth", "route AS parent", "sessions AS reached"
    )
    return steps.join(parents, ["depth", "parent"]).selectExpr(
        "depth", "route", "sessions", "stopped", "sessions / reached AS step_share"
    )


def mine_association_rules(
    log: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between each caller's answers with parallel FP-growth.

    An answer whose row count is below the minimum support count cannot appear in a rule. These
    answers are pruned before baskets are collected, which bounds the basket size of placeholder
    IDs.
    """
    answers = log.select(*ANSWER_KEY).filter(all_not_null(*ANSWER_KEY))
    basket_count = answers.select("dni", "cp").distinct().count()
    min_count = max(1, math.ceil(min_support * basket_count))
    frequent_answers = (
        answers.groupBy("funnel_q").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        answers.join(broadcast_if_small(frequent_answers), "funnel_q", "left")
        .groupBy("dni", "cp")
        .agg(F.expr("collect_set(funnel_q) FILTER (WHERE count IS NOT NULL) AS items"))
    )
    # Subtract 0.5 so that floating-point error cannot change the minimum support count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(basket_count, 1),
        minConfidence=min_confidence,
    )
    return fp_growth.fit(baskets).associationRules.select(
        F.array_join(F.array_sort("antecedent"), "+").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * basket_count).cast("long").alias("baskets"),
        "confidence",
        "lift",
    )
