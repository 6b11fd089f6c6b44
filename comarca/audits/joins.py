"""Audits of unmatched keys and fan-out in the crime and contact joins.

These need only the join keys of the income summary, the crime table and the contact profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.places import parse_postal_code
from comarca.functions.text import normalize_key
from comarca.operators.spelling import fuzzy_match_pairs, normalize_name
from comarca.plans.income import AREA_YEAR_KEY
from comarca.storage.scratch import materialize


def find_unmatched_names(summary: DataFrame, crime: DataFrame) -> DataFrame:
    """Find municipality names present on only one `side` of the income-crime join.

    `lost_rows` is the number of rows that the inner join drops for each name.
    """
    names = summary.select(normalize_key("municipios"), F.lit(True)).union(
        crime.select(normalize_key("municipio"), F.lit(False))
    )
    return (
        names.toDF("municipio", "in_income")
        .filter("municipio IS NOT NULL")
        .groupBy("municipio")
        .agg(
            F.count_if("in_income").alias("income_rows"),
            F.count("*").alias("lost_rows"),
        )
        .filter("income_rows IN (0, lost_rows)")
        .selectExpr(
            "municipio", "if(income_rows > 0, 'income', 'crime') AS side", "lost_rows"
        )
    )


def suggest_matches(unmatched: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match each unmatched crime name to the closest unmatched income name, if any.

    Matching ignores case and accents and allows up to `max_edits` edits. `equally_close` counts the
    candidates tied at the minimum `distance`, and `suggestion` is the first of them in sort order.
    """
    names = materialize(unmatched.withColumn("folded", normalize_name("municipio")))
    crime_names = names.filter("side = 'crime'").selectExpr(
        "municipio", "folded AS left"
    )
    candidates = (
        names.filter("side = 'income'")
        .groupBy(F.col("folded").alias("right"))
        .agg(F.min("municipio").alias("suggestion"), F.count("*").alias("spellings"))
    )
    best_matches = (
        fuzzy_match_pairs(
            crime_names.select("left"), candidates.select("right"), max_edits
        )
        .join(candidates, "right")
        .groupBy("left", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum("spellings").alias("spellings"),
        )
        .groupBy("left")
        .agg(F.min(F.struct("distance", "suggestion", "spellings")).alias("best"))
    )
    return crime_names.join(best_matches, "left", "left").selectExpr(
        "municipio",
        "best.suggestion",
        "best.distance",
        "coalesce(best.spellings, 0) AS equally_close",
    )


def compute_postal_code_coverage(
    log: DataFrame, summary: DataFrame, crime: DataFrame
) -> DataFrame:
    """Return each raw postal code in the log with a `status`: `joined`, or why it fails to join."""
    crime_names = crime.select(normalize_key("municipio").alias("municipio")).distinct()
    income_codes = (
        summary.join(
            crime_names, normalize_key("municipios") == F.col("municipio"), "left"
        )
        .groupBy(F.col("cp").alias("code"))
        .agg((F.count("municipio") > 0).alias("has_crime"))
    )
    status = (
        F.when(F.col("cp").isNull(), "missing")
        .when(F.col("code").isNull(), "malformed")
        .when(F.col("has_crime").isNull(), "no_income")
        .when(~F.col("has_crime"), "no_crime")
        .otherwise("joined")
    )
    return (
        log.groupBy("cp")
        .agg(F.count("*").alias("log_rows"), F.count_distinct("dni").alias("dnis"))
        .withColumn("code", parse_postal_code("cp"))
        .join(income_codes, "code", "left")
        .select("cp", status.alias("status"), "log_rows", "dnis")
    )


def find_join_fanout(
    summary: DataFrame, crime: DataFrame, profile: DataFrame
) -> DataFrame:
    """Find the income rows that fan out to multiple rows in the enriched table.

    Fan-out is computed from row counts per join key, without building the enriched table.
    """
    crime_key_counts = crime.groupBy(normalize_key("municipio").alias("name")).agg(
        F.count("*").alias("crime_matches")
    )
    contact_key_counts = profile.groupBy(normalize_key("cp").alias("cp")).count()
    return (
        summary.join(crime_key_counts, normalize_key("municipios") == F.col("name"))
        .join(contact_key_counts, "cp", "left")
        .selectExpr(
            *AREA_YEAR_KEY,
            "crime_matches",
            "coalesce(count, 0) AS contact_matches",
            "crime_matches * coalesce(count, 1) AS final_rows",
        )
        .filter("final_rows > 1")
    )
