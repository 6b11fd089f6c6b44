"""Disambiguation of municipalities that share a name, using neighbouring crime report lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import strip
from comarca.operators.ordered import with_nearest_value
from comarca.operators.skew import salted_join
from comarca.storage.scratch import materialize


def resolve_namesakes(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Resolve each report line to one postal code `cp` among the `candidates` with its name.

    `lines` has `report_id`, `line_no` and `municipio`, and `areas` has `municipios` and `cp`. A
    report covers one region, whose codes are numerically close. The nearest line with a single
    candidate (the earlier on a tie) therefore provides a reference code, `guide`, and the candidate
    closest to it (the lowest on a tie) is selected. `status` is unique, resolved, ambiguous (no
    reference code) or unmatched. Lines are never joined to all of their candidates.
    """
    codes = materialize(
        areas.select(strip("municipios").alias("municipio"), "cp").distinct()
    )
    candidate_counts = codes.groupBy("municipio").agg(
        F.count("*").alias("candidates"),
        F.expr("if(count(*) = 1, min(cp), NULL) AS own"),
    )
    lines = materialize(lines.select("report_id", "line_no", "municipio"))
    lines = materialize(
        salted_join(lines, candidate_counts, ["municipio"], "left").fillna(
            {"candidates": 0}
        )
    )
    lines = materialize(
        with_nearest_value(lines, ["report_id"], "line_no", "own", "guide")
    )

    is_resolvable = F.expr("candidates > 1 AND guide IS NOT NULL")
    lines_and_codes = lines.filter(is_resolvable).unionByName(
        codes, allowMissingColumns=True
    )
    lines_and_codes = lines_and_codes.withColumn(
        "number", F.coalesce("cp", "guide").try_cast("long")
    )
    resolved = with_nearest_value(
        lines_and_codes, ["municipio"], "number", "cp", "chosen"
    ).filter("cp IS NULL")
    status = (
        F.when(is_resolvable, "resolved")
        .when(F.col("candidates") > 1, "ambiguous")
        .when(F.col("candidates") == 1, "unique")
        .otherwise("unmatched")
    )
    return resolved.unionByName(
        lines.filter(~is_resolvable), allowMissingColumns=True
    ).select(
        "report_id",
        "line_no",
        "municipio",
        "candidates",
        status.alias("status"),
        F.coalesce("own", "chosen").alias("cp"),
    )
