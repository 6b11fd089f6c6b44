"""Header checks and reconciliation of totals for crime reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.plans.crime import REGION_PREFIX, TOTAL, is_main_type, municipality_label
from comarca.sources.reports import Reports


def build_header_catalog(reports: Reports) -> DataFrame:
    """Return one row per report and header position, with its labels, column name and status."""
    position = F.col("column_no")
    name = F.col("measure")
    measure_at_position = F.get(
        F.filter("measures", lambda m: m["column_no"] == position), 0
    )["measure"]
    name_count = F.size(F.filter("measures.measure", lambda other: other == name))
    status = (
        F.when(position == 0, "label")
        .when(name.isNull(), "dropped")
        .when(name_count > 1, "clash")
        .otherwise("measure")
    )
    return (
        reports.heads.filter("size(header) = 2")
        .select(reports.key, "measures", F.inline("columns"))
        .withColumn("measure", measure_at_position)
        .select(
            reports.key,
            "column_no",
            "upper_label",
            "lower_label",
            F.when(position == 0, "Municipio").otherwise(name).alias("column_name"),
            status.alias("status"),
        )
    )


def find_total_mismatches(reports: Reports) -> DataFrame:
    """Find the rows and years whose `stated` total differs from the sum of the main crime types."""
    count = F.col("count")
    is_main = is_main_type("type")
    return (
        reports.cells(reports.rows().select("*", municipality_label()))
        .filter("year IS NOT NULL")
        .groupBy(reports.key, "line_no", F.col("year").alias("periodo"), "municipio")
        .agg(
            F.max(F.when(F.col("type") == TOTAL, count)).alias("stated"),
            F.coalesce(F.sum(F.when(is_main, count)), F.lit(0)).alias("summed"),
            F.count_if(is_main & count.isNull()).alias("null_cells"),
        )
        .filter("stated <> summed")
    )


def reconcile_region_totals(reports: Reports) -> DataFrame:
    """Compare each report's first region row with the sum of all its other rows, per measure."""
    region_line_no = F.when(
        municipality_label().startswith(REGION_PREFIX), F.col("line_no")
    )
    return (
        reports.cells(reports.rows().withColumn("region_line", region_line_no))
        .groupBy(reports.key, "measure")
        .agg(
            F.count("region_line").alias("region_lines"),
            F.min_by("count", "region_line").alias("stated"),
            F.sum("count").alias("all_lines"),
        )
        .filter("region_lines > 0")
        .withColumn("summed", F.expr("coalesce(all_lines, 0) - coalesce(stated, 0)"))
        .selectExpr(
            reports.key, "measure", "stated", "summed", "stated - summed AS gap"
        )
    )
