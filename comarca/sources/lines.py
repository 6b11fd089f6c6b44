"""Process documents of any length that are stored as one row per line, in any order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.ordered import Ordering, running_sums
from comarca.sources.documents import Documents
from comarca.sources.formats import TextFormat


def documents_from_lines(lines: DataFrame, key: str, fmt: TextFormat) -> Documents:
    """Build documents from a table of `key`, `line_no` and `line_text`, leaving `record_no` null.

    The header and body bounds depend only on the first and last few lines of each document. Spark
    applies that limit within each task before the shuffle, so no document is ever fully sorted.
    """
    if not fmt.fixed_header:
        raise ValueError("a table of lines needs a format with a fixed header")

    def top_n_lines(n: int, order_by: Column) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
        return lines.withColumn("position", position).filter(F.col("position") <= n)

    headers = (
        top_n_lines(fmt.leading_lines, F.asc("line_no"))
        .groupBy(key)
        .agg(
            collect_lines(F.col("position") > fmt.skip_rows).alias("header"),
            F.try_add(F.max("line_no"), F.lit(1)).alias("first_line"),
        )
    )
    last_body_lines = (
        top_n_lines(fmt.skip_footer + 1, F.desc("line_no"))
        .filter(F.col("position") > fmt.skip_footer)
        .selectExpr(key, "line_no AS last_line")
    )
    non_empty_lines = lines.filter("line_text <> ''").selectExpr(
        key, "line_no", "bigint(NULL) AS record_no", "line_text AS text"
    )
    heads = headers.join(last_body_lines, key, "left").withColumn(
        "problem", F.lit(None).cast("string")
    )
    return Documents.from_lines(heads, non_empty_lines, key, fmt)


def collect_lines(condition: Column) -> Column:
    """Aggregate the few lines matching `condition`, such as a header, sorted by `position`."""
    line = F.when(condition, F.struct("position", "line_text"))
    return F.sort_array(F.collect_list(line))["line_text"]


def classify_lines(lines: DataFrame, ordering: Ordering, fmt: TextFormat) -> DataFrame:
    """Add each line's `position` in its document, its `line_kind` and its `body_no`.

    The kinds are preamble, header, body, blank and footer. Only body lines have a `body_no`.
    """
    lines = running_sums(lines, ordering, lines=F.lit(1))
    position = F.col("lines_before") + 1
    initial_kind = (
        F.when(position <= fmt.skip_rows, "preamble")
        .when(position <= fmt.leading_lines, "header")
        .when(position > F.col("lines_total") - fmt.skip_footer, "footer")
        .when(F.col("line_text") == "", "blank")
    )
    lines = lines.withColumns({"position": position, "line_kind": initial_kind})

    is_record = F.col("line_kind").isNull()
    lines = running_sums(lines, ordering, records=is_record.cast("int"))
    body_no = F.col("records_before") + (1 - fmt.header_records)
    in_body = is_record & (body_no > 0)
    kind = F.coalesce("line_kind", F.when(in_body, "body").otherwise("header"))
    return lines.withColumns(
        {"line_kind": kind, "body_no": F.when(in_body, body_no)}
    ).drop("lines_before", "lines_total", "records_before", "records_total")
