"""Optional fixes for data quality issues that the standard cleaning leaves unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import strip
from comarca.operators.medians import median_by, global_median
from comarca.operators.skew import salted_join
from comarca.plans.contacts import STANDARD_ANSWERS
from comarca.plans.income import classify_amounts
from comarca.storage.scratch import materialize


def repair_amounts(raw: DataFrame) -> DataFrame:
    """Infer each row's number `notation` and return the corresponding `repaired_amount`.

    Publishers mix notations, so `31.250` may be 31.25 or 31250. If both are valid, the value closer
    on a log scale to the median of the name's unambiguous amounts is used. A name without any falls
    back to the global median of unambiguous amounts.
    """
    rows = materialize(
        classify_amounts(raw).selectExpr(
            "row_id",
            "municipios",
            "amount",
            "amount_spanish",
            "if(amount <> amount_spanish, NULL, coalesce(amount, amount_spanish)) AS unambiguous",
        )
    )
    reference_median = F.coalesce("median", global_median(rows, "unambiguous"))

    def log_distance(amount_col: str) -> Column:
        return F.abs(F.log1p(F.abs(amount_col)) - F.log1p(F.abs("typical")))

    is_spanish = F.col("amount").isNull() | (
        log_distance("amount_spanish") < log_distance("amount")
    )
    repaired = F.when(is_spanish, F.col("amount_spanish")).otherwise(F.col("amount"))
    notation = F.when(
        repaired.isNotNull(), F.when(is_spanish, "spanish").otherwise("plain")
    )
    return (
        salted_join(
            rows, median_by(rows, ["municipios"], "unambiguous"), ["municipios"], "left"
        )
        .withColumn("typical", reference_median)
        .select(
            "row_id",
            "amount",
            repaired.alias("repaired_amount"),
            notation.alias("notation"),
        )
    )


def repair_contacts(contact_log: DataFrame) -> DataFrame:
    """Normalise postal codes, person IDs and answers so that variants are not counted separately.

    Codes that a spreadsheet cast to numbers are restored: `8001` and `28000.0` become `08001` and
    `28000`. Invalid codes become null. IDs are stripped and upper-cased, and standard answers get
    the questionnaire's spelling.
    """
    digits = F.nullif(
        F.regexp_extract(strip("cp"), r"^(\d{4,5})(?:\.0+)?\z", 1), F.lit("")
    )
    canonical_answers = F.map_from_arrays(
        F.lit([answer.lower() for answer in STANDARD_ANSWERS]),
        F.lit(list(STANDARD_ANSWERS)),
    )
    answer = strip("funnel_q")
    return contact_log.withColumns(
        {
            "cp": F.lpad(digits, 5, "0"),
            "dni": F.upper(strip("dni")),
            "funnel_q": F.coalesce(canonical_answers[F.lower(answer)], answer),
        }
    )
