"""Income trends, inequality within municipalities and geographic rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.places import extract_province
from comarca.operators.medians import median_by
from comarca.operators.ordered import with_row_number, with_ranks
from comarca.operators.skew import join_null_safe
from comarca.plans.income import AREA_YEAR_KEY, select_coded_rows
from comarca.storage.scratch import materialize

# Key columns for each geographic level.
LEVELS = {
    "country": (),
    "province": ("province",),
    "municipality": ("province", "cp", "municipios"),
    "district": ("province", "cp", "municipios", "distrito"),
}


def year_change(yearly_summary: DataFrame) -> DataFrame:
    """Compute each area's year-over-year income ratio and its yearly income rank (`standing`)."""
    prev_year_window = (
        Window.partitionBy("municipios", "cp").orderBy("periodo").rangeBetween(-1, -1)
    )
    incomes = materialize(
        yearly_summary.withColumnRenamed("total_imputed", "income")
        .withColumn("previous_income", F.max("income").over(prev_year_window))
        .withColumn(
            "ratio", F.expr("if(previous_income > 0, income / previous_income, NULL)")
        )
    )
    # Round so that medians differing only by floating-point error get the same rank.
    return with_ranks(incomes, ["periodo"], "min", standing=-F.round("income", 6))


def compute_section_incomes(raw: DataFrame) -> DataFrame:
    """Compute `income` as the median of the positive amounts per census section and year."""
    rows = select_coded_rows(raw, "seccion", "amount", years=None)
    rows = materialize(rows.filter("seccion IS NOT NULL AND amount > 0"))
    return median_by(rows, [*AREA_YEAR_KEY, "seccion"], "amount", "income")


def compute_section_gini(sections: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of section incomes per area and year with two or more sections.

    With incomes sorted in ascending order, the sum of pairwise differences reduces to a
    rank-weighted sum, which avoids a self-join.
    """
    ranked = with_row_number(
        materialize(sections), AREA_YEAR_KEY, ["income", "seccion"]
    )
    return (
        ranked.groupBy(*AREA_YEAR_KEY)
        .agg(
            F.count("*").alias("sections"),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
            F.avg("income").alias("mean_income"),
            F.expr("avg((2 * place - group_size - 1) * income) / sum(income) AS gini"),
        )
        .filter("sections > 1")
        .withColumn("gini", F.expr("if(min_income = max_income, 0D, gini)"))
    )


def rollup_median_income(raw: DataFrame) -> DataFrame:
    """Compute the exact median section income per year at every geographic level.

    Each level is computed directly from the section rows, not as a median of medians.
    """
    geo_cols = LEVELS["district"]
    rows = select_coded_rows(raw, "distrito", "seccion", "amount", years=None).dropna()
    rows = materialize(rows.drop("seccion")).withColumn(
        "province", extract_province("cp")
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("geo_level"),
            *(
                F.when(F.lit(name in level_cols), F.col(name)).alias(name)
                for name in geo_cols
            ),
        )
        for level, level_cols in LEVELS.items()
    ]
    exploded = rows.select("periodo", F.inline(F.array(*level_structs)), "amount")
    keys = ["periodo", "geo_level", *geo_cols]
    counts = exploded.groupBy(*keys).agg(F.count("*").alias("figures"))
    medians = median_by(exploded, keys, "amount", "median_income", keep_null_keys=True)
    return join_null_safe(counts, medians, keys, "inner")
