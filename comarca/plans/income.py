"""Parsing, imputation and aggregation of household income to a median per municipality and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.numbers import nullify_placeholders, parse_number, parse_year
from comarca.functions.places import extract_district, extract_section, split_code_name
from comarca.operators.columns import with_pushdown_barrier, require_columns
from comarca.operators.impute import impute_global_median, impute_group_median
from comarca.operators.medians import median_by, global_median
from comarca.operators.skew import broadcast_if_small, estimate_group_sizes
from comarca.sources.documents import Documents
from comarca.sources.records import Records, parse_records
from comarca.storage.scratch import materialize

# The years that the crime reports cover.
YEARS = (2019, 2020)
# The header of an income download.
HEADER = ("Municipios", "Distritos", "Secciones", "Periodo", "Total")

AREA_YEAR_KEY = ["municipios", "cp", "periodo"]
# Imputation ignores the code, so two codes with the same name share an imputed value.
NAME_YEAR_KEY = ["municipios", "periodo"]


def parse_downloads(documents: Documents) -> Records:
    """Parse income downloads into records with the columns of the landed income table.

    `total` stays a string. If the format declares another number notation, it is normalised to
    plain notation.
    """
    fmt = documents.fmt
    rows = parse_records(
        documents, {name: name.lower() for name in HEADER}, required=HEADER
    ).rows
    if fmt.thousands or fmt.decimal != ".":
        amount = parse_number("total", fmt.thousands, fmt.decimal)
        rows = rows.withColumn("total", amount.cast("string"))
    return Records(rows.withColumn("periodo", parse_year("periodo")))


def parse_income(raw: DataFrame) -> DataFrame:
    """Add `cp`, `distrito`, `seccion` and `amount`, and reduce `municipios` to the name.

    Each is null where its source text does not match the expected format.
    """
    require_columns(raw, HEADER, "the income table")
    code, name = split_code_name("municipios")
    return raw.withColumns(
        {
            "cp": code,
            "municipios": name,
            "distrito": extract_district("distritos"),
            "seccion": extract_section("secciones"),
            "amount": parse_number("total"),
        }
    )


def classify_amounts(raw: DataFrame) -> DataFrame:
    """Parse `total` in both plain and Spanish notation, and classify its content as `status`."""
    status = (
        F.when(F.col("total").isNull(), "missing")
        .when(nullify_placeholders("total").isNull(), "placeholder")
        .when(F.col("amount").isNotNull(), "number")
        .otherwise("junk")
    )
    spanish_amount = parse_number("total", thousands=".", decimal=",")
    return parse_income(raw).withColumns(
        {"amount_spanish": spanish_amount, "status": status}
    )


def filter_periods(
    df: DataFrame, column: str, periods: Sequence[int] | None
) -> DataFrame:
    """Keep the rows in `periods`, or all rows with a non-null period if `periods` is None."""
    period = F.col(column)
    return df.filter(
        period.isNotNull() if periods is None else period.isin(list(periods))
    )


def select_coded_rows(
    raw: DataFrame, *columns: str, years: Sequence[int] | None = YEARS
) -> DataFrame:
    """Select name, code, year and the given parsed `columns` from rows whose label has a code."""
    rows = filter_periods(parse_income(raw), "periodo", years)
    parsed = with_pushdown_barrier(rows, parsed=F.struct(*AREA_YEAR_KEY, *columns))
    return parsed.select("parsed.*").filter("cp IS NOT NULL")


def coded_row_struct(years: Sequence[int] = YEARS) -> Column:
    """Parse a raw row into a struct of the fields for `summarise_coded_rows`; null outside `years`."""
    code, name = split_code_name("municipios")
    amount = parse_number("total").alias("amount")
    parsed = F.struct(name.alias("municipios"), code.alias("cp"), "periodo", amount)
    return F.when(F.col("periodo").isin(list(years)), parsed)


def summary_keys(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return the income summary's keys without the medians, which is much cheaper to compute."""
    return select_coded_rows(raw, years=years).distinct()


def income_summary(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Compute the median income `total_imputed` per name, code and year, over all geographic levels.

    Missing amounts are imputed with the median for their name and year. A name with no amounts in a
    year falls back to the global median, computed across all years after that first imputation.
    """
    return summarise_coded_rows(
        materialize(select_coded_rows(raw, "amount", years=years))
    )


def summarise_coded_rows(rows: DataFrame) -> DataFrame:
    """Compute the income summary from `select_coded_rows` output, which must be cheap to rescan."""
    sizes = estimate_group_sizes(rows, NAME_YEAR_KEY)
    imputed = _impute_by_group(rows, sizes.largest)
    summary = median_by(
        imputed, AREA_YEAR_KEY, "amount", "total_imputed", "rows", largest=sizes.largest
    )
    fallback = global_median(imputed, "amount", "rows", largest=sizes.total)
    return summary.withColumn("total_imputed", F.coalesce("total_imputed", fallback))


def yearly_income_summary(
    raw: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute the income summary for each year, with a separate fallback median per year."""
    rows = materialize(select_coded_rows(raw, "amount", years=years))
    sizes = estimate_group_sizes(rows, NAME_YEAR_KEY)
    imputed = _impute_by_group(rows, sizes.largest)
    summary = median_by(
        imputed, AREA_YEAR_KEY, "amount", "own", "rows", largest=sizes.largest
    )
    fallbacks = median_by(
        imputed, ["periodo"], "amount", "fallback", "rows", largest=sizes.total
    )
    return summary.join(broadcast_if_small(fallbacks), "periodo").select(
        *AREA_YEAR_KEY, F.coalesce("own", "fallback").alias("total_imputed")
    )


def impute_rows(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return every row of the given years with its `total_imputed` and that value's `origin`."""
    rows = filter_periods(parse_income(raw), "periodo", years)
    rows = materialize(rows.select("row_id", "cp", "municipios", "periodo", "amount"))
    rows = materialize(
        impute_group_median(rows, NAME_YEAR_KEY, "amount", "total_imputed")
    )
    has_key = F.col("cp").isNotNull()
    origin = (
        F.when(~has_key, "no_key")
        .when(F.col("amount").isNotNull(), "observed")
        .when(F.col("total_imputed").isNotNull(), "group")
        .otherwise("overall")
    )
    imputed = impute_global_median(rows.withColumn("origin", origin), "total_imputed")
    return imputed.withColumn("total_imputed", F.when(has_key, F.col("total_imputed")))


def _impute_by_group(rows: DataFrame, largest: int) -> DataFrame:
    """Impute missing amounts with the group median, adding `rows` as a frequency weight.

    All missing amounts of an area and year get the same value, so they are collapsed into one
    weighted row. This avoids joining the large table, however many rows one name has.
    """
    observed = rows.filter("amount IS NOT NULL").selectExpr(
        *AREA_YEAR_KEY, "amount", "1L AS rows"
    )
    null_counts = (
        rows.filter("amount IS NULL")
        .groupBy(*AREA_YEAR_KEY)
        .agg(F.count("*").alias("rows"))
    )
    group_medians = median_by(
        observed, NAME_YEAR_KEY, "amount", "amount", largest=largest
    )
    return observed.unionByName(
        materialize(null_counts.join(group_medians, NAME_YEAR_KEY, "left"))
    )
