"""Entity resolution for households and linked areas, to aggregate without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import strip
from comarca.operators.components import group_by_shared_value
from comarca.operators.distinct import count_distinct_by
from comarca.operators.skew import salted_join
from comarca.plans.income import parse_income
from comarca.storage.scratch import materialize


def assign_households(log: DataFrame) -> DataFrame:
    """Assign each person a `household`: the connected component of persons sharing phone lines."""
    return group_by_shared_value(log, "dni", "phone_token").withColumnRenamed(
        "leader", "household"
    )


def resolve_linked_areas(raw_income: DataFrame) -> DataFrame:
    """Map each (postal code, municipality name) pair to its linked area.

    An area is a connected component of codes and names, so no code or name spans two areas.
    """
    pairs = parse_income(raw_income).select(
        "cp", strip("municipios").alias("municipio")
    )
    pairs = materialize(pairs.filter("cp IS NOT NULL").distinct())
    areas = group_by_shared_value(pairs, "cp", "municipio").select(
        "cp", F.col("leader").alias("area_code"), F.col("members").alias("area_codes")
    )
    linked_pairs = materialize(salted_join(pairs, areas, ["cp"]))
    name_counts = count_distinct_by(
        linked_pairs, ["area_code"], "municipio", "area_names"
    )
    return salted_join(linked_pairs, name_counts, ["area_code"]).select(
        *linked_pairs.columns, "area_names"
    )
