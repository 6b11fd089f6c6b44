"""What differs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key of either table, its latest `row` as a struct and its `outcome`.

    That is inserted, deleted, updated or kept. Keys are unique, and nulls equal each other.
    """
    before, after = (
        table.select(F.struct(*keys).alias("key"), F.struct("*").alias(name))
        for name, table in [("old", old), ("new", new)]
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("updated")
    )
    latest = F.coalesce("new", "old").alias("row")
    return before.join(after, "key", "full").select(latest, outcome.alias("outcome"))
