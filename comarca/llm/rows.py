"""Skew-resistant DataFrame transforms for tables with hot keys or heavily duplicated rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.operators.columns import quote_identifier
from comarca.storage.scratch import materialize

_MAX_COPIES_PER_TASK = 100_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build an (id, content hash) key that distinguishes documents with duplicate or null ids."""
    values = [F.col(quote_identifier(name)) for name in content_columns]
    digest = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(
        F.col(quote_identifier(id_column)).alias("id"), digest.alias("content")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **values: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add named sum, min or max aggregates over all rows with the same non-null `keys`.

    Unlike a window, this never shuffles a whole group to one task: rows are salted by the
    `salt_by` column, and only one partial aggregate per salt is merged. `df` is read twice.
    """
    num_salts = settings.shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in values.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_func(name).over(window) for name, (agg_func, _) in values.items()}
    )
    return salted.join(final_aggs, [*keys, "_salt"]).drop("_salt")


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row `count_column` times, replacing that column with a 0-based `index_column`.

    Large counts are first split into chunks so that separate tasks can explode them.
    """
    num_copies = F.col(count_column).cast("long")
    chunk_start = F.col(index_column)
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(num_copies - 1, F.lit(0)), F.lit(_MAX_COPIES_PER_TASK)
    )
    chunks = (
        df.filter(num_copies > 0)
        .withColumn(index_column, F.explode(chunk_starts))
        .hint("rebalance")
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _MAX_COPIES_PER_TASK, num_copies) - 1
    )
    return chunks.withColumn(index_column, F.explode(indices)).drop(count_column)


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a deterministic 0-based `copy` index to identical rows. Intended for narrow tables."""
    return replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_rows")), "_rows", "copy"
    )


def resample_documents(
    docs: DataFrame, key: Column, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Drop or replicate documents, preserving all their columns.

    `decisions` has one row per row of `docs`, identified by `key`. Rows with the same key are
    treated as one document, and the aggregate `num_copies` over their decisions gives its output
    row count. Duplicate rows are collapsed before the shuffle; if there are none, the texts are
    never sorted.
    """
    key_column, count_column, index_column = (
        unique_column_name(docs, name) for name in ("key", "times", "number")
    )
    grouped = decisions.groupBy(F.col("key").alias(key_column))
    copy_counts = materialize(
        grouped.agg(num_copies.alias(count_column), F.count("*").alias("rows"))
    )
    max_rows_per_key, max_copies = (
        copy_counts.agg(F.max("rows"), F.max(count_column)).fillna(0).first()
    )

    keyed_docs = docs.withColumn(key_column, key)
    if max_rows_per_key > 1:
        keyed_docs = keyed_docs.dropDuplicates([key_column])
    copy_counts = copy_counts.filter(F.col(count_column) > 0).drop("rows")
    sampled = keyed_docs.join(copy_counts.hint("shuffle_hash"), key_column)
    if max_copies > _MAX_COPIES_PER_TASK:
        sampled = replicate_rows(sampled, count_column, index_column)
    else:
        sampled = sampled.withColumn(
            index_column, F.explode(F.sequence(F.lit(1), F.col(count_column)))
        )
    return sampled.drop(key_column, count_column, index_column)
