"""A hash-bucketed table that is updated by key, rewriting only the affected buckets."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca import settings
from comarca.operators.columns import quote_identifier
from comarca.operators.distinct import dedupe_by_key, dedupe_by_precedence
from comarca.operators.skew import MAX_BROADCAST_KEYS, has_large_group, join_null_safe
from comarca.storage import filesystem
from comarca.storage.commits import Commit
from comarca.storage.scratch import materialize, cleanup_intermediates
from comarca.storage.tables import PARTITION_COLUMN, Table, write_partitions

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536


class _Bucket(NamedTuple):
    """Bucket metadata: last modified `version`, data `folder` (None if empty) and `size` in bytes."""

    version: int = 0
    folder: str | None = None
    size: int = 0


class KeyedTable(Table):
    """A table that supports updates, inserts and deletes by `keys`. Key comparison is null-safe.

    Rows are hash-bucketed on `bucket_by`, which is some or all of the keys. A write reads and
    rewrites only the buckets of its keys, and a read is a single plain scan. The bucket count grows
    whenever the average bucket size exceeds `spark.comarca.bucketBytes`, up to 65,536 buckets. Files
    are sorted by key, so rows compress well both on disk and in later shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._order = [PARTITION_COLUMN, *dict.fromkeys([*self._bucket_by, *keys])]

    def version(self) -> int:
        """Return the current table version, which increases with every commit."""
        return self._latest().version

    def bucket_number(self) -> Column:
        """Return an expression for a row's bucket ID under the current bucket count."""
        return self._bucket_among(len(_get_buckets(self._latest())))

    def changed_buckets(self, since: int) -> list[int]:
        """Return the IDs of buckets modified after version `since`, for incremental refreshes."""
        return [
            i
            for i, bucket in enumerate(_get_buckets(self._latest()))
            if bucket.version > since
        ]

    def read_buckets(self, bucket_ids: Iterable[int]) -> DataFrame:
        """Read the given buckets without listing or opening any others."""
        latest = self._latest()
        buckets = _get_buckets(latest)
        return self._scan(
            latest, self._folders_of(buckets[bucket_id] for bucket_id in bucket_ids)
        )

    def lookup(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `batch_df`, which is evaluated twice."""
        bucket_ids, keys_df = self._locate(batch_df)
        return join_null_safe(
            self.read_buckets(bucket_ids), keys_df, self.keys, "left_semi"
        )

    def arrange(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Range-partition rows by bucket and key, and return them with the partitioning columns.

        Neither a window over those columns nor writing its result needs another shuffle. A large
        bucket is spread across many tasks, but all rows with the same key go to the same task.
        """
        bucketed_df = rows.withColumn(
            PARTITION_COLUMN, self._bucket_among(len(self._current_buckets()))
        )
        partition_cols = [name for name in self._order if name in bucketed_df.columns]
        return bucketed_df.repartitionByRange(*partition_cols), partition_cols

    def one_per_key(self, rows: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by key before `replace`, which reuses the shuffle unless there is a hot key.

        `rows` is evaluated more than once. Key columns not in `bucket_by` may be added afterwards.
        """
        keys = [key for key in self.keys if key in rows.columns]
        if not has_large_group(rows, keys):
            rows, keys = self.arrange(rows)
        return dedupe_by_key(rows, keys, order_by)

    def replace(self, df: DataFrame, **metadata: Any) -> Self:
        """Overwrite the table with `df`, which may read from it, and store `metadata` in the commit."""
        num_buckets = len(self._current_buckets())
        return self._write(df, [_Bucket()] * num_buckets, range(num_buckets), metadata)

    @cleanup_intermediates()
    def upsert(
        self,
        rows: DataFrame,
        deletes_df: DataFrame | None = None,
        *,
        copy: bool = True,
        **metadata: Any,
    ) -> Self:
        """Replace all stored rows for the keys in `rows`, and delete the keys in `deletes_df`.

        `rows` is evaluated more than once, so it is materialized first. Pass `copy=False` to skip
        this when the rows come directly from stored files.
        """
        if not self.exists():
            return self.replace(rows, **metadata)
        rows = materialize(rows) if copy else rows
        changed_keys_df = rows.select(self.keys)
        if deletes_df is not None:
            changed_keys_df = changed_keys_df.union(deletes_df.select(self.keys))
        bucket_ids, keys_df = self._locate(changed_keys_df)
        if not bucket_ids and not metadata:
            return self
        unchanged_df = join_null_safe(
            self.read_buckets(bucket_ids), keys_df, self.keys, "left_anti"
        )
        return self._write(
            unchanged_df.unionByName(rows),
            _get_buckets(self._latest()),
            bucket_ids,
            metadata,
        )

    @cleanup_intermediates()
    def insert_new(self, rows: DataFrame) -> Self:
        """Insert only the rows whose key is not already in the table."""
        rows = materialize(rows)
        bucket_ids, _ = self._locate(rows)
        combined_df, partition_cols = self.arrange(
            _union_with_new_flag(self.read_buckets(bucket_ids), rows)
        )
        is_new_key = F.first("_new").over(
            Window.partitionBy(partition_cols).orderBy("_new")
        )
        merged_df = combined_df.withColumn("_unknown", is_new_key).filter(
            "_unknown OR NOT _new"
        )
        return self._write_merged(merged_df.drop("_unknown", "_new"), bucket_ids)

    @cleanup_intermediates()
    def merge(
        self,
        rows: DataFrame,
        precedence: Column,
        *,
        copy: bool = True,
        largest: int | None = None,
        **derived_columns: Column,
    ) -> Self:
        """Merge `rows`, keeping the stored or incoming row with the highest `precedence` per key.

        Merges are idempotent and order-independent. `derived_columns` are computed for an incoming
        row from the row it replaces, available as the struct `stored`. Stored and incoming rows are
        combined in a single shuffle, which is reused to write their buckets.

        See `upsert` for `copy`. `largest` is an upper bound on incoming rows per key, if known.
        """
        rows = materialize(rows) if copy else rows
        if has_large_group(rows, self.keys, largest):
            rows = materialize(dedupe_by_precedence(rows, self.keys, precedence))
        if not derived_columns and not self.exists():
            return self.replace(self._winners(rows.limit(0), rows, precedence))
        bucket_ids, _ = self._locate(rows)
        merged_df = self._winners(
            self.read_buckets(bucket_ids), rows, precedence, **derived_columns
        )
        return self._write_merged(merged_df, bucket_ids)

    def catch_up(
        self, source: Self, transform: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Recompute the buckets that changed in `source` since the version recorded under `shows`.

        Both tables must have the same `bucket_by`, and `transform` must process each of its values
        independently. This table's existing rows are therefore not needed and are never read.
        """
        target_buckets = self._current_buckets()
        source_buckets = source._current_buckets()
        # Both counts are powers of two, so each coarser bucket maps to a set of whole finer buckets.
        min_count = min(len(target_buckets), len(source_buckets))
        stale_ids = {
            bucket_id % min_count
            for bucket_id in source.changed_buckets(self.fact("shows", 0))
        }
        if not stale_ids:
            return self
        rows = transform(
            source.read_buckets(
                i for i in range(len(source_buckets)) if i % min_count in stale_ids
            )
        )
        bucket_ids = [
            i for i in range(len(target_buckets)) if i % min_count in stale_ids
        ]
        return self._write(
            rows, target_buckets, bucket_ids, {"shows": source.version()}
        )

    def _winners(
        self,
        stored: DataFrame,
        rows: DataFrame,
        precedence: Column,
        /,
        **derived_columns: Column,
    ) -> DataFrame:
        """For each key, keep the top incoming row if it outranks the stored rows, else keep those."""
        rows = rows.withColumns(
            {name: F.lit(None) for name in derived_columns if name not in rows.columns}
        )
        combined_df, partition_cols = self.arrange(_union_with_new_flag(stored, rows))
        rank_window = Window.partitionBy(partition_cols).orderBy(
            F.desc("_precedence"), "_new"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_new = F.col("_new")
        stored_struct = F.when(
            ~is_new, F.struct(*map(quote_identifier, stored.columns))
        )
        ranked_df = combined_df.withColumn("_precedence", precedence).withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "_beaten": F.first("_new").over(full_window),
                **(
                    {"stored": F.first(stored_struct, True).over(full_window)}
                    if derived_columns
                    else {}
                ),
            }
        )
        merged_df = ranked_df.filter("_rank = 1 OR NOT (_beaten OR _new)").withColumns(
            {
                name: F.when(is_new, expr).otherwise(F.col(name))
                for name, expr in derived_columns.items()
            }
        )
        return merged_df.select(
            PARTITION_COLUMN, *map(quote_identifier, stored.columns)
        )

    def _locate(self, batch_df: DataFrame) -> tuple[list[int], DataFrame]:
        """Return a batch's bucket IDs and keys, with a broadcast hint if the key count is small."""
        table_schema = self.read_buckets([]).schema
        keys_df = batch_df.select(
            *(F.col(key).cast(table_schema[key].dataType) for key in self.keys)
        )
        counts_by_bucket = dict(keys_df.groupBy(self.bucket_number()).count().collect())
        can_broadcast = sum(counts_by_bucket.values()) <= MAX_BROADCAST_KEYS
        return list(counts_by_bucket), (
            F.broadcast(keys_df) if can_broadcast else keys_df
        )

    def _write(
        self,
        rows: DataFrame,
        buckets: list[_Bucket],
        bucket_ids: Iterable[int],
        metadata: dict[str, Any],
    ) -> Self:
        """Overwrite the given buckets with `rows`, which may already be partitioned by `arrange`."""
        if PARTITION_COLUMN not in rows.columns:
            # Rebalancing yields few files per bucket while still spreading a hot key across tasks.
            rows = rows.withColumn(
                PARTITION_COLUMN, self._bucket_among(len(buckets))
            ).hint("rebalance", PARTITION_COLUMN)
        return self._publish(self._draft(rows, buckets, bucket_ids, metadata), metadata)

    def _write_merged(self, rows: DataFrame, bucket_ids: list[int]) -> Self:
        """Write rows partitioned by `arrange`, marking a bucket as changed only if its rows differ."""
        if not bucket_ids:
            return self
        old_buckets = self._current_buckets()
        pending_commit = self._draft(rows, old_buckets, bucket_ids, {})
        written_df = self._scan(pending_commit, [pending_commit.folder]).drop(
            PARTITION_COLUMN
        )
        old_checksums, new_checksums = (
            dict(df.groupBy(self.bucket_number()).agg(_checksum(df)).collect())
            for df in (self.read_buckets(bucket_ids), written_df)
        )
        if not (
            changed_ids := {
                i for i in bucket_ids if old_checksums.get(i) != new_checksums.get(i)
            }
        ):
            filesystem.remove_folder(self.spark, pending_commit.folder)
            return self
        new_buckets = pending_commit.facts["buckets"]
        for bucket_id in set(bucket_ids) - changed_ids:
            new_buckets[bucket_id] = new_buckets[bucket_id]._replace(
                version=old_buckets[bucket_id].version
            )
        return self._publish(pending_commit, {})

    def _draft(
        self,
        rows: DataFrame,
        buckets: list[_Bucket],
        bucket_ids: Iterable[int],
        metadata: dict[str, Any],
    ) -> Commit:
        buckets = list(buckets)
        pending_commit = self._log.draft(
            schema=rows.drop(PARTITION_COLUMN).schema.jsonValue(),
            buckets=buckets,
            **metadata,
        )
        written_paths = write_partitions(
            rows.sortWithinPartitions(self._order), pending_commit
        )
        for bucket_id in bucket_ids:
            folder = written_paths.get(str(bucket_id))
            size = filesystem.size(self.spark, f"{self.path}/{folder}") if folder else 0
            buckets[bucket_id] = _Bucket(pending_commit.version, folder, size)
        return pending_commit

    def _publish(self, pending_commit: Commit, metadata: dict[str, Any]) -> Self:
        """Publish a pending commit, then rebucket the table if its buckets have grown too large."""
        self._log.publish(pending_commit)
        buckets = _get_buckets(pending_commit)
        required_buckets = sum(
            bucket.size for bucket in buckets
        ) // settings.bucket_bytes(self.spark)
        if required_buckets <= len(buckets) or len(buckets) == _MOST_BUCKETS:
            return self
        num_buckets = min(1 << required_buckets.bit_length(), _MOST_BUCKETS)
        return self._write(
            self.read(), [_Bucket()] * num_buckets, range(num_buckets), metadata
        )

    def _current_buckets(self) -> list[_Bucket]:
        latest = self._log.latest()
        return _get_buckets(latest) if latest else [_Bucket()] * _FEWEST_BUCKETS

    def _bucket_among(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(num_buckets))

    def _live_folders(self, latest: Commit) -> list[str]:
        return self._folders_of(_get_buckets(latest))

    def _folders_of(self, buckets: Iterable[_Bucket]) -> list[str]:
        return [f"{self.path}/{bucket.folder}" for bucket in buckets if bucket.folder]


def _union_with_new_flag(stored: DataFrame, rows: DataFrame) -> DataFrame:
    return stored.withColumn("_new", F.lit(False)).unionByName(
        rows.withColumn("_new", F.lit(True))
    )


def _checksum(rows: DataFrame) -> Column:
    """Return an order-independent checksum aggregate: the sum of the rows' 64-bit hashes."""
    # xxhash64 rejects maps and skips nulls, so serialize nested values as JSON and add null flags.
    values = [
        (F.to_json if "<" in dtype else F.col)(quote_identifier(name))
        for name, dtype in rows.dtypes
    ]
    return F.sum(F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(28, 0)"))


def _get_buckets(commit: Commit) -> list[_Bucket]:
    return [_Bucket(*bucket) for bucket in commit.facts["buckets"]]
