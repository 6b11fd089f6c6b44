"""Incrementally ingest newly delivered files into a table, each file exactly once.

New files are loaded in batches, oldest first. A batch commits its records, quarantine and file
manifest atomically. If it fails, none of the three is visible and the next run retries the same
files. Small batches are compacted periodically, so frequent runs do not slow down reads.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comarca import settings
from comarca.operators.ordered import with_row_number
from comarca.plans import contacts, income
from comarca.session import run_concurrently
from comarca.sources.folders import FILES_PER_BATCH, list_files, read_files
from comarca.sources.formats import CONTACT_FORMAT, INCOME_FORMAT, TextFormat
from comarca.sources.records import Records
from comarca.storage import filesystem
from comarca.storage.commits import CommitLog
from comarca.storage.scratch import materialize, cleanup_intermediates

logger = logging.getLogger(__name__)

BATCHES_PER_MERGE = 32


class IngestedFiles:
    """The records, quarantine and file manifest of all committed batches under one path."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._path = str(path)
        self._log = CommitLog(spark, self._path)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._log.latest() is not None

    def files(self) -> DataFrame:
        """Return the manifest of all files seen so far, with their `digest` and `status`."""
        return self._scan("files")

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records, with rejection reasons."""
        return self._scan("quarantine")

    def records(self) -> DataFrame:
        """Return the valid records."""
        return self._scan("records")

    def add(
        self,
        files: DataFrame,
        records: DataFrame,
        quarantine: DataFrame,
        replacing: Sequence[str] = (),
    ) -> None:
        """Atomically commit one batch, superseding the batches listed in `replacing`."""
        datasets = {"files": files, "records": records, "quarantine": quarantine}
        schemas = {dataset: df.schema.jsonValue() for dataset, df in datasets.items()}
        batches, small_batches = (
            [name for name in self._listed(kind) if name not in replacing]
            for kind in ("batches", "small")
        )
        with self._log.commit(
            schemas=schemas, batches=batches, small=small_batches
        ) as commit:
            run_concurrently(
                self.spark,
                lambda: records.write.parquet(
                    f"{commit.folder}/records", partitionBy=list(self._partition_by)
                ),
                lambda: quarantine.write.parquet(f"{commit.folder}/quarantine"),
                lambda: files.write.parquet(f"{commit.folder}/files"),
            )
            batches.append(commit.name)
            if filesystem.size(self.spark, commit.folder) < settings.bucket_bytes(
                self.spark
            ):
                small_batches.append(commit.name)

    def compact(self, min_batches: int = 2) -> None:
        """Compact the batches smaller than a bucket, if there are at least `min_batches` of them.

        Larger batches are never rewritten, so the cost does not grow with the table.
        """
        small_batches = self._listed("small")
        if len(small_batches) >= min_batches:
            self.add(
                self._scan("files", small_batches).hint("rebalance"),
                self._scan("records", small_batches).hint(
                    "rebalance", *self._partition_by
                ),
                self._scan("quarantine", small_batches).hint("rebalance"),
                replacing=small_batches,
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders of compacted and aborted batches. Call only while no job is writing."""
        active_folders = {f"{self._path}/{batch}" for batch in self._listed("batches")}
        return [
            folder for folder in self._log.folders() if folder not in active_folders
        ]

    def _listed(self, kind: str) -> list[str]:
        """Return the active batch names for `kind`: `batches` for all, `small` for small ones."""
        latest = self._log.latest()
        return latest.facts.get(kind, []) if latest else []

    def _scan(self, dataset: str, batches: Sequence[str] = ()) -> DataFrame:
        """Read a dataset from the given batches (default: all) in a single scan.

        Each batch has its own partition directories.
        """
        metadata = self._log.latest().facts
        reader = self.spark.read.schema(
            StructType.fromJson(metadata["schemas"][dataset])
        )
        folders = (
            f"{self._path}/{batch}/{dataset}"
            for batch in batches or metadata["batches"]
        )
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)


def ingest_contact_files(
    spark: SparkSession,
    folder: str,
    path: str,
    fmt: TextFormat = CONTACT_FORMAT,
    files_per_batch: int = FILES_PER_BATCH,
) -> IngestedFiles:
    """Ingest the contact exports in `folder` that no previous run has processed.

    Files are deduplicated by path and content digest, regardless of modification time.
    """

    def parse(paths: list[str]) -> Records:
        return contacts.parse_exports(read_files(spark, paths, fmt))

    return _ingest(
        IngestedFiles(spark, path), folder, parse, ["path", "digest"], files_per_batch
    )


def ingest_income_files(
    spark: SparkSession,
    folder: str,
    path: str,
    fmt: TextFormat = INCOME_FORMAT,
    files_per_batch: int = FILES_PER_BATCH,
) -> IngestedFiles:
    """Ingest new income downloads into a table partitioned by year, deduplicating files by digest."""

    def parse(paths: list[str]) -> Records:
        return income.parse_downloads(read_files(spark, paths, fmt))

    store = IngestedFiles(spark, path, partition_by=["periodo"])
    return _ingest(store, folder, parse, ["digest"], files_per_batch)


@cleanup_intermediates()
def _ingest(
    store: IngestedFiles,
    folder: str,
    parse: Callable[[list[str]], Records],
    identity: list[str],
    files_per_batch: int,
) -> IngestedFiles:
    for paths in _iter_new_file_batches(store, folder, files_per_batch):
        logger.info("ingesting %d new files in %s", len(paths), folder)
        with cleanup_intermediates():
            parsed = parse(paths).materialized()
            files = _flag_duplicate_files(parsed.files(), store, identity)
            # Safe to broadcast: the number of files in a batch is bounded.
            duplicate_ids = F.broadcast(
                files.filter("status = 'repeat'").select("file_id")
            )
            new_records = Records(
                parsed.rows.join(duplicate_ids, "file_id", "left_anti")
            )
            store.add(files, new_records.accepted(), new_records.quarantine())
        store.compact(BATCHES_PER_MERGE)
    return store


def _iter_new_file_batches(
    store: IngestedFiles, folder: str, size: int
) -> Iterator[list[str]]:
    """Yield the paths of files not yet in the manifest, in batches of up to `size`, oldest first."""
    new_files = list_files(store.spark, folder)
    is_first_run = not store.exists()
    if not is_first_run:
        new_files = new_files.join(store.files(), "file_id", "left_anti")
    queue = materialize(new_files.withColumn("queue", F.lit(0)))
    file_count = queue.count()
    queue = materialize(with_row_number(queue, ["queue"], ["received_at", "file_id"]))
    # A first run with no files still commits an empty batch, so that the tables exist.
    for offset in range(0, max(file_count, is_first_run), size):
        batch = queue.filter(F.col("place").between(offset + 1, offset + size))
        yield [row.path for row in batch.select("path").collect()]


def _flag_duplicate_files(
    files: DataFrame, store: IngestedFiles, identity: list[str]
) -> DataFrame:
    """Set the status to `repeat` for files that duplicate an earlier one on the `identity` columns.

    Invalid files must also match on path, so that every path with bad content is quarantined.
    """
    dedup_key = F.struct(
        *identity, F.expr("if(status IN ('ok', 'repeat'), '', path) AS bad_path")
    )
    arrival_order = F.struct("received_at", "file_id")
    first_seen = files.groupBy(dedup_key.alias("same")).agg(
        F.min_by("file_id", arrival_order).alias("file_id")
    )
    if store.exists():
        first_seen = first_seen.join(
            store.files().select(dedup_key.alias("same")), "same", "left_anti"
        )
    first_seen = first_seen.select("file_id", F.lit(True).alias("_first"))
    status = F.expr("if(_first, status, 'repeat')")
    return materialize(
        files.join(first_seen, "file_id", "left")
        .withColumn("status", status)
        .drop("_first")
    )
