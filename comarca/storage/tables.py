"""Tables with atomic writes: readers never see partial data, even if a writer fails."""

from collections.abc import Iterable, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comarca.storage import filesystem
from comarca.storage.commits import Commit, CommitLog
from comarca.storage.csv import read_csv, write_csv

PARTITION_COLUMN = "_part"


class Table:
    """A Parquet table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._log = CommitLog(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.latest() is not None

    def replace(self, df: DataFrame, **metadata: Any) -> Self:
        """Overwrite the table with `df`, which may read from it, and store `metadata` in the commit."""
        with self._log.commit(schema=df.schema.jsonValue(), **metadata) as commit:
            df.write.parquet(commit.folder)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        latest = self._latest()
        return self._scan(latest, self._live_folders(latest))

    def fact(self, name: str, default: Any = None) -> Any:
        """Return the metadata value stored under `name` in the latest commit, or `default`."""
        latest = self._log.latest()
        return latest.facts.get(name, default) if latest else default

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for tools that read the files directly."""
        return self._live_folders(self._latest())

    def superseded_folders(self) -> list[str]:
        """Return folders that new reads do not need: old versions and orphans from failed jobs.

        Call this only while no job is writing, because an in-progress folder would be listed too.
        """
        live_folders = set(self.folders() if self.exists() else ())
        live_parents = {folder.rpartition("/")[0] for folder in live_folders}
        candidates = []
        for folder in self._log.folders():
            if folder in live_parents:
                candidates += [
                    f"{folder}/{name}"
                    for name in _list_partition_names(self.spark, folder)
                ]
            else:
                candidates.append(folder)
        return [folder for folder in candidates if folder not in live_folders]

    def _latest(self) -> Commit:
        if latest := self._log.latest():
            return latest
        raise FileNotFoundError(f"no complete table at {self.path}")

    def _live_folders(self, latest: Commit) -> list[str]:
        return [latest.folder]

    def _scan(self, commit: Commit, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(_get_schema(commit)).parquet(*folders)


class CsvTable(Table):
    """A CSV export for use outside Spark, published at the fixed location `<path>/current`.

    Each export is written under `<path>/_versions` and swapped with the previous export once it
    is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._log = CommitLog(spark, f"{self.path}/_versions")

    def folder(self) -> str:
        """Return the folder that holds the current export."""
        return f"{self.path}/current"

    def replace(self, df: DataFrame, **metadata: Any) -> Self:
        """Replace the current export with `df`."""
        with self._log.commit(schema=df.schema.jsonValue(), **metadata) as commit:
            write_csv(df, commit.folder)
        if filesystem.exists(self.spark, self.folder()):
            filesystem.rename(
                self.spark, self.folder(), self._log.new_folder(commit.version - 1)
            )
        filesystem.rename(self.spark, commit.folder, self.folder())
        return self

    def read(self) -> DataFrame:
        """Read the current export. The DataFrame is valid only until the export is replaced."""
        latest = self._latest()
        return read_csv(self.spark, *self._live_folders(latest), _get_schema(latest))

    def _live_folders(self, latest: Commit) -> list[str]:
        is_rename_pending = filesystem.exists(self.spark, latest.folder)
        return [latest.folder if is_rename_pending else self.folder()]


class PartitionedTable(Table):
    """A table partitioned by an integer column, whose partitions can be overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path)
        self.column = partition_col

    def parts(self) -> set[int]:
        """Return the values of all written partitions, including empty ones."""
        return set(map(int, self.fact("parts", {})))

    def replace(self, df: DataFrame, **metadata: Any) -> Self:
        """Overwrite the whole table with `df`, writing one partition per distinct value."""
        return self._write(df, {}, **metadata)

    def replace_parts(self, rows: DataFrame, partitions: Sequence[int]) -> Self:
        """Overwrite the given partitions with `rows`, leaving all other partitions untouched."""
        return self._write(
            rows, self.fact("parts", {}) | dict.fromkeys(map(str, partitions))
        )

    def _write(
        self, rows: DataFrame, base_paths: dict[str, str | None], **metadata: Any
    ) -> Self:
        with self._log.commit(schema=rows.schema.jsonValue(), **metadata) as commit:
            written_paths = write_partitions(
                rows.withColumn(PARTITION_COLUMN, rows[self.column]), commit
            )
            commit.facts["parts"] = base_paths | written_paths
        return self

    def _live_folders(self, latest: Commit) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for folder in latest.facts["parts"].values()
            if folder
        ]


def write_partitions(rows: DataFrame, commit: Commit) -> dict[str, str]:
    """Write `rows` partitioned by `PARTITION_COLUMN` and return each value's table-relative path."""
    rows.write.parquet(commit.folder, partitionBy=PARTITION_COLUMN)
    names = _list_partition_names(rows.sparkSession, commit.folder)
    return {name.partition("=")[2]: f"{commit.name}/{name}" for name in names}


def _list_partition_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def _get_schema(commit: Commit) -> StructType:
    return StructType.fromJson(commit.facts["schema"])
