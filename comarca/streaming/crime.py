"""Streaming job that incrementally ingests crime reports from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.jobs import crime_updates
from comarca.sources.documents import Documents
from comarca.sources.folders import (
    BINARY_FILE_SCHEMA,
    FILES_PER_BATCH,
    list_files,
    read_files,
)
from comarca.sources.formats import CRIME_FORMAT, TextFormat
from comarca.sources.reports import Reports
from comarca.sources.staging import staged_format
from comarca.storage.tables import Table
from comarca.streaming.runner import for_each_batch


def update_crime_totals(
    spark: SparkSession,
    folder: str,
    output: str,
    fmt: TextFormat = CRIME_FORMAT,
    files_per_batch: int = FILES_PER_BATCH,
) -> Table:
    """Update `crime_totals` with cases per crime type and period, summed over all municipalities.

    The stream is only used to discover new files. Each batch of at most `files_per_batch` paths is
    read directly and merged into the stored counts; the merge quarantines invalid reports and
    ignores duplicates. Spark's file source skips zero-byte files, so the folder is listed once per
    run to quarantine those.

    Batches that are small relative to the stored counts are staged and merged together, at the
    latest when the run ends. The totals are refreshed after every merge.
    """
    totals = crime_updates.get_totals_table(spark, output)

    def merge_documents(documents: Documents) -> None:
        crime_updates.merge_editions(Reports(documents), output, may_wait=True)
        crime_updates.refresh_totals(spark, output)

    def merge_batch(batch: DataFrame, _: int) -> None:
        merge_documents(
            read_files(spark, [row.file_path for row in batch.collect()], fmt)
        )

    file_stream = spark.readStream.load(
        str(folder),
        format="binaryFile",
        schema=BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    for_each_batch(file_stream.select("_metadata.file_path"), merge_batch, totals.path)
    empty_files = list_files(spark, folder).filter("size = 0")
    if not (totals.exists() and empty_files.isEmpty()):
        merge_documents(
            Documents.from_contents(
                empty_files.withColumn("content", F.lit(b"")), staged_format(fmt)
            )
        )
    crime_updates.merge_pending_counts(spark, output)
    return crime_updates.refresh_totals(spark, output)
