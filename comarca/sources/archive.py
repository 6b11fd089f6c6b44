"""Read and extract source files archived as table rows: `file_id`, `received_at`, `file_bytes`."""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.encodings import is_natively_decodable
from comarca.sources.documents import Documents
from comarca.sources.folders import delivery_name, read_folder
from comarca.sources.formats import TextFormat
from comarca.storage import filesystem
from comarca.storage.scratch import new_scratch_path


def read_archive(archive: DataFrame, fmt: TextFormat) -> Documents:
    """Read archived files as documents; those too large for one task are extracted and split."""
    spark = archive.sparkSession
    if not is_natively_decodable(fmt.encoding):
        return read_folder(spark, extract_archive(archive), fmt)
    too_large = F.length("file_bytes") > settings.whole_file_bytes(spark)
    small_files = archive.filter(~too_large).select(
        "file_id",
        delivery_name("file_id", "received_at").alias("path"),
        "received_at",
        F.col("file_bytes").alias("content"),
    )
    small_docs = Documents.from_contents(small_files, fmt)
    large_files = archive.filter(too_large)
    return (
        small_docs
        if large_files.isEmpty()
        else read_folder(spark, extract_archive(large_files), fmt).including(small_docs)
    )


def extract_archive(archive: DataFrame, folder: str | None = None) -> str:
    """Extract the archived files byte for byte so that folder-based jobs can reprocess them.

    Executors write the files through the PyArrow filesystem API, to a new scratch folder by
    default. Returns the folder path.
    """
    spark = archive.sparkSession
    folder = filesystem.qualify(spark, folder or new_scratch_path(spark, "deliveries"))
    uri = filesystem.create_arrow_folder(spark, folder)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["file_bytes"], strict=True):
                # Readers ignore hidden files, so failed or retried tasks expose no partial files.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = archive.select(
        delivery_name("file_id", "received_at").alias("name"), "file_bytes"
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder
