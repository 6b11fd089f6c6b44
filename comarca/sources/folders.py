"""Read a file, a folder or a list of files as documents.

Every file gets a `file_id` and a `received_at`, parsed from a file name of the form
`delivery_<file_id>_<epoch microseconds>.csv`. For any other file, `file_id` is a hash of its path
and modification time, and `received_at` is the modification time.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.encodings import is_natively_decodable
from comarca.sources.documents import Documents
from comarca.sources.formats import TextFormat
from comarca.sources.splits import documents_from_splits
from comarca.sources.staging import (
    COMPRESSED_SUFFIX_PATTERN,
    stage_files,
    staged_format,
)
from comarca.storage import filesystem
from comarca.storage.scratch import new_intermediate_path

# Maximum number of paths a job reads at once; a larger backlog is processed in several batches.
FILES_PER_BATCH = 10_000
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_FILE_COLUMNS = ["file_id", "path", "received_at"]
_DELIVERY_NAME_PATTERN = r"/delivery_(-?\d+)_(-?\d+)\.csv\z"
_FILES_PER_TASK = 2000


def delivery_name(file_id_col: str, received_at_col: str) -> Column:
    """Build the file name that encodes a delivery's ID and arrival time."""
    return F.format_string(
        "delivery_%d_%d.csv", file_id_col, F.unix_micros(received_at_col)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_id`, `path`, `received_at` and `size` of every file without opening it."""
    scan = _scan_binary_files(spark, [str(folder)])
    non_empty_files = _list_non_empty_files(scan)
    return non_empty_files.unionByName(
        _list_empty_files(scan, non_empty_files).withColumn("size", F.lit(0))
    )


def read_folder(spark: SparkSession, folder: str, fmt: TextFormat) -> Documents:
    """Read all files under `folder`, recursively."""
    return _read_documents(spark, [str(folder)], fmt)


def read_files(spark: SparkSession, paths: Sequence[str], fmt: TextFormat) -> Documents:
    """Read the given `paths`, as returned by `list_files`, without listing their folder again."""
    return _read_documents(
        spark,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths],
        fmt,
    )


def _read_documents(
    spark: SparkSession, paths: list[str], fmt: TextFormat
) -> Documents:
    """Read small files whole and large files in splits; both methods give the same result."""
    needs_staging = F.col("path").rlike(COMPRESSED_SUFFIX_PATTERN) | F.lit(
        not is_natively_decodable(fmt.encoding)
    )
    is_large = ~needs_staging & (F.col("size") > settings.whole_file_bytes(spark))
    scan = _scan_binary_files(spark, paths)
    staged_fmt = staged_format(fmt)
    listing = _list_non_empty_files(scan)
    num_non_empty, any_staged, any_large = listing.agg(
        F.count("*"), F.max(needs_staging), F.max(is_large)
    ).first()

    small_files = (
        _with_file_metadata(scan)
        .filter(~needs_staging & ~is_large)
        .select(*_FILE_COLUMNS, "content")
    )
    if num_non_empty < filesystem.count_input_files(scan):
        small_files = small_files.unionByName(
            _list_empty_files(scan, listing).withColumn("content", F.lit(b""))
        )
    small_documents = Documents.from_contents(small_files, staged_fmt)
    if not (any_staged or any_large):
        return small_documents

    files = listing.filter(is_large).withColumns(
        dict.fromkeys(["problem", "digest"], F.lit(None))
    )
    lines = _scan_lines(spark, paths, is_large)
    if any_staged:
        staging_dir = new_intermediate_path(spark)
        files_to_stage = listing.filter(needs_staging).withColumn(
            "name", delivery_name("file_id", "received_at")
        )
        files = files.unionByName(
            stage_files(files_to_stage, fmt.encoding, staging_dir).drop("name")
        )
        lines = lines.union(_scan_lines(spark, [staging_dir], F.lit(True)))
    return documents_from_splits(files, lines, staged_fmt).including(small_documents)


def _scan_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(
        paths, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _list_non_empty_files(scan: DataFrame) -> DataFrame:
    """Return the metadata of every non-empty file."""
    # Listing a file is cheap, so coalesce to far more files per task than Spark would assign.
    num_partitions = filesystem.count_input_files(scan) // _FILES_PER_TASK + 1
    return (
        _with_file_metadata(scan)
        .select(*_FILE_COLUMNS, "size")
        .coalesce(num_partitions)
    )


def _scan_lines(
    spark: SparkSession, paths: list[str], file_filter: Column
) -> DataFrame:
    scan = _with_file_metadata(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    ).filter(file_filter)
    return scan.selectExpr(
        "file_id", "_metadata.file_block_start AS split", "binary(value) AS raw"
    )


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    identity_cols = _file_identity_columns(
        F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    )
    return scan.withColumns({**identity_cols, "size": F.col("_metadata.file_size")})


def _file_identity_columns(path: Column, modified_at: Column) -> dict[str, Column]:
    parsed_id, parsed_micros = (
        F.regexp_extract(path, _DELIVERY_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return {
        "file_id": F.coalesce(parsed_id, F.xxhash64(path, modified_at)),
        "path": path,
        "received_at": F.coalesce(F.timestamp_micros(parsed_micros), modified_at),
    }


def _list_empty_files(scan: DataFrame, non_empty_files: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never scans."""
    normalized_path = F.regexp_replace("path", r"^(\w+):///", "$1:/").alias("path")
    empty_files = (
        filesystem.input_files(scan)
        .select(normalized_path)
        .join(non_empty_files, "path", "left_anti")
    )
    return empty_files.withColumns(
        _file_identity_columns(F.col("path"), F.lit(None).cast("timestamp"))
    )
