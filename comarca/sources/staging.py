"""Stage non-splittable files (compressed, UTF-16, etc.) as plain-text copies that Spark can split.

These files can only be read sequentially. A single task streams each one to the scratch folder, a
few megabytes at a time, and the staged copy is then parsed in parallel.
"""

import bz2
import codecs
import gzip
import hashlib
import uuid
import zlib
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca import settings
from comarca.functions.encodings import is_natively_decodable
from comarca.sources.formats import TextFormat
from comarca.storage import filesystem
from comarca.storage.scratch import materialize

COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)\z"

_OPENERS = {"gz": gzip.open, "bz2": bz2.open}
_BZIP2_ERROR_MESSAGE = "Invalid data stream"
_CHUNK_BYTES = 4 << 20
_STAGING_RESULT_TYPE = pa.struct(
    {"size": pa.int64(), "problem": pa.string(), "digest": pa.string()}
)


def staged_format(fmt: TextFormat) -> TextFormat:
    """Return the format of the files after staging."""
    return (
        fmt if is_natively_decodable(fmt.encoding) else replace(fmt, encoding="utf-8")
    )


def stage_files(files_df: DataFrame, encoding: str, staging_dir: str) -> DataFrame:
    """Copy each file from `path` to `name` in `staging_dir`, and set `size` to the copy's size.

    If a file cannot be decompressed or decoded, set `problem` to bad_compression or bad_encoding
    instead, and `digest` to the hash of its raw bytes.
    """
    staging_uri = filesystem.create_arrow_folder(files_df.sparkSession, staging_dir)
    needs_transcoding = not is_natively_decodable(encoding)

    def open_raw(path: str) -> pa.NativeFile:
        fs, fs_path = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        return fs.open_input_stream(fs_path, compression=None)

    def iter_chunks(stream):
        return iter(partial(stream.read, _CHUNK_BYTES), b"")

    def copy_file(path: str, name: str) -> int:
        fs, root = FileSystem.from_uri(staging_uri)
        # Readers ignore hidden files, so a failed or retried task never exposes a partial copy.
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with open_raw(path) as raw, fs.open_output_stream(temp_path) as target:
            opener = _OPENERS.get(path.rpartition(".")[2])
            chunks = iter_chunks(opener(raw) if opener else raw)
            chunks = (
                map(str.encode, codecs.iterdecode(chunks, encoding))
                if needs_transcoding
                else chunks
            )
            size = sum(map(target.write, chunks))
        fs.move(temp_path, f"{root}/{name}")
        return size

    def stage_file(path: str, name: str) -> tuple:
        try:
            return copy_file(path, name), None, None
        except UnicodeError:
            problem = "bad_encoding"
        except (EOFError, gzip.BadGzipFile, zlib.error):
            problem = "bad_compression"
        except OSError as error:
            # Any other OSError is a storage failure, not a corrupt file, so let Spark retry the task.
            if error.args != (_BZIP2_ERROR_MESSAGE,):
                raise
            problem = "bad_compression"
        digest = hashlib.sha256()
        with open_raw(path) as raw:
            for chunk in iter_chunks(raw):
                digest.update(chunk)
        return None, problem, digest.hexdigest()

    def stage_batch(paths: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array(
            map(stage_file, paths.to_pylist(), names.to_pylist()), _STAGING_RESULT_TYPE
        )

    repartitioned_df = files_df.repartition(
        settings.shuffle_partitions(files_df.sparkSession), "path"
    )
    staging_result = F.arrow_udf(
        stage_batch, "size long, problem string, digest string"
    )("path", "name")
    staged_df = repartitioned_df.drop("size").withColumn("outcome", staging_result)
    return materialize(staged_df.select("*", "outcome.*").drop("outcome"))
