"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme of the file system Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def create_arrow_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for tasks to write to, and return its PyArrow-compatible URI."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return quote(qualify(spark, path), safe=":/@").replace("s3a://", "s3://", 1)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/comarca-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, target_path = _resolve(spark, f"{folder}/{name}")
    _, temp_path = _resolve(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has created {folder}/{name}")


def count_input_files(scan_df: DataFrame) -> int:
    """Count the input files of a scan, including empty files."""
    return len(scan_df._jdf.inputFiles())


def input_files(scan_df: DataFrame) -> DataFrame:
    """Return a DataFrame with the `path` of each input file, built directly from Spark's listing."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
