"""Size thresholds at which operators switch strategy, read from the Spark session config."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.comarca.maxGroupRows"
WHOLE_FILE_BYTES = "spark.comarca.wholeFileBytes"
BUCKET_BYTES = "spark.comarca.bucketBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum file size parsed by a single task; larger files are read in splits."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(32 * 1024 * 1024)))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the average bucket size above which a keyed table's bucket count is increased."""
    return int(spark.conf.get(BUCKET_BYTES, str(256 * 1024 * 1024)))


def max_columns(spark: SparkSession) -> int:
    """Return the maximum number of distinct values that can be pivoted into columns."""
    return int(spark.conf.get("spark.sql.pivotMaxValues"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages whose workload far exceeds their input size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
