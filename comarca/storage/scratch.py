"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from comarca.storage import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_intermediate_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("steps")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir` that is deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = filesystem.create_temp_folder(
            spark, checkpoint_dir
        )
    return f"{_scratch_roots[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a scratch path that the enclosing `cleanup_intermediates` scope, if any, deletes on exit."""
    folder = new_scratch_path(spark, "step")
    _intermediate_folders.get([]).append((spark, folder))
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, to avoid recomputing a result that is reused.

    Unlike a checkpoint, the scan supports column pruning and gives the planner accurate size
    statistics, so the result is broadcast only if it really is small. With `partition_by`, filters
    on that column benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = new_intermediate_path(spark)
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cleanup_intermediates() -> Iterator[None]:
    """Delete the folders created by `materialize` when the block or decorated function exits.

    Intended for work that ends in a table write. DataFrames that depend on these intermediate
    results must not be used outside the scope.
    """
    token = _intermediate_folders.set([])
    try:
        yield
    finally:
        created_folders = _intermediate_folders.get()
        _intermediate_folders.reset(token)
        for spark, folder in created_folders:
            filesystem.remove_folder(spark, folder)


def materialize_and_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn` and delete its intermediate results."""
    with cleanup_intermediates():
        result_df = materialize(build_fn())
        result_entry = _intermediate_folders.get().pop()
    _intermediate_folders.get([]).append(result_entry)
    return result_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="comarca-"))
    return sc.getCheckpointDir()
