"""Helpers for writing streams to tables and replaying static tables as streams.

Each job processes all available data and then stops, so it can be scheduled like a batch job.
Its checkpoint is stored with its table, and the next run resumes from it, even after a failure.

No stream uses a watermark, because late rows must never be dropped. State therefore grows without
bound, and is kept in RocksDB rather than on the heap.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from comarca.storage import filesystem
from comarca.storage.keyed import KeyedTable
from comarca.storage.scratch import cleanup_intermediates, new_scratch_path

REPLAY_BATCHES = 3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as a stream of about `num_batches` micro-batches, for backfills."""
    spark = df.sparkSession
    replay_path = new_scratch_path(spark, "replay")
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(replay_path)
    num_files = filesystem.count_input_files(
        spark.read.schema(df.schema).parquet(replay_path)
    )
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(replay_path)


def append_to(stream: DataFrame, path: str) -> DataFrame:
    """Append every row of the stream exactly once to Parquet files, and return all stored rows."""
    writer = stream.writeStream.format("parquet").option("path", f"{path}/rows")
    _run(stream, writer, path)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{path}/rows")


def upsert_into(aggregate: DataFrame, table: KeyedTable) -> KeyedTable:
    """Upsert the updated rows of a streaming aggregate into `table` after each micro-batch.

    The rows hold totals, not increments, so the write is idempotent if a batch is replayed.
    """
    writer = aggregate.writeStream.outputMode("update")
    _run(
        aggregate, writer.foreachBatch(lambda batch, _: table.upsert(batch)), table.path
    )
    return table


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], path: str
) -> None:
    """Call `batch_fn` with each micro-batch and its ID. The last batch is replayed after a failure.

    Intermediate results are cleaned up at the end of each batch.
    """
    _run(
        stream, stream.writeStream.foreachBatch(cleanup_intermediates()(batch_fn)), path
    )


def _run(stream: DataFrame, writer: DataStreamWriter, path: str) -> None:
    with _default_stream_conf(stream.sparkSession):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{path}/_checkpoint"
        )
    query.awaitTermination()


@contextmanager
def _default_stream_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies when it starts."""
    # State partitions are never coalesced, so Spark's default of 200 suits few clusters.
    defaults = {
        **_ROCKSDB_CONF,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
