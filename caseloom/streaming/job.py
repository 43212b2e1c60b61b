"""Shared streaming utilities: query lifecycle, deduplication, and append and upsert sinks.

No job uses a watermark, because reports, notes and scores can arrive weeks late and must not be
dropped. State is retained for every key in RocksDB, so it is bounded by disk rather than memory.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caseloom.sources.stored import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}rocksdb.changelogCheckpointing.enabled": "true",
}
_session_conf_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that maintains a table and resumes from its checkpoint on restart."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read_table: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch at the given interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read_table()

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        with _with_default_state_conf(self.spark):
            return writer.trigger(**trigger).start()


@contextmanager
def _with_default_state_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to unset configs. Queries copy them at startup."""
    with _session_conf_lock:
        unset_keys = [
            name for name in _STATE_DEFAULTS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STATE_DEFAULTS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how far apart the duplicates arrive.

    Streaming deduplication has no map-side aggregation, so a hot key would overload one task. To
    avoid this skew, rows are first deduplicated within each input partition.
    """
    salted_df = stream.withColumn("_partition", spark_partition_id())
    return (
        salted_df.dropDuplicates([key, "_partition"])
        .drop("_partition")
        .dropDuplicates([key])
    )


def create_append_job(df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends each row of a stream to a table exactly once."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(df.schema).parquet(path)
    )


def create_upsert_job(
    aggregated_df: DataFrame, folder: str, key: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the updated rows of a streaming aggregation into a keyed table."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", key)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, str(batch_id))
    )
    return StreamJob(
        spark, writer, folder, partial(table.read_or_empty, aggregated_df.schema)
    )
