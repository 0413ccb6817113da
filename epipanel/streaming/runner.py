"""Write a stream to a table with exactly-once semantics.

Spark replays an interrupted micro-batch on restart. Each batch makes a single write labelled with
its batch ID, so replays are detected and the write is idempotent. The checkpoint is stored inside
the table's directory to keep the two in sync.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epipanel.session import is_local_mode, set_defaults
from epipanel.storage.versioned import VersionedTable

# Rows can arrive arbitrarily late, so no job has a watermark and state is never evicted. RocksDB
# keeps that state on disk instead of on the executors' heaps.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its target table.

    ``write`` receives a micro-batch and the label for its single write. By default, each batch is
    upserted. If ``stateful`` is false, the stream only reads files, so its batches are re-read
    rather than cached.
    """

    stream: DataFrame
    table: VersionedTable
    output_mode: str = "update"
    write: Callable[[DataFrame, str], None] | None = None
    stateful: bool = True

    def start(self, poll_seconds: int | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        The query stops after processing the available files unless ``poll_seconds`` is set. A new
        query starts from the first file, so an existing table without a checkpoint is rejected.
        """
        checkpoint = self.table.folder / "_checkpoint"
        if self.table.exists() and not checkpoint.exists():
            raise FileExistsError(
                f"{self.table.folder.path} holds a table that no stream started"
            )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self._write_once)
        )
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
        # A query copies the session config on start, so these settings can be unset afterwards.
        spark = self.stream.sparkSession
        with _START_LOCK:
            temporary_keys = set_defaults(spark, _state_settings(spark))
            try:
                return writer.start()
            finally:
                for key in temporary_keys:
                    spark.conf.unset(key)

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if label in self.table.labels():
            # The rows are already written, but the replayed batch must run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        elif self.write is None:
            self.table.upsert(batch_df, label=label)
        elif not self.stateful:
            self.write(batch_df, label)
        else:
            # The stateful operators must run once and in full, however ``write`` uses the batch.
            try:
                batch_df.persist().count()
                self.write(batch_df, label)
            finally:
                batch_df.unpersist()


def run(
    main_flow: Flow, *other_flows: Flow, poll_seconds: int | None = None
) -> DataFrame:
    """Run the flows to completion and return the main flow's table. Any failure stops all flows."""
    queries: list[StreamingQuery] = []
    try:
        for flow in (main_flow, *other_flows):
            queries.append(flow.start(poll_seconds))
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
    return main_flow.table.read()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return _STATE_SETTINGS
    # Each shuffle partition opens its own state stores; the default of 200 overloads one machine.
    num_cores = spark.sparkContext.defaultParallelism
    return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_cores)}
