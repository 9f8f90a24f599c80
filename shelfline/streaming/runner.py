"""Run a streaming query against a table store with exactly-once micro-batch commits."""

import copy
import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfline.schemas import Table
from shelfline.session import scratch_scope, apply_default_settings
from shelfline.sources.store import TableStore

# State without a watermark grows with the data, so it belongs on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each row may send its key's state to Python, which the Arrow batch byte limit doesn't count.
STATEFUL_ARROW_BATCH_ROWS = 256

_ARROW_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_query_start_lock = threading.Lock()


class TriggerConfig(NamedTuple):
    """Trigger settings: process the available files and stop, or keep running if ``live``."""

    live: bool = False
    interval: str = "5 seconds"
    max_files: int | None = 10_000


class Stream:
    """A named stream with its own checkpoint and commit metadata in the output directory.

    ``start`` is a snapshot of the tables from the stream's first run and survives restarts.
    ``note`` is the metadata committed with every batch. The ``state`` tables start empty, unless
    another stream in this directory already maintains them.
    """

    def __init__(
        self, store: TableStore, name: str, trigger_config: TriggerConfig, *state: Table
    ):
        self.store = store
        self._name = name
        self._pace = trigger_config
        self.is_new = name not in store.notes
        for table in state:
            if table.name not in store.tables:
                store.declare(table)
        self.note = store.notes.get(name) or {
            "start": copy.deepcopy(store.tables),
            "batch": -1,
        }
        self.start = store.as_of(self.note["start"])

    def own(self, table_name: str) -> str:
        """Prefix ``table_name`` with the stream name to make the table private to this stream."""
        return f"{self._name}_{table_name}"

    def follow(self, log_table: Table) -> DataFrame:
        return self.store.read_stream(log_table, self._pace.max_files)

    def apply(
        self, source_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Call ``process_batch`` for each micro-batch and commit its changes with the batch id.

        Spark replays the last batch after a crash; the id shows whether it was already committed.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self.note["batch"]:
                raise RuntimeError(
                    f"the checkpoint of {self._name} is older than its tables"
                )
            if batch_id == self.note["batch"]:
                # Stateful operators save their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.store.spark):
                process_batch(batch_df)
            self._commit(batch_id)

        if self.is_new:
            self._commit(-1)
        self.run(source_df.writeStream.outputMode("update").foreachBatch(on_batch))

    def run(self, writer: DataStreamWriter) -> None:
        """Start ``writer`` from the stream's checkpoint and block until the query terminates."""
        apply_default_settings(self.store.spark, STATE_SETTINGS)
        config = self._pace
        trigger = (
            {"processingTime": config.interval}
            if config.live
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.store.output_dir}/_checkpoints/{self._name}"
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
        query = _start_query(self.store.spark, writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _commit(self, batch_id: int) -> None:
        self.note = self.note | {"batch": batch_id}
        self.store.commit(**{self._name: self.note})


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with a small Arrow batch size, unless one is already configured.

    A query copies the session config on startup, so the override is unset afterwards to avoid
    slowing down other jobs.
    """
    with _query_start_lock:
        if spark.conf.get(_ARROW_BATCH_ROWS_CONF, None) is not None:
            return writer.start()
        spark.conf.set(_ARROW_BATCH_ROWS_CONF, STATEFUL_ARROW_BATCH_ROWS)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_ARROW_BATCH_ROWS_CONF)
