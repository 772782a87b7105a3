"""Shared support for streaming jobs: storage layout, checkpointing and exactly-once writes."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from binatlas import storage
from binatlas.primitives.picking import latest_row
from binatlas.scratch import Scope
from binatlas.session import set_defaults
from binatlas.sources.batch_table import BatchTable

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# State never expires, so use RocksDB to keep it on executor disks instead of the JVM heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and tables in `folder`.

    A job restarted on the same folder resumes from its checkpoint. When Spark replays the last
    micro-batch with the same batch ID, tables that already committed it skip the write. No job
    sets a watermark, because tool output can arrive months late and must still be processed.
    Starting a job applies `STATE_STORE_DEFAULTS` for any options not already set on the session.

    `trigger` holds the keyword arguments for `DataStreamWriter.trigger`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ):
        self.spark = spark
        self.folder = folder
        self.trigger = trigger

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""
        raise NotImplementedError

    def _start(self, stream: DataFrame, output_mode: str = "append") -> StreamingQuery:
        def apply_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with Scope(self.spark):
                self.apply_batch(batch, batch_id)

        set_defaults(stream.sparkSession, STATE_STORE_DEFAULTS)
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", storage.join_path(self.folder, "checkpoint"))
            .trigger(**self.trigger)
            .foreachBatch(apply_batch_with_cleanup)
            .start()
        )

    def _table(
        self,
        name: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        **options
    ) -> BatchTable:
        return BatchTable(
            self.spark, storage.join_path(self.folder, name), merge, **options
        )

    def _keyed_table(self, name: str, keys: Sequence[str], **options) -> BatchTable:
        """Return a table that upserts on `keys`, keeping the row from the latest batch.

        Rows must have a `batch_id` column (see `with_batch_id`).
        """
        return self._table(
            name, partial(latest_row, keys=keys, order=["batch_id"]), **options
        )


def write_stateful_output(table: BatchTable, batch_id: int, df: DataFrame) -> None:
    """Write the output of stateful operators to `table`.

    An already committed batch goes to the noop sink, because the operators must still run to
    update their state.
    """
    if batch_id < table.next_batch_id():
        df.write.format("noop").mode("append").save()
    else:
        table.add(batch_id, df)
