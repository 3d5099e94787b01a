"""Start streaming queries that write to a warehouse and resume from their checkpoints."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.session import default_settings, is_local
from ledgerlake.storage.location import Location
from ledgerlake.storage.warehouse import Warehouse

# State grows with the ledger, so unless the session overrides these settings, store it in RocksDB
# rather than on the executor heap and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MicroBatch(NamedTuple):
    """A micro-batch. Its ``name`` is unique per batch and stable across retries."""

    rows: DataFrame
    number: int
    name: str


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[MicroBatch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``batch_handler``, which must be idempotent.

    With a trigger ``interval``, such as '1 minute', the query runs until stopped. Otherwise it
    processes the available data and terminates. Both modes resume from the job's checkpoint in
    the warehouse.
    """
    checkpoint = warehouse.checkpoints / job_name
    checkpoint_id = _checkpoint_identity(checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(batch_df, batch_id, f"{job_name}-{checkpoint_id}-{batch_id}")
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    with default_settings(
        stream_df.sparkSession, _state_defaults(stream_df.sparkSession)
    ):
        return writer.option("checkpointLocation", checkpoint.path).start()


def _checkpoint_identity(checkpoint: Location) -> str:
    """Get or create the checkpoint's unique ID, since batch IDs restart at 0 in a new one."""
    folder = checkpoint / "identity"
    if not folder.names():
        (folder / uuid.uuid4().hex).make_folder()
    return folder.names()[0]


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
