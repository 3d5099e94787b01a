"""Streaming ingestion into Bronze. Each micro-batch is written exactly once, even if retried."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.ingestion.sheets import validate_tab
from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.models.staging import filter_rows_with_id
from ledgerlake.plans.inbox import load_drop_folder
from ledgerlake.plans.loading import load_files, store_validated
from ledgerlake.schemas import LEDGER_FIELDS
from ledgerlake.sources.drop_folder import open_folder
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming.feeds import create_trigger_stream
from ledgerlake.streaming.runner import MicroBatch, start


def watch_drop_folder(
    folder: str,
    warehouse: Warehouse,
    rules: UploadRules = UploadRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Load a drop folder on every trigger, using each file's arrival time as its ingestion time.

    Files are discovered, audited and archived as in a batch load, so the two can alternate. A
    rejected file is retried when it changes, and once each time the job starts.
    """
    open_folder(warehouse.spark, folder)
    trigger_counter = itertools.count()

    def load_batch(_: MicroBatch) -> None:
        load_drop_folder(
            folder, warehouse, None, rules, retry_rejected=next(trigger_counter) == 0
        )

    return start(
        create_trigger_stream(warehouse.spark),
        warehouse,
        "drop_folder",
        load_batch,
        interval,
    )


def load_arriving_files(
    files_df: DataFrame,
    warehouse: Warehouse,
    rules: UploadRules = UploadRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of files (one per row), timestamped by arrival, and audit the results."""

    def load_batch(batch: MicroBatch) -> None:
        load_files(
            batch.rows, warehouse, F.col("arrived_at"), rules, once_as=batch.name
        )

    return start(files_df, warehouse, "uploads", load_batch, interval)


def validate_sheet_rows(
    sheet_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Route valid spreadsheet rows to Bronze and invalid rows to quarantine as they arrive."""

    def route_batch(batch: MicroBatch) -> None:
        store_validated(batch.rows, warehouse, once_as=batch.name)

    return start(validate_tab(sheet_df), warehouse, "sheet", route_batch, interval)


def deduplicate_log_stream(
    log_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct raw transaction to ``first_sendings`` when it is first seen.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas an aggregation
    combines them map-side first. A row is new if all its occurrences so far share one batch
    timestamp. Spark checkpoints that timestamp and reuses it on retry.
    """
    new_rows_df = (
        filter_rows_with_id(log_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*LEDGER_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def append_batch(batch: MicroBatch) -> None:
        warehouse.first_sendings.append(batch.rows, once_as=batch.name)

    return start(new_rows_df, warehouse, "first_sendings", append_batch, interval)
