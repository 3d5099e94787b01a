"""Exactly-once ingestion of files from a drop folder into Bronze.

A load has three steps: write the files' rows, write their audit records, and archive the accepted
files. After an interruption, the next run, batch or streaming, completes the remaining steps
without repeating any.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.ingestion import uploads
from ledgerlake.ingestion.uploads import ACCEPTED, UNTRIED, UploadRules
from ledgerlake.plans.loading import UploadCounts, load_files
from ledgerlake.sources import drop_folder
from ledgerlake.storage.scratch import materialize, temporarily_materialize
from ledgerlake.storage.warehouse import Warehouse

PENDING, WARNED = "pending", "warned"
_FILE_KEY = ["file_id", "file_path"]


def load_drop_folder(
    folder: str,
    warehouse: Warehouse,
    run_time: datetime | None,
    rules: UploadRules = UploadRules(),
    retry_rejected: bool = True,
) -> UploadCounts:
    """Load the folder's CSV files, timestamped with ``run_time`` or, if None, their arrival times.

    Accepted files are moved under ``processed`` once their rows are written. Rejected files are
    logged and left in place for retry. If ``retry_rejected`` is false, they are retried only
    after they change.
    """
    audit = warehouse.file_audit
    is_accepted = F.col("status") == ACCEPTED
    load_time = timestamp_literal(run_time) if run_time else F.col("arrived_at")
    with temporarily_materialize(_list_uploads(folder, warehouse)) as listing:
        files_to_skip = (
            audit.read().filter(is_accepted) if retry_rejected else audit.read()
        )
        with temporarily_materialize(
            _exclude_audited_files(listing, files_to_skip)
        ) as pending_files:
            files = drop_folder.fetch_contents(pending_files, folder, rules.max_bytes)
            counts = load_files(files, warehouse, load_time, rules)
        accepted_files = listing.join(
            audit.read().filter(is_accepted).select(_FILE_KEY), _FILE_KEY
        )
        drop_folder.archive_files(accepted_files, folder)
    return counts


def files_needing_attention(folder: str, warehouse: Warehouse) -> DataFrame:
    """Return the uploads whose ``state`` is 'pending' or 'warned'.

    A pending file is in the folder and not yet accepted; a warned file was loaded with extra
    columns. ``status`` and the column lists come from the latest audit record for that version of
    the file. The status is 'untried' if the file is new or has been modified since.
    ``failed_runs`` counts the rejections for its path since a file at that path was last
    accepted, and ``message`` describes the problem. No file contents are read or loaded.
    """
    listing = materialize(_list_uploads(folder, warehouse))
    audit_df = warehouse.file_audit.read()
    is_accepted = F.col("status") == ACCEPTED
    pending_files = _exclude_audited_files(
        listing, audit_df.filter(is_accepted)
    ).withColumn("state", F.lit(PENDING))
    warned_state = F.when(is_accepted & (F.col("extra_columns") != ""), WARNED)
    events = audit_df.withColumn("state", warned_state).unionByName(
        pending_files, allowMissingColumns=True
    )

    # Each path has at most one event per run, and a pending file sorts after all of them.
    order_by = F.asc_nulls_last("_ingested_at"), is_accepted
    prior_events = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    loads_before = F.count_if(is_accepted).over(prior_events.partitionBy("file_path"))
    audit_result = F.when(
        F.isnotnull("status"), F.struct("status", "missing_columns", "extra_columns")
    )
    latest_result = F.coalesce(
        audit_result,
        F.last(audit_result, ignorenulls=True).over(
            prior_events.partitionBy(_FILE_KEY)
        ),
    )
    failed_runs = F.count("*").over(
        prior_events.partitionBy("file_path", "loads_before")
    )
    report = events.withColumns(
        {"loads_before": loads_before, "last": latest_result}
    ).select(
        "file_path",
        "size_bytes",
        "state",
        F.coalesce("last.status", F.lit(UNTRIED)).alias("status"),
        "last.missing_columns",
        "last.extra_columns",
        failed_runs.cast("int").alias("failed_runs"),
    )
    return report.filter(F.isnotnull("state")).withColumn(
        "message", uploads.file_message()
    )


def _list_uploads(folder: str, warehouse: Warehouse) -> DataFrame:
    listing = drop_folder.list_files(warehouse.spark, folder)
    return listing.filter(uploads.is_upload(F.col("file_path")))


def _exclude_audited_files(listing: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the listed files absent from ``audit_df``. The large audit history is only scanned."""
    audited_keys = audit_df.select(_FILE_KEY).join(listing.select(_FILE_KEY), _FILE_KEY)
    return listing.join(audited_keys, _FILE_KEY, "left_anti")
