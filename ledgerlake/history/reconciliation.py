"""Reconcile transactions between the spreadsheet and upload sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.models.staging import filter_rows_with_id, stage_transactions
from ledgerlake.schemas import SHEET_SOURCE, UPLOAD_SOURCE

COMPARED_FIELDS = (
    "date",
    "merchant",
    "amount",
    "currency",
    "type",
    "category",
    "account",
)


def reconcile_sources(log: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each id's latest record from both sources after type casting, ignoring notes.

    Staging leaves both sides partitioned by id, so the join needs no additional shuffle.
    """

    def stage_source(source: str, name: str) -> DataFrame:
        columns = "_raw_id", *COMPARED_FIELDS, "amount_eur", "_ingested_at"
        return stage_transactions(
            log.filter(F.col("_source") == source), rates, *columns
        ).select(
            F.col("_raw_id").alias("transaction_id"),
            F.struct(*COMPARED_FIELDS).alias(name),
            F.col("amount_eur").alias(f"{name}_eur"),
            F.col("_ingested_at").alias(f"{name}_loaded_at"),
        )

    joined = stage_source(SHEET_SOURCE, "sheet").join(
        stage_source(UPLOAD_SOURCE, "upload"), "transaction_id", "full"
    )
    status = (
        F.when(F.isnull("upload"), "sheet_only")
        .when(F.isnull("sheet"), "upload_only")
        .when(F.col("sheet") == F.col("upload"), "same")
        .otherwise("different")
    )
    return joined.select(
        "transaction_id",
        status.alias("status"),
        "sheet_eur",
        "upload_eur",
        "sheet_loaded_at",
        "upload_loaded_at",
    )


def stage_with_ingestion_counts(log: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the Silver ledger with each id's ingested row count and distinct source count."""
    counts = (
        filter_rows_with_id(log)
        .groupBy(F.col("transaction_id").alias("_raw_id"))
        .agg(
            F.count("*").alias("sendings"), F.count_distinct("_source").alias("sources")
        )
    )
    return stage_transactions(log, rates).join(counts, "_raw_id").drop("_raw_id")
