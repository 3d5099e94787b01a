"""Revalidate quarantined rows, so that rows rejected for their currency need not be resubmitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.ingestion.validation import accepted, rejected, validate
from ledgerlake.models.staging import (
    VERSION_ORDER,
    get_latest_versions,
    normalize_transactions,
)
from ledgerlake.operators.joins import AllowedValues, lookup_join
from ledgerlake.operators.sizing import scale_partitions_for
from ledgerlake.plans.incremental import merge_new_loads
from ledgerlake.sources.rates import validate_rates
from ledgerlake.storage.scratch import materialize
from ledgerlake.storage.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse, rates: DataFrame, currencies: AllowedValues
) -> DataFrame:
    """Load quarantined rows that are valid with these currencies, then update the rates and Silver.

    Rows keep their original source and ingestion time, so they never override a newer version.
    They are appended to Bronze before leaving quarantine: an interrupted replay may create
    duplicates, which staging removes, but loses no rows. Returns every revalidated row with its
    current ``reason``.
    """
    validate_rates(rates)
    validated_df = materialize(validate(warehouse.open_rejections(), currencies))
    warehouse.bronze_transactions.append(accepted(validated_df))
    warehouse.replayed_rows.replace(
        rejected(validated_df), through=warehouse.rejected_rows.version()
    )
    merge_new_loads(warehouse, warehouse.fx_rates.replace(rates))
    return validated_df


def replay_outcomes(validated_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify each replayed row as still 'rejected', or as 'current' or 'superseded' in Silver."""
    version = F.struct(*VERSION_ORDER)
    recovered_df = accepted(validated_df)
    ids_df = materialize(recovered_df.select("transaction_id").distinct())
    with scale_partitions_for(
        warehouse.spark, warehouse.bronze_transactions.location.size_bytes()
    ):
        all_versions_df = lookup_join(
            warehouse.standing_log(), ids_df, ["transaction_id"], "left_semi"
        )
        latest_df = get_latest_versions(all_versions_df)
        latest_keys_df = materialize(
            latest_df.select("transaction_id", version.alias("winner"))
        )
    outcome = F.when(version == F.col("winner"), "current").otherwise("superseded")
    classified_df = lookup_join(
        recovered_df, latest_keys_df, ["transaction_id"]
    ).withColumn("outcome", outcome)

    lineage_cols = F.col("_file_id").alias("file_id"), F.col("_row_number").alias(
        "source_row"
    )
    output_cols = "_source", "_ingested_at", *lineage_cols, "outcome", "reason"
    staged_df = normalize_transactions(classified_df, warehouse.fx_rates.read())
    return staged_df.select(
        *output_cols, "transaction_id", "currency", "amount_eur"
    ).unionByName(
        rejected(validated_df)
        .withColumn("outcome", F.lit("rejected"))
        .select(*output_cols),
        allowMissingColumns=True,
    )
