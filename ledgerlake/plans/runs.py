"""The two end-to-end pipelines, triggered by a scheduler, by an upload or manually.

Both raise :class:`~ledgerlake.plans.refresh.GoldBlockedError` if Silver fails its checks.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.operators.joins import AllowedValues
from ledgerlake.plans.inbox import load_drop_folder
from ledgerlake.plans.loading import load_sheet
from ledgerlake.plans.refresh import refresh
from ledgerlake.quality.checks import ValidationResult
from ledgerlake.schemas import CURRENCIES
from ledgerlake.storage.warehouse import Warehouse


def run_sheet_pipeline(
    transactions_tab: DataFrame,
    budgets_tab: DataFrame,
    warehouse: Warehouse,
    rates: DataFrame,
    currencies: AllowedValues = CURRENCIES,
) -> ValidationResult:
    """Ingest both spreadsheet tabs into Bronze, rebuild and validate Silver, then rebuild Gold."""
    load_sheet(transactions_tab, budgets_tab, warehouse, currencies)
    return refresh(warehouse, rates, currencies)


def run_upload_pipeline(
    drop_folder: str,
    warehouse: Warehouse,
    rates: DataFrame,
    run_time: datetime,
    rules: UploadRules = UploadRules(),
) -> ValidationResult:
    """Ingest the drop folder into Bronze, rebuild and validate Silver, then rebuild Gold.

    The refresh runs even when there are no new files, so a retry completes an interrupted run.
    """
    load_drop_folder(drop_folder, warehouse, run_time, rules)
    return refresh(warehouse, rates, rules.currencies)
