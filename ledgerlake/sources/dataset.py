"""Data directory access for predefined queries: Parquet input tables, a warehouse, or both."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.storage.location import Location
from ledgerlake.storage.warehouse import Warehouse

# Default reporting month for the predefined queries.
MONTH_START = datetime(2026, 6, 1, tzinfo=UTC)
REPORT_DATE = date(2026, 6, 30)

INPUT_SCHEMAS = {
    "bronze_transactions": schemas.BRONZE_TRANSACTIONS,
    "bronze_budgets": schemas.BRONZE_BUDGETS,
    "sheet_transactions": schemas.SHEET_TRANSACTIONS,
    "sheet_budgets": schemas.SHEET_BUDGETS,
    "upload_files": schemas.UPLOAD_FILES,
    "fx_rates": schemas.FX_RATES,
    "fx_quotes": schemas.FX_QUOTES,
    "category_taxonomy": schemas.CATEGORY_TAXONOMY,
}


def input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return an input table's location: a Parquet file or directory named ``<name>.parquet``."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema, falling back to the warehouse table."""
    location = input_location(spark, data_dir, name)
    if location.exists():
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(location.pattern)
    warehouse_table = Warehouse(spark, data_dir).tables().get(name)
    if warehouse_table and warehouse_table.location.exists():
        return warehouse_table.read()
    raise FileNotFoundError(f"there is no table at {location}")


def log_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the size in bytes of the Bronze transactions input, or else of the warehouse table."""
    size = input_location(spark, data_dir, "bronze_transactions").size_bytes()
    return size or Warehouse(spark, data_dir).bronze_transactions.location.size_bytes()
