"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.models.staging import stage_transactions
from ledgerlake.operators.broadcasts import BROADCAST_BYTES_SETTING
from ledgerlake.operators.skew import HOT_ROWS_SETTING
from ledgerlake.schemas import BRONZE_BUDGETS, BRONZE_TRANSACTIONS, LEDGER_FIELDS
from ledgerlake.sources.dataset import INPUT_SCHEMAS
from ledgerlake.storage.buckets import BUCKETED_BYTES_SETTING
from ledgerlake.storage.scratch import materialize

HEADER = ",".join(LEDGER_FIELDS)
# Force small inputs to use the plans for hot keys and for tables too large to broadcast or
# shuffle, and disable AQE coalescing so they stay in multiple partitions.
LARGE_DATA_SETTINGS = {
    HOT_ROWS_SETTING: "25",
    BROADCAST_BYTES_SETTING: "0",
    BUCKETED_BYTES_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_log_row(
    transaction_id: str | None, loaded: str = "2026-06-01", **fields: str | None
) -> dict:
    """Build a Bronze transaction row from valid defaults, overridden by ``fields``."""
    return {
        "transaction_id": transaction_id,
        "date": "2026-01-05",
        "merchant": "Shop",
        "amount": "10",
        "currency": "EUR",
        "type": "expense",
        "category": "Food",
        "account": "Main",
        "notes": "",
        "_source": "csv_upload",
        "_ingested_at": utc(loaded),
    } | fields


def csv_line(transaction_id: str, **fields: str) -> str:
    row = make_log_row(transaction_id, **fields)
    return ",".join(row[name] for name in LEDGER_FIELDS)


def arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_bronze_transactions(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, BRONZE_TRANSACTIONS)


def create_silver_transactions(rates: DataFrame, *rows: dict) -> DataFrame:
    """Stage the given Bronze rows and materialize them as a Silver table."""
    return materialize(
        stage_transactions(create_bronze_transactions(rates.sparkSession, *rows), rates)
    )


def create_bronze_budgets(
    spark: SparkSession, *entries: tuple[str | None, str | None]
) -> DataFrame:
    return create_df(
        spark, [(*entry, utc("2026-06-01")) for entry in entries], BRONZE_BUDGETS
    )


def write_input_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their existing order, with timestamps in UTC."""
    table = _to_arrow(result)
    arrays = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.select(columns or table.column_names).columns
    ]
    return list(zip(*(column.to_pylist() for column in arrays)))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        collect_rows(result, *columns),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_sorted_strings(result: DataFrame, *columns: str) -> list[str]:
    """Collect sorted rows as strings, so comparisons also check decimal scale."""
    return [" | ".join(map(str, row)) for row in collect_sorted_rows(result, *columns)]


@contextmanager
def inject_failure(target: object, method: str) -> Iterator[None]:
    """Patch ``method`` on ``target`` to raise, and assert that the block fails with that error."""
    with patch.object(target, method, side_effect=OSError("stopped on purpose")):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, with a tolerance for doubles."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
