"""Read exported tabs of the spreadsheet that holds the ledger and budgets."""

import csv
import io
import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.schemas import SHEET_BUDGETS, SHEET_TRANSACTIONS, STRING, build_schema
from ledgerlake.storage.location import Location, resolve_filesystem
from ledgerlake.storage.scratch import materialize

FIRST_DATA_ROW = 2
ROWS_PER_BATCH = 2_000
_COLUMN_TYPES = {
    field.name: field.dataType for field in (*SHEET_TRANSACTIONS, *SHEET_BUDGETS)
}


class MalformedExportError(ValueError):
    """Raised when a CSV export cannot be parsed unambiguously into rows and cells."""


def read_tab(
    spark: SparkSession, path: str, fetched_at: datetime | None = None
) -> DataFrame:
    """Read a tab's ledger or budget columns as strings, with ``sheet_row`` and ``fetched_at``.

    A ``.csv`` export is a single snapshot taken at ``fetched_at`` (default: now), with rows
    numbered in file order. The whole file is rejected with :class:`MalformedExportError` if it is
    not UTF-8, has malformed quoting or has a row with more cells than the header. Any other path is
    read as Parquet, which may hold multiple snapshots across multiple files, in which case it
    provides both columns itself.

    Missing data columns are not added, so that ingestion can distinguish them from empty columns.
    """
    export = Location(spark, path)
    if not export.exists():
        raise FileNotFoundError(f"there is no export at {export}")
    is_csv = export.path.lower().endswith(".csv")
    tab_df = _read_csv(export) if is_csv else spark.read.parquet(export.pattern)

    defaults = {
        "sheet_row": F.monotonically_increasing_id() + FIRST_DATA_ROW,
        "fetched_at": timestamp_literal(fetched_at or datetime.now(UTC)),
    }
    tab_df = tab_df.withColumns(
        {name: defaults[name] for name in defaults if name not in tab_df.columns}
    )
    return tab_df.select(
        *(
            F.col(name).cast(_COLUMN_TYPES[name])
            for name in tab_df.columns
            if name in _COLUMN_TYPES
        )
    )


def _read_csv(export: Location) -> DataFrame:
    """Parse the export in one streaming pass and materialize it for parallel processing.

    The file is not splittable because cells may contain line breaks, and Spark's CSV reader would
    silently repair malformed quoting.
    """
    uri = export.uri
    header = next(_iter_csv_records(uri), [])
    column_indexes = {
        name: header.index(name) for name in header if name in _COLUMN_TYPES
    }
    schema = build_schema(
        **dict.fromkeys([*column_indexes, "sheet_row", "fault"], STRING)
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_rows() -> Iterator[dict]:
        try:
            for row_number, cells in enumerate(
                islice(_iter_csv_records(uri), 1, None), FIRST_DATA_ROW
            ):
                record = {
                    name: cells[index] or None
                    for name, index in column_indexes.items()
                    if index < len(cells)
                }
                yield {"sheet_row": str(row_number)} | record
        except MalformedExportError as error:
            yield {"fault": str(error)}

    def parse_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batched(iter_rows(), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    parsed_df = export.spark.range(1, numPartitions=1).mapInArrow(parse_batches, schema)
    materialized_df = materialize(parsed_df.repartition("sheet_row"))
    if error_row := materialized_df.where(F.isnotnull("fault")).coalesce(1).first():
        raise MalformedExportError(error_row.fault)
    return materialized_df


def _iter_csv_records(uri: str) -> Iterator[list[str]]:
    """Yield the cells of each CSV record, including the header and skipping empty lines."""
    filesystem, path = resolve_filesystem(uri)
    csv.field_size_limit(sys.maxsize)
    row_number, column_count = 1, None
    with filesystem.open_input_stream(path, compression=None) as file:
        lines = io.TextIOWrapper(file, encoding="utf-8-sig", newline="")
        try:
            for cells in filter(None, csv.reader(lines, strict=True)):
                column_count = column_count or len(cells)
                if len(cells) > column_count:
                    raise MalformedExportError(
                        f"{path}: row {row_number} has more cells than the header"
                    )
                yield cells
                row_number += 1
        except csv.Error as error:
            raise MalformedExportError(
                f"{path}: a quote in row {row_number} is not closed"
            ) from error
        except UnicodeDecodeError as error:
            raise MalformedExportError(f"{path} is not in UTF-8") from error
