"""Parse CSV uploads and validate their files and records.

The input is one row per file, with ``file_id``, ``file_path`` and ``content``. Files are
independent and bounded in size, so parsing needs no shuffle, and the same code works for a
folder, a table of files or a stream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.csv_text import quotes_are_closed, split_fields, split_records
from ledgerlake.functions.text import null_to_empty, join_sorted
from ledgerlake.ingestion.validation import issue_message, validate
from ledgerlake.operators.joins import AllowedValues
from ledgerlake.schemas import CURRENCIES, LEDGER_FIELDS

TEMPLATE_NAME = "template.csv"
ACCEPTED, UNTRIED = "accepted", "untried"
_HEADER_COLUMNS = ("missing_columns", "extra_columns")
_RECORD_COLUMNS = ("record_number", *LEDGER_FIELDS, "reason")


@dataclass(frozen=True)
class UploadRules:
    """Validation settings for uploads. The size limit also bounds memory usage per file."""

    max_bytes: int = 10 * 1024 * 1024
    currencies: AllowedValues = CURRENCIES


def is_upload(path: Column) -> Column:
    """Check whether a path in the drop folder is a top-level CSV other than the template."""
    return path.rlike(r"(?i)\.csv\z") & ~path.contains("/") & (path != TEMPLATE_NAME)


def scan_files(files: DataFrame, rules: UploadRules = UploadRules()) -> DataFrame:
    """Validate every file and record in one pass.

    Each output row has the file's columns, ``size_bytes`` and ``status``, followed by one record:
    ``record_number`` (the header is 1), the raw ledger fields, and ``reason``. A file that yields
    no records has one row with a null ``record_number``. ``missing_columns`` and ``extra_columns``
    can be as long as the header, so they are populated only on each file's first row.
    """
    inspected = _inspect_files(files, rules.max_bytes)
    file_columns = [
        name for name in inspected.columns if name not in ("header", "records")
    ]
    data_records = F.slice("records", 2, F.size("records"))
    # Resolve column positions once per file, before the explode.
    with_positions = inspected.withColumn(
        "positions",
        F.struct(*(F.array_position("header", n).alias(n) for n in LEDGER_FIELDS)),
    )
    exploded = with_positions.select(
        *file_columns,
        "positions",
        F.posexplode_outer(F.when(F.col("status") == ACCEPTED, data_records)).alias(
            "index", "values"
        ),
    )
    fields = (
        null_to_empty(
            F.get("values", (F.col("positions")[name] - 1).cast("int"))
        ).alias(name)
        for name in LEDGER_FIELDS
    )
    record_number = (F.col("index") + 2).cast("long").alias("record_number")
    is_first = F.isnull("index") | (F.col("index") == 0)
    rows = exploded.withColumns(
        {name: F.when(is_first, F.col(name)) for name in _HEADER_COLUMNS}
    )
    return validate(
        rows.select(*file_columns, record_number, *fields), rules.currencies
    )


def records(scanned: DataFrame) -> DataFrame:
    """Return the data records of the accepted files in a scan."""
    return scanned.filter(F.isnotnull("record_number"))


def audit_files(scanned: DataFrame) -> DataFrame:
    """Return one row per scanned file, with total, valid and skipped counts for accepted files."""
    total = F.count("record_number")
    skipped = F.count_if(F.isnotnull("record_number") & F.isnotnull("reason"))
    counts = {
        "total_rows": total,
        "valid_rows": total - skipped,
        "skipped_rows": skipped,
    }
    return scanned.groupBy(
        scanned.drop(*_HEADER_COLUMNS, *_RECORD_COLUMNS).columns
    ).agg(
        *(F.max(name).alias(name) for name in _HEADER_COLUMNS),
        *(
            F.when(F.col("status") == ACCEPTED, count).alias(name)
            for name, count in counts.items()
        ),
    )


def file_message() -> Column:
    """Build the status message for an audited file; null if it was accepted without warnings."""
    status = F.col("status")
    extra = F.nullif("extra_columns", F.lit(""))
    missing_message = F.concat(
        F.lit("is rejected: it lacks the columns "), "missing_columns"
    )
    status_message = (
        F.when(status == "too_large", "is rejected: it is over the size limit")
        .when(status == "unreadable", "is rejected: it is not well-formed CSV in UTF-8")
        .when(status == "missing_columns", missing_message)
        .when(status == UNTRIED, "has not been tried yet")
        .when((status == ACCEPTED) & extra.isNotNull(), "was loaded")
    )
    warning = F.coalesce(
        F.concat(F.lit("; extra columns are ignored: "), extra), F.lit("")
    )
    return F.concat("file_path", F.lit(" "), status_message, warning)


def dry_run(scanned: DataFrame, preview_rows: int = 10) -> DataFrame:
    """Preview a load: every invalid record with a message, and each file's first valid records.

    Each window partition holds one file, so it is bounded by the file size limit.
    """
    ordered_window = Window.partitionBy("file_id").orderBy("record_number")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_valid = F.isnull("reason")
    with_counts = records(scanned).withColumns(
        {
            "valid_so_far": F.count_if(is_valid).over(running_window),
            "valid_rows": F.count_if(is_valid).over(full_window),
            "skipped_rows": F.count("reason").over(full_window),
        }
    )
    return with_counts.filter(
        ~is_valid | (F.col("valid_so_far") <= preview_rows)
    ).select(
        "file_id",
        "record_number",
        F.when(is_valid, "preview").otherwise("issue").alias("kind"),
        issue_message(F.col("record_number")).alias("message"),
        "valid_rows",
        "skipped_rows",
        *LEDGER_FIELDS,
    )


def _inspect_files(files: DataFrame, max_bytes: int) -> DataFrame:
    """Replace ``content`` with the file's validation result, ``header`` and ``records``."""
    if "size_bytes" not in files.columns:
        files = files.withColumn("size_bytes", F.length("content").cast("long"))
    text = F.col("content").cast("string")
    precheck_status = (
        F.when(~is_upload(F.col("file_path")), "ignored")
        .when(F.col("size_bytes") > max_bytes, "too_large")
        .when(text.isNull() | ~F.is_valid_utf8(text), "unreadable")
    )
    parsed = (
        files.withColumn("status", precheck_status)
        .withColumn("lines", F.when(F.isnull("status"), split_records(text)))
        .withColumn("records", F.transform("lines", split_fields))
        .withColumn("header", F.get("records", 0))
    )

    is_malformed = (
        F.isnull("header")
        | ~quotes_are_closed(F.try_element_at("lines", F.lit(-1)))
        | F.exists("records", lambda record: F.size(record) > F.size("header"))
    )
    checked = parsed.withColumn(
        "status", F.coalesce("status", F.when(is_malformed, "unreadable"))
    )

    required = F.lit(list(LEDGER_FIELDS))
    missing = F.array_except(required, "header")
    extra = F.array_except("header", required)
    header_status = F.when(F.size(missing) > 0, "missing_columns").otherwise(ACCEPTED)
    return checked.withColumns(
        {
            "status": F.coalesce("status", header_status),
            "missing_columns": F.when(F.isnull("status"), join_sorted(missing)),
            "extra_columns": F.when(F.isnull("status"), join_sorted(extra)),
        }
    ).drop("content", "lines")
