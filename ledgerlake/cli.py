"""Load, refresh, check and report on a ledger. A blocked or refused run exits with status 1."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.catalog import discover_queries
from ledgerlake.ingestion import uploads
from ledgerlake.ingestion.sheets import MissingColumns
from ledgerlake.ingestion.uploads import UploadRules
from ledgerlake.models.staging import stage_budgets
from ledgerlake.plans import compaction, inbox, loading, refresh, replay, rollback, runs
from ledgerlake.quality.checks import verdict
from ledgerlake.reports import panels
from ledgerlake.schemas import SOURCES
from ledgerlake.session import open_session
from ledgerlake.sources import drop_folder
from ledgerlake.sources.rates import InvalidRatesError, listed_currencies, read_rates
from ledgerlake.sources.sheet_export import MalformedExportError, read_tab
from ledgerlake.storage.scratch import materialize
from ledgerlake.storage.warehouse import Warehouse
from ledgerlake.streaming import feeds, intake, upkeep

logger = logging.getLogger(__name__)

# Errors the user can fix, so they are logged as a single line without a traceback.
HANDLED_ERRORS = (
    refresh.GoldBlockedError,
    InvalidRatesError,
    MalformedExportError,
    MissingColumns,
    FileNotFoundError,
    FileExistsError,
)

PANELS = {
    "ytd": lambda gold, args: panels.ytd_summary(
        gold.income_vs_expense.read(), args.as_of
    ),
    "expenses": lambda gold, args: panels.expense_series(gold.monthly_burn.read()),
    "cashflow": lambda gold, args: panels.cashflow_series(
        gold.income_vs_expense.read()
    ),
    "months": lambda gold, args: panels.budget_months(
        gold.budget_variance.read(), args.as_of
    ),
    "budget": lambda gold, args: panels.budget_report(
        gold.budget_variance.read(), args.as_of, args.month
    ),
    "subscriptions": lambda gold, args: panels.with_headings(
        panels.subscription_report(gold.subscription_tracker.read())
    ),
}


def run_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load a drop folder of CSV files, then refresh Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    rules = UploadRules(args.max_bytes, listed_currencies(rates))
    if args.load_only:
        inbox.load_drop_folder(args.folder, warehouse, args.time, rules)
    else:
        runs.run_upload_pipeline(args.folder, warehouse, rates, args.time, rules)


def run_sheet(spark: SparkSession, args: Namespace) -> None:
    """Load exports of the transactions and budget tabs, then refresh Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    tabs = [
        read_tab(spark, path, args.time) for path in (args.transactions, args.budgets)
    ]
    if args.load_only:
        loading.load_sheet(*tabs, warehouse, listed_currencies(rates))
    else:
        runs.run_sheet_pipeline(*tabs, warehouse, rates, listed_currencies(rates))


def dry_run(spark: SparkSession, args: Namespace) -> None:
    """Show what loading a drop folder would do, per record or per file, and store nothing."""
    rules = UploadRules(
        args.max_bytes, listed_currencies(read_rates(spark, args.rates))
    )
    listing = materialize(drop_folder.list_files(spark, args.folder))
    files = drop_folder.fetch_contents(listing, args.folder, rules.max_bytes)
    scanned = uploads.scan_files(files, rules)
    if args.per_file:
        _write_or_show(uploads.audit_files(scanned).orderBy("file_path"), args)
    else:
        preview = listing.select("file_id", "file_path").join(
            uploads.dry_run(scanned), "file_id"
        )
        _write_or_show(
            preview.drop("file_id").orderBy("file_path", "record_number"), args
        )


def pending(spark: SparkSession, args: Namespace) -> None:
    """Show the files that are waiting in a drop folder and what is wrong with each."""
    files = inbox.files_needing_attention(
        args.folder, Warehouse.existing(spark, args.warehouse)
    )
    result = files if args.warned else files.filter(F.col("state") == inbox.PENDING)
    _write_or_show(result.orderBy("state", "file_path"), args)


def rejected(spark: SparkSession, args: Namespace) -> None:
    """Show every past rejection of a file, or the rows in the quarantine, newest first."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    newest_first = F.desc("_ingested_at")
    if args.what == "files":
        files = warehouse.file_audit.read().filter(F.col("status") != uploads.ACCEPTED)
        audit = files.select(
            "_ingested_at", "file_path", "size_bytes", "status", "missing_columns"
        )
        _write_or_show(audit.orderBy(newest_first, "file_path"), args)
    else:
        rows = warehouse.open_rejections().drop("_file_id")
        _write_or_show(rows.orderBy(newest_first, "_file_path", "_row_number"), args)


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from Bronze, and Gold too if Silver passes its checks."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    currencies = listed_currencies(rates)
    if args.mode == "quarantine":
        refresh.refresh_with_quarantine(warehouse, rates, currencies)
    else:
        refresh.refresh(
            warehouse, rates, currencies, incremental=args.mode == "incremental"
        )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined rows that a new rate list lets pass, then refresh Silver and Gold."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    replay.replay_quarantine(warehouse, rates, listed_currencies(rates))
    refresh.refresh(warehouse, rates, listed_currencies(rates), incremental=True)


def run_rollback(spark: SparkSession, args: Namespace) -> None:
    """Withdraw one source's loads in a span of time, then refresh Silver and Gold."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    load_range = rollback.LoadRange(args.source, args.since, args.until)
    rollback.roll_back(warehouse, load_range, rates, listed_currencies(rates))


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the data checks on stored Silver or Gold."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    if args.layer == "silver":
        currencies = listed_currencies(read_rates(spark, args.rates))
        result = verdict(refresh.check_stored_silver(warehouse, currencies))
    else:
        result = verdict(refresh.check_stored_gold(warehouse))
    print(result)
    return 0 if result.passed else 1


def report(spark: SparkSession, args: Namespace) -> None:
    """Show one dashboard panel from stored Gold."""
    _write_or_show(
        PANELS[args.panel](Warehouse.existing(spark, args.warehouse), args), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the stored tables."""
    Warehouse.existing(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of superseded and unfinished writes. Nothing is deleted."""
    for table in Warehouse.existing(spark, args.warehouse).tables().values():
        for folder in table.unused_folders():
            print(folder)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy Bronze and the quarantine to a new warehouse, without the log's resent rows."""
    source = Warehouse.existing(spark, args.warehouse)
    compaction.compact_warehouse(source, Warehouse(spark, args.target))


def watch_uploads(spark: SparkSession, args: Namespace) -> None:
    """Stream the files arriving in a drop folder into Bronze."""
    rules = UploadRules(
        args.max_bytes, listed_currencies(read_rates(spark, args.rates))
    )
    warehouse = Warehouse(spark, args.warehouse)
    intake.watch_drop_folder(
        args.folder, warehouse, rules, args.every
    ).awaitTermination()


def watch_budgets(spark: SparkSession, args: Namespace) -> None:
    """Follow the Bronze log, keeping the live ledger, its totals and budget alerts current."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    rates = read_rates(spark, args.rates)
    log = feeds.read_parquet_stream(
        warehouse.bronze_transactions.location, warehouse.bronze_transactions.schema
    )
    budgets = stage_budgets(warehouse.bronze_budgets.read())
    upkeep.maintain_budget_alerts(
        log, warehouse, rates, budgets, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a warehouse or on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


# Maps each subcommand to its handler and argument names.
COMMANDS = {
    "uploads": (run_uploads, "folder warehouse --rates --time --max-bytes --load-only"),
    "sheet": (run_sheet, "transactions budgets warehouse --rates --time --load-only"),
    "dry-run": (dry_run, "folder --rates --max-bytes --per-file --out --show"),
    "pending": (pending, "folder warehouse --warned --out --show"),
    "rejected": (rejected, "what warehouse --out --show"),
    "refresh": (run_refresh, "warehouse --rates --mode"),
    "replay": (run_replay, "warehouse --rates"),
    "rollback": (run_rollback, "source since until warehouse --rates"),
    "check": (check, "layer warehouse --rates"),
    "report": (report, "panel warehouse --as-of --month --out --show"),
    "sql": (sql, "statement warehouse --out --show"),
    "unused": (unused, "warehouse"),
    "compact": (compact, "warehouse target"),
    "watch-uploads": (watch_uploads, "folder warehouse --rates --max-bytes --every"),
    "watch-budgets": (watch_budgets, "warehouse --rates --every"),
    "query": (query, "name data_dir --out --show"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or open_session(), args) or 0
        )
    except HANDLED_ERRORS as error:
        logger.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    arg_specs = {
        "warehouse": dict(help="folder of the stored tables"),
        "target": dict(help="folder of the new warehouse"),
        "folder": dict(help="folder in which CSV files are dropped"),
        "transactions": dict(help="CSV or Parquet export of the transactions tab"),
        "budgets": dict(help="CSV or Parquet export of the budget tab"),
        "data_dir": dict(
            help="a warehouse, or a folder of tables named <table>.parquet"
        ),
        "statement": dict(help="such as 'SELECT * FROM monthly_burn'"),
        "source": dict(choices=SOURCES),
        "since": dict(type=datetime.fromisoformat, help="first load time to withdraw"),
        "until": dict(type=datetime.fromisoformat, help="first load time to keep"),
        "what": dict(choices=["files", "rows"]),
        "layer": dict(choices=["silver", "gold"]),
        "panel": dict(choices=list(PANELS)),
        "name": dict(
            choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
        ),
        "--rates": dict(
            help="CSV of currency,rate_to_eur; it also sets the accepted currencies"
        ),
        "--time": dict(
            type=datetime.fromisoformat, default=now, help="load time, by default now"
        ),
        "--max-bytes": dict(
            type=int, default=UploadRules.max_bytes, help="largest upload"
        ),
        "--load-only": dict(action="store_true", help="stop after Bronze"),
        "--per-file": dict(
            action="store_true", help="show each file's verdict and counts"
        ),
        "--warned": dict(
            action="store_true", help="also show files loaded with extra columns"
        ),
        "--mode": dict(
            choices=["full", "incremental", "quarantine"],
            default="full",
            help="stage the whole log; only new loads; or all, setting failing rows aside",
        ),
        "--as-of": dict(
            type=date.fromisoformat, default=now.date(), help="by default today"
        ),
        "--month": dict(help="YYYY-MM to show in the budget panel"),
        "--every": dict(help="keep running at this interval, such as '1 minute'"),
        "--out": dict(
            help="write all rows to this new Parquet folder instead of printing"
        ),
        "--show": dict(type=int, default=100, help="how many rows to print"),
    }
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
