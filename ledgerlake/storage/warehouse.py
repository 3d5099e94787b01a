"""Table definitions for a ledger warehouse stored under a single root folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.history.withdrawals import exclude_withdrawn_rows
from ledgerlake.storage.location import Location
from ledgerlake.storage.scratch import scratch_folder
from ledgerlake.storage.tables import AppendLog, BucketedTable, Table


class Warehouse:
    """Catalog of all stored tables. A table that has not been written yet reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.checkpoints = self.root / "checkpoints"

        bronze = self.root / "bronze"
        self.bronze_transactions = AppendLog(
            bronze / "transactions", schemas.BRONZE_TRANSACTIONS, schemas.ROW_LINEAGE
        )
        self.bronze_budgets = Table(bronze / "budgets", schemas.BRONZE_BUDGETS)
        self.file_audit = AppendLog(bronze / "file_audit", schemas.FILE_AUDIT)
        self.withdrawals = AppendLog(bronze / "withdrawals", schemas.WITHDRAWALS)
        self.first_sendings = AppendLog(
            bronze / "first_sendings", schemas.FIRST_SEEN_TRANSACTIONS
        )

        silver = self.root / "silver"
        self.fx_rates = Table(silver / "fx_rates", schemas.FX_RATES)
        self.stg_transactions = _ledger_table(silver / "stg_transactions")
        self.stg_budgets = Table(silver / "stg_budgets", schemas.STG_BUDGETS)
        self.silver_checks = Table(silver / "checks", schemas.CHECK_REPORT)

        gold = self.root / "gold"
        self.monthly_burn = _burn_table(gold / "monthly_burn")
        self.income_vs_expense = Table(
            gold / "income_vs_expense", schemas.INCOME_VS_EXPENSE, schemas.CASHFLOW_SUMS
        )
        self.budget_variance = Table(gold / "budget_variance", schemas.BUDGET_VARIANCE)
        self.subscription_tracker = Table(
            gold / "subscription_tracker",
            schemas.SUBSCRIPTION_TRACKER,
            key=["merchant"],
        )

        # Streaming jobs bypass the data quality checks, so they have their own ledger and totals.
        self.live_transactions = _ledger_table(silver / "live_transactions")
        self.live_monthly_burn = _burn_table(gold / "live_monthly_burn")

        quarantine = self.root / "quarantine"
        self.rejected_rows = AppendLog(
            quarantine / "rejected_rows", schemas.REJECTED_ROWS, schemas.FILE_ID
        )
        self.replayed_rows = Table(
            quarantine / "replayed_rows", schemas.REJECTED_ROWS, schemas.FILE_ID
        )
        self.quarantined_transactions = Table(
            quarantine / "transactions", schemas.QUARANTINED_TRANSACTIONS
        )
        self.quarantined_budgets = Table(
            quarantine / "budgets", schemas.QUARANTINED_BUDGETS
        )

        monitoring = self.root / "monitoring"
        self.budget_alerts = AppendLog(
            monitoring / "budget_alerts", schemas.BUDGET_ALERTS
        )
        self.load_windows = Table(
            monitoring / "load_windows",
            schemas.LOAD_WINDOWS,
            key=["window_start", "_source"],
        )
        self.feed_activity = Table(
            monitoring / "feed_activity",
            schemas.FEED_ACTIVITY,
            key=["account", "period"],
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        if not Location(spark, root).exists():
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, kept until the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def standing_log(self, *, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the Bronze log, optionally within a version range, excluding withdrawn loads."""
        df = self.bronze_transactions.read(after=after, through=through)
        return (
            exclude_withdrawn_rows(df, self.withdrawals.read())
            if self.withdrawals.version()
            else df
        )

    def open_rejections(self) -> DataFrame:
        """Return the rows still rejected after the last replay, plus those rejected since."""
        replayed_version = self.replayed_rows.note().get("through", 0)
        newly_rejected_df = self.rejected_rows.read(
            after=replayed_version, bookkeeping=True
        )
        return self.replayed_rows.read(bookkeeping=True).union(newly_rejected_df)

    def tables(self) -> dict[str, AppendLog | Table]:
        """Return all tables, keyed by name."""
        return {
            name: attr
            for name, attr in vars(self).items()
            if isinstance(attr, AppendLog | Table)
        }

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)


def _ledger_table(location: Location) -> Table:
    return BucketedTable(
        location, schemas.STG_TRANSACTIONS, schemas.RAW_ID, key=["_raw_id"]
    )


def _burn_table(location: Location) -> Table:
    return Table(
        location, schemas.MONTHLY_BURN, schemas.BURN_SUMS, key=schemas.BURN_KEY
    )
