"""Audit currency conversion and convert amounts at edited or historical exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import convert_currency, sum_or_zero, to_cents
from ledgerlake.models.marts import aggregate_by_month
from ledgerlake.operators.joins import as_of_join, lookup_join
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.schemas import BASE_CURRENCY, RATE, TYPES


def currency_totals(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return monthly totals in the original currency and in EUR, with unconverted row counts."""
    totals = aggregate_by_month(
        transactions,
        ["currency", "type"],
        transactions=F.count("*"),
        unconverted=F.count_if(F.isnull("amount_eur")),
        total_amount=F.sum("amount"),
        total_eur=to_cents(F.sum("amount_eur")),
    )
    return totals.join(rates, "currency", "left").select(
        "year_month",
        "currency",
        "type",
        "transactions",
        "unconverted",
        "rate_to_eur",
        "total_amount",
        "total_eur",
    )


def restate(transactions: DataFrame, edited_rates: DataFrame) -> DataFrame:
    """Compare monthly totals at current and edited rates for the currencies in ``edited_rates``."""
    valid_rows = transactions.dropna(subset=["date", "amount"]).filter(
        F.col("type").isin(*TYPES)
    )
    return aggregate_by_month(
        lookup_join(valid_rows, edited_rates, ["currency"], "inner"),
        ["currency", "type"],
        transactions=F.count("*"),
        old_eur=to_cents(sum_or_zero("amount_eur")),
        new_eur=to_cents(
            sum_or_zero(convert_currency(F.col("amount"), F.col("rate_to_eur")))
        ),
    ).withColumn("difference_eur", to_cents(F.col("new_eur") - F.col("old_eur")))


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the last ingested positive rate per currency and day, breaking ties by highest rate."""
    valid_quotes = quotes.filter(F.col("rate_to_eur") > 0)
    latest = latest_by_key(
        valid_quotes, ["currency", "rate_date"], ["_ingested_at", "rate_to_eur"]
    )
    return latest.select("currency", "rate_date", "rate_to_eur")


def convert_at_dated_rates(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each transaction at the latest quote as of its date, however old; EUR uses rate 1."""
    joined = as_of_join(
        transactions, deduplicate_quotes(quotes), ["currency"], "date", "rate_date"
    )
    use_par_rate = (F.col("currency") == BASE_CURRENCY) & F.isnotnull("date")
    rate = F.when(use_par_rate, F.lit(1).cast(RATE)).otherwise(F.col("rate_to_eur"))
    return joined.select(
        "transaction_id",
        "date",
        "currency",
        "amount",
        "amount_eur",
        F.when(use_par_rate, F.col("date"))
        .otherwise(F.col("rate_date"))
        .alias("rate_date"),
        rate.alias("rate_to_eur"),
        convert_currency(F.col("amount"), rate).alias("dated_eur"),
    )
