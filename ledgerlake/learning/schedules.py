"""Detect recurring bills from the intervals between charges, and predict the next charge.

The subscription rule considers prices only: it misses variable utility bills, and it reports
a yearly premium as a monthly cost. This module instead tests each account and merchant against
common billing periods. Charges are summed per day first, so windows hold at most one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_cents
from ledgerlake.models.staging import filter_positive_expenses
from ledgerlake.models.subscriptions import PAYER_KEYS, RecurrenceRule, subscriptions

CADENCE_MONTHS = {
    "monthly": 1,
    "two-monthly": 2,
    "quarterly": 3,
    "half-yearly": 6,
    "yearly": 12,
}
DAYS_PER_MONTH = 365.25 / 12
# Weekends, holidays and short months can shift a billing date by a few days.
TOLERANCE_DAYS = 5
# A schedule requires most intervals to be multiples of the period, and several to match a single
# period closely enough that random purchases would do so with probability at most MAX_P_VALUE.
MIN_REGULARITY = 0.75
MIN_SINGLE_PERIODS = 2
MAX_P_VALUE = 0.005
# A price is fixed if most charges are near the median or, after an increase, the previous charge.
MIN_STEADY_SHARE = 0.6
RECENT_CHARGES = 3


def billing_schedules(transactions: DataFrame, as_of: date) -> DataFrame:
    """Detect billing schedules per account and merchant from the charges up to ``as_of``.

    ``regularity`` is the fraction of intervals that are whole periods, so pauses are tolerated.
    ``next_charge_eur`` is the last price if ``pricing`` is 'fixed', and the mean of the last
    three if it is 'variable'. ``status`` is 'lapsed' if the next charge is overdue.
    """
    fits = F.array(
        *(_cadence_fit(name, months) for name, months in CADENCE_MONTHS.items())
    )
    drift = F.least(
        *(
            F.abs(F.col("eur") / F.col(ref) - 1)
            for ref in ("median_eur", "previous_eur")
        )
    )
    is_price_stable = drift <= RecurrenceRule.tolerance
    payer_stats = (
        _aggregate_daily_charges(transactions, as_of)
        .groupBy(*PAYER_KEYS)
        .agg(
            F.array_max(fits).alias("fit"),
            (F.avg(is_price_stable.cast("int")) >= MIN_STEADY_SHARE).alias("is_fixed"),
            F.count("*").alias("charges"),
            F.min("date").alias("first_charge_on"),
            F.max("date").alias("last_charge_on"),
            F.mode(F.dayofmonth("date"), deterministic=True).alias("usual_day"),
            F.max_by("eur", "date").alias("last_eur"),
            F.max_by("recent_eur", "date").alias("recent_eur"),
        )
        .select("*", "fit.*")
    )
    scheduled = payer_stats.filter(
        (F.col("regularity") >= MIN_REGULARITY)
        & (F.col("single_periods") >= MIN_SINGLE_PERIODS)
        & (F.col("chance") <= MAX_P_VALUE)
    )

    price = F.when(F.col("is_fixed"), F.col("last_eur")).otherwise(F.col("recent_eur"))
    next_charge_date = _align_to_billing_day(
        F.add_months("last_charge_on", "period_months")
    )
    is_overdue = F.date_add(next_charge_date, TOLERANCE_DAYS) < F.lit(as_of)
    return scheduled.select(
        *PAYER_KEYS,
        "cadence",
        F.when(F.col("is_fixed"), "fixed").otherwise("variable").alias("pricing"),
        "charges",
        "regularity",
        "first_charge_on",
        "last_charge_on",
        next_charge_date.alias("next_charge_on"),
        to_cents(price).alias("next_charge_eur"),
        to_cents(price / F.col("period_months")).alias("monthly_cost_eur"),
        F.when(is_overdue, "lapsed").otherwise("active").alias("status"),
    )


def compare_with_subscriptions(
    schedules: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Add ``is_subscription``: whether the subscription rule also detects this payer's charges.

    The rule can miss a fixed monthly bill if a price increase leaves no charge near the median.
    """
    detected = subscriptions(
        transactions.filter(F.col("date") <= F.lit(as_of)), PAYER_KEYS
    )
    flags = detected.select(*PAYER_KEYS, F.lit(True).alias("is_subscription"))
    return schedules.join(flags, list(PAYER_KEYS), "left").fillna(
        {"is_subscription": False}
    )


def _aggregate_daily_charges(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute daily totals, lagged values and price statistics for payers with enough charge days."""
    ordered_window = Window.partitionBy(*PAYER_KEYS).orderBy("date")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_positive_expenses(transactions, *PAYER_KEYS)
        .filter(F.col("date") <= F.lit(as_of))
        .groupBy(*PAYER_KEYS, "date")
        .agg(F.sum("amount_eur").cast("double").alias("eur"))
        .withColumn("days", F.count("*").over(full_window))
        .filter(F.col("days") > MIN_SINGLE_PERIODS)
        .withColumns(
            {
                "previous_date": F.lag("date").over(ordered_window),
                "previous_eur": F.lag("eur").over(ordered_window),
                "median_eur": F.percentile("eur", 0.5).over(full_window),
                "recent_eur": F.avg("eur").over(
                    ordered_window.rowsBetween(1 - RECENT_CHARGES, 0)
                ),
            }
        )
    )


def _cadence_fit(name: str, months: int) -> Column:
    """Build an aggregate that scores one cadence. The best fit has the most one-period intervals."""
    period_days = months * DAYS_PER_MONTH
    periods = F.rint(F.datediff("date", "previous_date") / period_days).cast("int")
    deviation_days = F.abs(
        F.datediff("date", F.add_months("previous_date", periods * months))
    )
    is_on_schedule = (periods >= 1) & (deviation_days <= TOLERANCE_DAYS)
    is_single_period = is_on_schedule & (periods == 1)
    return F.struct(
        F.count_if(is_single_period).alias("single_periods"),
        F.avg(is_on_schedule.cast("int")).alias("regularity"),
        F.product(
            F.when(is_single_period, (2 * deviation_days + 1) / period_days)
        ).alias("chance"),
        F.lit(name).alias("cadence"),
        F.lit(months).alias("period_months"),
    )


def _align_to_billing_day(charge_date: Column) -> Column:
    """Snap a date to the usual billing day if within tolerance, in case the last charge shifted."""
    billing_day = F.least("usual_day", F.dayofmonth(F.last_day(charge_date)))
    shift = billing_day - F.dayofmonth(charge_date)
    return F.when(
        F.abs(shift) <= TOLERANCE_DAYS, F.date_add(charge_date, shift)
    ).otherwise(charge_date)
