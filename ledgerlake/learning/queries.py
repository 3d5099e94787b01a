"""Prediction and segmentation queries over a directory of input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.learning import categorizer, forecast, schedules, segments
from ledgerlake.models.queries import (
    CASHFLOW_INPUT_COLUMNS,
    read_silver_ledger,
    monthly_burn,
    materialize_ledger,
)
from ledgerlake.sources.dataset import REPORT_DATE, read_input
from ledgerlake.storage.scratch import materialize

__all__ = [
    "category_prediction",
    "category_prediction_accuracy",
    "category_spend_forecast",
    "forecast_backtest",
    "account_segments",
    "billing_schedule_discovery",
]

logger = logging.getLogger(__name__)


def category_prediction(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict categories for uncategorised and current-year rows, training on prior years.

    The current year's labelled rows are held out, and the accuracy on them is logged.
    """
    output_cols = "transaction_id", "date", "merchant", "category"
    transactions = materialize_ledger(
        spark, data_dir, *output_cols, "type", "notes", "_raw_id"
    )
    is_prior_year = (F.col("date") < F.lit(date(as_of.year, 1, 1))).eqNullSafe(True)
    is_training_row = is_prior_year & F.isnotnull("category")

    rules = categorizer.train(transactions.filter(is_training_row))
    scored = categorizer.predict(transactions.filter(~is_training_row), rules)
    predictions = materialize(scored.select(*output_cols, "predicted_category"))
    score = categorizer.accuracy(predictions)
    logger.info(
        "held-out accuracy %s: %d of %d rows", score.share, score.correct, score.rows
    )
    return predictions


def category_prediction_accuracy(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute held-out precision and recall per category to show which predictions are reliable."""
    return categorizer.accuracy_by_category(category_prediction(spark, data_dir, as_of))


def category_spend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast each category's spending for the next twelve months from three years of history."""
    return forecast.forecast_spending(monthly_burn(spark, data_dir), as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare forecast error over the last six months with a seasonal naive baseline."""
    return forecast.backtest(monthly_burn(spark, data_dir), as_of)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by their spending distribution across categories."""
    transactions = read_silver_ledger(
        spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "category", "account"
    )
    return segments.segment_accounts(
        transactions, read_input(spark, data_dir, "category_taxonomy")
    )


def billing_schedule_discovery(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Detect recurring bills, predict their next charges and flag known subscriptions."""
    transactions = materialize_ledger(
        spark, data_dir, *CASHFLOW_INPUT_COLUMNS, "merchant", "account"
    )
    detected_schedules = schedules.billing_schedules(transactions, as_of)
    return schedules.compare_with_subscriptions(detected_schedules, transactions, as_of)
