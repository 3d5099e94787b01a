"""Forecast spending per category from its trend and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import label_index, month_index, month_label
from ledgerlake.functions.money import sum_or_zero, to_cents
from ledgerlake.models.staging import expenses

HISTORY_YEARS = 3


def forecast_spending(
    monthly_burn: DataFrame, as_of: date, history_years: int = HISTORY_YEARS
) -> DataFrame:
    """Forecast twelve months for each category with spending in the years up to ``as_of``.

    The model is a least-squares fit with one level per calendar month and one linear trend; a
    month without spending counts as 0. Using whole years balances the design, so the fit has a
    closed form that needs only sums: with the year index centred on zero, the yearly trend is
    sum(year * spent) / sum(year ** 2), and each level is the mean for its calendar month.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    middle_year = (history_years - 1) / 2
    year_sum_squares = 12 * sum(
        (year - middle_year) ** 2 for year in range(history_years)
    )
    next_month = month_index(F.lit(as_of)) + 1

    month_offset = label_index("year_month") - (next_month - 12 * history_years)
    history = expenses(monthly_burn).filter(
        month_offset.between(0, 12 * history_years - 1)
    )
    # Double the centred year to make it an integer, which keeps the sums in exact decimals.
    doubled_year = (2 * F.floor(month_offset / 12) - (history_years - 1)).cast("int")
    spent = F.when(month_offset % 12 == F.col("season"), F.col("total_eur"))
    seasonal_totals = (
        history.withColumn("season", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("category", "season")
        .agg(
            sum_or_zero(spent).alias("spent"),
            sum_or_zero(spent * doubled_year).alias("moment"),
        )
    )

    moment = F.sum("moment").over(Window.partitionBy("category")).cast("double")
    yearly_trend = moment / (2 * year_sum_squares)
    level = F.col("spent").cast("double") / history_years
    fitted = level + yearly_trend * (history_years - middle_year)
    return seasonal_totals.select(
        "category",
        month_label(next_month + F.col("season")).alias("year_month"),
        F.greatest(fitted, F.lit(0.0)).alias("forecast_eur"),
        (yearly_trend / 12).alias("trend_eur"),
    )


def backtest(
    monthly_burn: DataFrame,
    as_of: date,
    months: int = 6,
    history_years: int = HISTORY_YEARS,
) -> DataFrame:
    """Evaluate the forecast per category, holding out the last ``months`` months (at most twelve).

    ``model_error_eur`` is the monthly mean absolute error. The model is useful where that is below
    ``repeat_error_eur``, the error of a seasonal naive baseline that repeats the previous year.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers one to twelve months")
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("actual")).cast("double"))

    spending = expenses(monthly_burn).select(
        "category", label_index("year_month"), "total_eur"
    )
    actual = spending.toDF("category", "month", "actual")
    baseline = spending.toDF("category", "month", "repeat").withColumn(
        "month", F.col("month") + 12
    )
    return (
        forecast_spending(monthly_burn, date(year, month + 1, 1), history_years)
        .withColumn("month", label_index("year_month"))
        .filter(F.col("month") <= month_index(F.lit(as_of)))
        .join(actual, ["category", "month"], "left")
        .join(baseline, ["category", "month"], "left")
        .fillna(0, ["actual", "repeat"])
        .groupBy("category")
        .agg(
            to_cents(F.sum("actual")).alias("actual_eur"),
            F.sum("forecast_eur").alias("forecast_eur"),
            mean_absolute_error("forecast_eur").alias("model_error_eur"),
            mean_absolute_error("repeat").alias("repeat_error_eur"),
        )
    )
