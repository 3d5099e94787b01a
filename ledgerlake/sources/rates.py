"""Read and validate the manually maintained list of fixed exchange rates."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_not_blank
from ledgerlake.schemas import FX_RATES
from ledgerlake.storage.location import Location
from ledgerlake.storage.scratch import scratch_folder


class InvalidRatesError(ValueError):
    """Raised when exchange rates would drop, duplicate or zero out transactions."""


def read_rates(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The checked rates in a CSV file headed ``currency,rate_to_eur``.

    Without a path, the standard list that ships with the library is read.
    """
    location = Location(spark, path) if path else _distribute_standard_rates(spark)
    reader = spark.read.schema(FX_RATES).options(header=True, enforceSchema=False)
    return validate_rates(reader.csv(location.pattern))


def validate_rates(rates_df: DataFrame) -> DataFrame:
    """Return the rates, raising if any currency is blank, duplicated or lacks a positive rate."""
    counts_df = rates_df.groupBy("currency").agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("rate_to_eur") > 0).alias("positive"),
    )
    rules = {
        "a rate has no currency": ~is_not_blank("currency"),
        "a currency is listed more than once": F.col("listed") > 1,
        "a rate is missing or not above 0": F.col("positive") < F.col("listed"),
    }
    violations = counts_df.agg(*map(F.bool_or, rules.values())).first()
    if any(violations):
        raise InvalidRatesError(
            "; ".join(rule for rule, violated in zip(rules, violations) if violated)
        )
    return rates_df


def listed_currencies(rates_df: DataFrame) -> DataFrame:
    """Return the currencies that have a rate, so that adding a currency needs no code change."""
    return rates_df.select("currency")


def _distribute_standard_rates(spark: SparkSession) -> Location:
    """Copy the bundled rates file to shared scratch storage so that executors can read it."""
    shared_file = scratch_folder(spark, "rates") / "rates.csv"
    shared_file.write_text(
        resources.files(__package__).joinpath("standard_rates.csv").read_text()
    )
    return shared_file
