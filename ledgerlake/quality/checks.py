"""Define column checks, count their failures and identify the failing rows.

Null values fail only ``not_null``, and an empty table passes every check.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import LIST_SEPARATOR
from ledgerlake.operators.joins import AllowedValues, lookup_join, with_membership
from ledgerlake.storage.scratch import materialize


class RowCheck(NamedTuple):
    """A row-level check, evaluated after ``prepare`` has added any helper columns."""

    column: str
    name: str
    fails: Column
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


def not_null(*columns: str) -> list[RowCheck]:
    return [RowCheck(column, "not_null", F.isnull(column)) for column in columns]


def positive(column: str) -> RowCheck:
    return RowCheck(column, "positive", F.col(column) <= 0)


def at_least(column: str, minimum: int) -> RowCheck:
    return RowCheck(column, f"at_least_{minimum}", F.col(column) < minimum)


def accepted_values(column: str, values: AllowedValues) -> RowCheck:
    if not isinstance(values, DataFrame):
        return RowCheck(column, "accepted_values", ~F.col(column).isin(*values))
    flag_col = f"_{column}_is_listed"
    add_membership_flag = partial(
        with_membership, name=flag_col, value=F.col(column), allowed=values
    )
    return RowCheck(column, "accepted_values", ~F.col(flag_col), add_membership_flag)


class UniqueCheck:
    """A uniqueness check on one or more key columns. Rows with a null in any of them are ignored."""

    def __init__(self, *columns: str):
        self.columns = list(columns)
        self.column = LIST_SEPARATOR.join(columns)

    def repeated_values(self, df: DataFrame) -> DataFrame:
        key_counts_df = df.groupBy(self.columns).agg(
            F.call_function("count", *self.columns).alias("n")
        )
        return key_counts_df.filter(F.col("n") > 1).select(self.columns)

    def with_rivals(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the keys of ``df`` unioned with the matching keys from ``other_df``."""
        keys_df = materialize(df.select(self.columns))
        return keys_df.union(
            lookup_join(
                other_df.select(self.columns), keys_df, self.columns, "left_semi"
            )
        )


@dataclass(frozen=True)
class CheckSuite:
    """The data quality checks for one table."""

    table: str
    row_checks: Sequence[RowCheck] = ()
    unique: UniqueCheck | None = None

    def report(
        self, df: DataFrame, known_valid_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per check with its count of failing rows (duplicate keys for ``unique``).

        All row checks share one scan and need no shuffle. ``known_valid_df`` is the rest of the
        table, if already validated. It is only searched for duplicates of the keys in ``df``.
        """
        row_results = [
            _build_report_struct(
                check.column, check.name, failures=F.count_if(check.fails)
            )
            for check in self.row_checks
        ]
        result_dfs = (
            [self._prepared(df).agg(F.array(*row_results))] if row_results else []
        )
        if self.unique:
            unique_result = _build_report_struct(
                self.unique.column, "unique", failures=F.count("*")
            )
            keys_df = (
                df
                if known_valid_df is None
                else self.unique.with_rivals(df, known_valid_df)
            )
            result_dfs.append(
                self.unique.repeated_values(keys_df).agg(F.array(unique_result))
            )
        return (
            reduce(DataFrame.union, result_dfs)
            .toDF("outcomes")
            .select(F.lit(self.table).alias("table_name"), F.inline_outer("outcomes"))
            .withColumn("passed", F.col("failures") == 0)
        )

    def is_faulty(self) -> Column:
        """Return whether a row fails any row check (never null). No check may require ``prepare``."""
        return reduce(or_, (check.fails for check in self.row_checks)).eqNullSafe(True)

    def with_failures(self, df: DataFrame) -> DataFrame:
        """Add a ``failed`` array with the ``column_name`` and ``check_name`` of each failed check.

        ``df`` is scanned more than once, so it should be materialized.
        """
        prepared_df = self._prepared(df)
        checks = list(self.row_checks)
        if self.unique:
            duplicate_keys_df = self.unique.repeated_values(df).withColumn(
                "_repeats", F.lit(True)
            )
            prepared_df = lookup_join(
                prepared_df, materialize(duplicate_keys_df), self.unique.columns
            )
            checks.append(RowCheck(self.unique.column, "unique", F.col("_repeats")))
        failure_exprs = (
            F.when(check.fails, _build_report_struct(check.column, check.name))
            for check in checks
        )
        return prepared_df.select(
            *df.columns, F.array_compact(F.array(*failure_exprs)).alias("failed")
        )

    def failures(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return one row per input row and failed check, identifying the input row by ``key_col``."""
        return self.with_failures(df).select(
            F.lit(self.table).alias("table_name"),
            F.inline("failed"),
            F.col(key_col).alias("row_key"),
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, check: check.prepare(acc), self.row_checks, df)


class FailedCheck(NamedTuple):
    table_name: str
    column_name: str
    check_name: str
    failures: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name} {self.check_name}: {self.failures} failures"


@dataclass(frozen=True)
class ValidationResult:
    """The overall result of a set of checks. Validation fails if any check fails."""

    checks: int
    failed: tuple[FailedCheck, ...]

    @property
    def passed(self) -> bool:
        return not self.failed

    def __str__(self) -> str:
        summary = f"{self.checks - len(self.failed)} of {self.checks} checks passed"
        return "; ".join([summary, *map(str, self.failed)])


def verdict(report_df: DataFrame) -> ValidationResult:
    """Run the checks by collecting the report (one row per check) and return the overall result."""
    results = [
        FailedCheck(*row) for row in report_df.select(*FailedCheck._fields).collect()
    ]
    return ValidationResult(
        len(results), tuple(sorted(result for result in results if result.failures))
    )


def build_combined_report(
    suite_inputs: Iterable[tuple[CheckSuite, DataFrame]],
) -> DataFrame:
    """Union the check reports of several tables."""
    return reduce(DataFrame.union, (suite.report(df) for suite, df in suite_inputs))


def _build_report_struct(column: str, check_name: str, **metrics: Column) -> Column:
    fields = {"column_name": F.lit(column), "check_name": F.lit(check_name), **metrics}
    return F.struct(*(value.alias(name) for name, value in fields.items()))
