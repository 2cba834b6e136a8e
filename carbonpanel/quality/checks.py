"""Declarative column checks: not null, unique and accepted range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.merging import union_all


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for each row where the column is null."""

    column: str
    name = "not_null"

    @property
    def violation(self) -> str:
        return f"({self.column} IS NULL)"

    @property
    def failures(self) -> str:
        return f"count_if({self.violation})"

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class AcceptedRange:
    """Counts one failure for each out-of-range row. Bounds are inclusive and nulls pass."""

    column: str
    low: float
    high: float
    name = "accepted_range"

    @property
    def violation(self) -> str:
        return f"({self.column} < {self.low}D OR {self.column} > {self.high}D)"

    @property
    def failures(self) -> str:
        return f"count_if({self.violation})"

    def __str__(self) -> str:
        return f"{self.name}[{self.low}..{self.high}]"


@dataclass(frozen=True)
class Unique:
    """Counts one failure for each non-null value that occurs more than once."""

    column: str
    name = "unique"

    @property
    def failures(self) -> str:
        """SQL aggregate for the failure count, evaluated after grouping by the column."""
        return f"IF(count({self.column}) > 1, 1L, 0L)"

    def __str__(self) -> str:
        return self.name


Check = NotNull | AcceptedRange | Unique


def evaluate_checks(
    model_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its `failures` and `rows_checked` counts.

    Row-level checks and the first uniqueness check share a single scan of their columns.
    """
    unique_checks = [check for check in checks if isinstance(check, Unique)]
    first_batch = [check for check in checks if check not in unique_checks[1:]]
    batches = [first_batch, *([check] for check in unique_checks[1:])]
    return union_all(
        _evaluate_in_single_scan(df, batch) for batch in batches
    ).selectExpr(
        f"'{model_name}' AS model",
        "column_name",
        "check_name",
        "failures",
        "failures = 0 AS passed",
        "rows_checked",
    )


def find_out_of_range_rows(
    model_name: str, df: DataFrame, range_checks: Sequence[AcceptedRange]
) -> DataFrame:
    """Return one row per input row and failed range check, with the bound it violates."""
    stack_args = ", ".join(
        f"'{check.column}', {check.column}, {check.low}D, {check.high}D"
        for check in range_checks
    )
    return (
        df.filter(" OR ".join(check.violation for check in range_checks))
        .selectExpr(
            "country_code",
            "reference_year",
            f"stack({len(range_checks)}, {stack_args}) AS (column_name, failed_value, low, high)",
        )
        .filter("failed_value NOT BETWEEN low AND high")
        .selectExpr(
            f"'{model_name}' AS model",
            "column_name",
            "country_code",
            "reference_year",
            "failed_value",
            "IF(failed_value < low, 'below', 'above') AS side",
            "IF(failed_value < low, low, high) AS bound",
        )
    )


def _evaluate_in_single_scan(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures in one scan, pre-aggregating by the uniqueness check's column, if any."""
    group_keys = [check.column for check in checks if isinstance(check, Unique)]
    count_exprs = {"rows_checked": "count(1)"}
    count_exprs |= {f"failures{i}": check.failures for i, check in enumerate(checks)}
    totals = df.groupBy(group_keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items())
    )
    if group_keys:
        totals = totals.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs)
        )
    stack_args = (
        f"'{check.column}', '{check.name}', failures{i}"
        for i, check in enumerate(checks)
    )
    return totals.selectExpr(
        f"stack({len(checks)}, {', '.join(stack_args)}) AS (column_name, check_name, failures)",
        "rows_checked",
    )
