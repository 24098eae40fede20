"""Data-quality assertions on the output tables.

Each check returns the offending rows as a DataFrame (empty means pass);
`assertion_report` runs a set of checks in one job and returns one summary
row per assertion, so only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with how often."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


@dataclass(frozen=True)
class Assertion:
    table_name: str
    column_name: str
    test: str  # "not_null" or "unique"


def failures(df: DataFrame, assertion: Assertion) -> DataFrame:
    """Offending rows of one assertion."""
    if assertion.test == "not_null":
        return not_null_failures(df, assertion.column_name)
    if assertion.test == "unique":
        return unique_failures(df, assertion.column_name)
    raise ValueError(f"unknown test {assertion.test!r}")


def assertion_report(tables: dict[str, DataFrame], assertions: list[Assertion]) -> DataFrame:
    """One row per assertion: failures (offending rows or values) and pass/fail."""
    counts = [
        failures(tables[a.table_name], a).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(a.table_name).alias("table_name"),
            F.lit(a.column_name).alias("column_name"),
            F.lit(a.test).alias("test"),
            F.col("failures").cast("long").alias("failures"),
        )
        for a in assertions
    ]
    report = reduce(DataFrame.unionByName, counts)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def offending_rows(
    tables: dict[str, DataFrame], assertions: list[Assertion], report: DataFrame | None = None
) -> dict[Assertion, DataFrame]:
    """Offending rows of every failing assertion, keyed by assertion.

    The summary (one small row per assertion) is fetched to decide which
    assertions failed; the offending rows stay DataFrames.
    """
    report = assertion_report(tables, assertions) if report is None else report
    failed = {
        (r.table_name, r.column_name, r.test)
        for r in report.where(F.col("status") == "fail").collect()
    }
    return {
        a: failures(tables[a.table_name], a)
        for a in assertions
        if (a.table_name, a.column_name, a.test) in failed
    }


# Assertions on the four output tables: customer ids of both customer tables
# are unique and present, sessions have a device and a unique present id, and
# every report row has a date.
OUTPUT_TABLE_ASSERTIONS = [
    Assertion("customer_profile_snapshot", "customer_id", "not_null"),
    Assertion("customer_profile_snapshot", "customer_id", "unique"),
    Assertion("customer_identity_snapshot", "customer_id", "not_null"),
    Assertion("customer_identity_snapshot", "customer_id", "unique"),
    Assertion("sessions_full_build", "fpc_id", "not_null"),
    Assertion("sessions_full_build", "session_id", "not_null"),
    Assertion("sessions_full_build", "session_id", "unique"),
    Assertion("channel_performance_full_build", "date", "not_null"),
]
