"""Minimum and maximum of every amount in the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted amounts in DKK, bounds included, by table and column.
AMOUNT_RANGES: dict[str, dict[str, tuple[int, int]]] = {
    "contributions": {"employer_amount": (0, 10_000), "employee_amount": (0, 10_000), "total_amount": (0, 10_000)},
    "payments": {"actual_amount": (0, 100_000)},
    "applications": {"monthly_rent": (0, 100_000), "calculated_benefit": (0, 100_000), "annual_income": (0, 10_000_000)},
    "tax_income": {"annual_income": (0, 10_000_000), "tax_paid": (0, 10_000_000)},
}


def amount_range_checks(tables: Mapping[str, DataFrame], ranges: Mapping[str, Mapping[str, tuple]] = AMOUNT_RANGES) -> DataFrame:
    """One row per amount column: values outside its range, NULLs, extremes and a status. Each table is read once."""
    def checked(table: str, columns: Mapping[str, tuple]) -> DataFrame:
        found = tables[table].agg(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.count_if(F.col(column) < low).alias("below_minimum"), F.count_if(F.col(column) > high).alias("above_maximum"),
                F.count_if(F.col(column).isNull()).alias("null_values"),
                F.min(column).cast("decimal(18,2)").alias("smallest_value"), F.max(column).cast("decimal(18,2)").alias("largest_value"),
            ).alias(column)
            for column, (low, high) in columns.items()
        ])
        return found.select(F.inline(F.array(*columns)))

    every = reduce(DataFrame.unionByName, [checked(table, columns) for table, columns in ranges.items()])
    return every.withColumn("status", F.when(F.col("below_minimum") + F.col("above_maximum") == 0, "PASS").otherwise("FAIL"))


# Reference SQL (DuckDB dialect) with the ranges above.
AMOUNT_RANGE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {column} < {low}) AS below_minimum, "
    f"count(*) FILTER (WHERE {column} > {high}) AS above_maximum, count(*) FILTER (WHERE {column} IS NULL) AS null_values, "
    f"min({column}) AS smallest_value, max({column}) AS largest_value, "
    f"CASE WHEN count(*) FILTER (WHERE {column} < {low} OR {column} > {high}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {table}"
    for table, columns in AMOUNT_RANGES.items()
    for column, (low, high) in columns.items()
)
