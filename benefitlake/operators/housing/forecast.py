"""Forecast of the housing benefit to be paid in the coming months."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.functions.dates import lit_date

CUTOFF = dt.date(2024, 1, 1)


def _month_number(column: str):
    return F.year(column) * 12 + F.month(column) - 1


def paid_by_age(payments: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Amount paid before ``cutoff`` per month and age, the months since an application's first payment.

    Payments without an application have no age.
    """
    past = (
        payments.where(F.col("payment_date") < lit_date(cutoff))
        .groupBy("application_id", _month_number("payment_date").alias("month"))
        .agg(F.sum("actual_amount").alias("amount"))
    )
    first = past.where("application_id IS NOT NULL").groupBy("application_id").agg(F.min("month").alias("first"))
    return (
        past.join(first, "application_id", "left")
        .groupBy("month", (F.col("month") - F.col("first")).alias("age"))
        .agg(F.sum("amount").cast("double").alias("amount"))
    )


def _by_age(rows: list[tuple], start: int, months: int) -> np.ndarray:
    """Carry running benefits forward from month ``start``.

    The share that goes on at each age comes from the ``months`` months before,
    as does the mean amount of new benefits and of payments without an age.
    """
    oldest = max([age for _, age, _ in rows if age is not None], default=0)
    # Row i holds the amounts by age of the month that lies i months before the start.
    paid, loose = np.zeros((months + 2, oldest + months + 2)), 0.0
    for month, age, amount in rows:
        ago = start - month
        if age is not None and 0 < ago < months + 2:
            paid[ago, age] = amount
        elif age is None and 0 < ago <= months:
            loose += amount / months
    before, after = paid[2:, :-1].sum(axis=0), paid[1:-1, 1:].sum(axis=0)
    # An age not reached yet is taken to go on.
    stays = np.where(before > 0, after / np.where(before > 0, before, 1), 1.0)
    new, running, expected = paid[1 : months + 1, 0].mean(), paid[1], []
    for _ in range(months):
        running = np.concatenate([[new], running[:-1] * stays])
        expected.append(running.sum() + loose)
    return np.array(expected)


def _totals(rows: list[tuple], start: int, months: int) -> np.ndarray:
    """Amount paid in each of the ``months`` months from ``start`` on."""
    return np.array([sum(amount for month, _, amount in rows if month == start + i) for i in range(months)])


def benefit_budget_forecast(payments: DataFrame, cutoff: dt.date = CUTOFF, months: int = 12) -> DataFrame:
    """Expected and actual benefit payments of the ``months`` months from ``cutoff`` on.

    A settled scheme pays about the same every month, so the mean of the last
    ``months`` months is the forecast. While a scheme grows or shrinks, carrying
    running benefits forward by age does better; it is used if it would have
    missed the last ``months`` months by less than half as much as the mean did.

    What reaches the driver is one amount for each pair of calendar months,
    however many payments there are.
    """
    start = cutoff.year * 12 + cutoff.month - 1
    rows = [(r.month, r.age, r.amount or 0.0) for r in paid_by_age(payments, cutoff).collect()]
    last = _totals(rows, start - months, months)
    level = np.full(months, last.mean())
    known = [r for r in rows if r[0] < start - months]
    missed_by_age = np.abs(_by_age(known, start - months, months) - last).sum()
    missed_by_level = np.abs(_totals(known, start - 2 * months, months).mean() - last).sum()
    expected = _by_age(rows, start, months) if missed_by_age * 2 < missed_by_level else level
    expected = np.maximum(expected, 0.0).tolist()

    spark = payments.sparkSession
    numbered = [(start + i, dt.date((start + i) // 12, (start + i) % 12 + 1, 1), x) for i, x in enumerate(expected)]
    forecast = spark.createDataFrame(numbered, "number int, month date, forecast_amount double")
    actual = (
        payments.where(F.col("payment_date") >= lit_date(cutoff)).groupBy(_month_number("payment_date").alias("number"))
        .agg(F.sum("actual_amount").cast("decimal(28,2)").alias("actual_amount"))
    )
    return forecast.join(actual, "number", "left").select("month", "forecast_amount", "actual_amount").orderBy("month")
