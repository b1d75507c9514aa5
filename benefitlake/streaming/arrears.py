"""Contributions that were expected and did not come, kept current from a stream.

A contribution for one month makes the next month's expected. Both facts are kept
for each person and month: the last contribution that raised the expectation, and
whether one for the month itself came in time. Time is the row's own
``created_at``, so files may be read in any order, late or twice, and a restart
goes on where the last batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, GRACE_DAYS
from benefitlake.functions.dates import MICROS_PER_DAY, due_date, lit_date, period_start
from benefitlake.sources.tables import Warehouse
from benefitlake.streaming.streams import run_available


def _in_time(month: Column, grace_days: int) -> Column:
    """Whether a row arrived before the end, in UTC, of the day on which ``month`` is due."""
    return F.unix_micros("created_at") < (F.unix_date(due_date(month, grace_days)).cast("bigint") + 1) * MICROS_PER_DAY


def expected_months(contributions: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per person and month: ``raised_by`` (the contribution for the month before that came last in time) and ``paid``.

    Works on a table and on a stream. Rows without a person id or a valid period are left out.
    """
    month = period_start(F.col("contribution_period"))
    following = F.add_months(month, 1)
    raised = F.when(_in_time(following, grace_days), F.struct("created_at", "contribution_id", "cvr_number"))
    told = F.array(
        F.struct(month.alias("month"), _in_time(month, grace_days).alias("paid"), F.when(F.lit(False), raised).alias("raised_by")),
        F.struct(following.alias("month"), F.lit(False).alias("paid"), raised.alias("raised_by")),
    )
    facts = contributions.where(F.col("cpr_number").isNotNull() & month.isNotNull()).select("cpr_number", F.inline(told))
    return (
        facts.where("paid OR raised_by IS NOT NULL")
        .groupBy(F.struct("cpr_number", "month").alias("expected"))
        .agg(F.max("paid").alias("paid"), F.max("raised_by").alias("raised_by"))
    )


def follow_expected_months(stream: DataFrame, warehouse: Warehouse, table: str, checkpoint: str) -> None:
    """Keep the table of expected months current. A batch rewrites only the people and months it changed."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert(batch, table, "expected")

    writer = expected_months(stream).writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_available(writer.option("checkpointLocation", checkpoint))


def missing_contributions(months: DataFrame, as_of: dt.date = AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One alert for each expected month that was due before ``as_of`` and not paid in time."""
    due = due_date(F.col("expected.month"), grace_days)
    return months.where(F.col("raised_by").isNotNull() & ~F.col("paid") & (due < lit_date(as_of))).select(
        "expected.cpr_number", F.col("expected.month").alias("expected_month"), due.alias("due_date"), "raised_by.cvr_number"
    )


# Reference SQL (DuckDB dialect) with default parameters.
MISSING_CONTRIBUTION_ALERTS_SQL = """
WITH dated AS (
  SELECT *, CAST(contribution_period || '-01' AS DATE) AS month FROM contributions
  WHERE cpr_number IS NOT NULL AND regexp_full_match(contribution_period, '[0-9]{4}-(0[1-9]|1[0-2])')
), expected AS (
  SELECT cpr_number, cvr_number, contribution_id, created_at, CAST(month + INTERVAL 1 MONTH AS DATE) AS expected_month,
         CAST(month + INTERVAL 2 MONTH + INTERVAL 10 DAY AS DATE) AS due_date
  FROM dated WHERE created_at < CAST(month + INTERVAL 2 MONTH + INTERVAL 11 DAY AS TIMESTAMPTZ)
), latest AS (
  SELECT * FROM expected WHERE due_date < DATE '2025-01-15'
  QUALIFY row_number() OVER (PARTITION BY cpr_number, expected_month ORDER BY created_at DESC, contribution_id DESC) = 1
)
SELECT cpr_number, expected_month, due_date, cvr_number FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM dated d WHERE d.cpr_number = l.cpr_number AND d.month = l.expected_month
    AND d.created_at < CAST(l.due_date + INTERVAL 1 DAY AS TIMESTAMPTZ)
)
"""
