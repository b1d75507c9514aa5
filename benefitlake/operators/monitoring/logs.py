"""Log analytics over task runs, the run log, the query log and credit metering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.dates import before, lit_instant, shift_instant, unit_boundaries, utc_day, utc_midnight


def contains_ignore_case(text: Column, needle: str) -> Column:
    return F.lower(text).contains(needle.lower())


def task_run_history(
    task_history: DataFrame,
    database: str = "PENSION_DB",
    run_ts: dt.datetime = RUN_TS,
    days: int = 7,
    limit: int = 100,
    look_back: dt.timedelta | None = None,
) -> DataFrame:
    """Recent runs of one database's tasks with durations and errors, newest first.

    The look-back is ``days`` days, or ``look_back`` when given (an hour or ten
    minutes when following a run that was just triggered).

    The ``limit`` latest runs of the look-back are taken before the database
    filter, as the history view of a scheduler does.  The top-k keeps only
    ``limit`` rows per partition on the way, so the whole history is never
    sorted.
    """
    since = before(lit_instant(run_ts), look_back if look_back is not None else dt.timedelta(days=days))
    order = [F.col("scheduled_time").desc(), F.col("name").asc(), F.col("query_start_time").desc()]
    latest = task_history.filter(F.col("scheduled_time") >= since).orderBy(*order).limit(limit)
    return (
        latest.filter(F.col("database_name") == database)
        .select(
            F.col("name").alias("task_name"),
            F.col("state").alias("execution_state"),
            "scheduled_time",
            "query_start_time",
            "completed_time",
            unit_boundaries(F.col("query_start_time"), F.col("completed_time"), "second").alias("duration_seconds"),
            "error_code",
            "error_message",
        )
        .orderBy(F.col("scheduled_time").desc(), F.col("task_name").asc(), F.col("query_start_time").desc())
    )


def run_intervals(task_log: DataFrame, unit: str = "second", limit: int = 50) -> DataFrame:
    """Latest run-log rows with the time since the same task's previous run.

    The latest ``limit`` rows and their predecessors are among the newest
    ``limit + 1`` of each task, which Spark picks out before it shuffles; so a task
    that fills most of the log costs no more than another.
    """
    newest = Window.partitionBy("task_name").orderBy(F.desc("execution_time"), F.desc("log_id"))
    recent = (
        task_log.select("task_name", "rows_processed", "execution_time", "log_id", F.row_number().over(newest).alias("place"))
        .where(F.col("place") <= limit + 1)
    )
    previous = F.lead("execution_time").over(newest)
    with_gap = recent.withColumn("since_last_run", unit_boundaries(previous, F.col("execution_time"), unit))
    return (
        with_gap.orderBy(F.col("execution_time").desc(), F.col("log_id").desc())
        .limit(limit)
        .select("task_name", "rows_processed", "execution_time", "since_last_run")
    )


def project_run_history(pipeline_runs: DataFrame, project: str) -> DataFrame:
    """One project's runs with command, status and duration, newest first."""
    return (
        pipeline_runs.filter(F.col("project_name") == project)
        .select(
            "execution_id",
            "project_name",
            "command",
            "status",
            "start_time",
            "end_time",
            unit_boundaries(F.col("start_time"), F.col("end_time"), "second").alias("duration_seconds"),
        )
        .orderBy(F.col("start_time").desc(), F.col("execution_id").asc())
    )


def daily_credit_usage(metering: DataFrame, pattern: str = "BENEFITS_%") -> DataFrame:
    """Credits per matching warehouse and UTC day, newest day first."""
    return (
        metering.filter(F.col("warehouse_name").like(pattern))
        .groupBy("warehouse_name", utc_midnight(F.col("start_time")).alias("usage_date"))
        .agg(F.sum("credits_used").cast("decimal(38,9)").alias("total_credits"))
        .orderBy(F.col("usage_date").desc(), F.col("warehouse_name").asc())
    )


def failed_test_queries(query_history: DataFrame, pattern: str = "dbt test") -> DataFrame:
    """FAILED queries whose text contains ``pattern`` in any case, newest first."""
    return query_history.filter(
        (F.col("execution_status") == "FAILED") & contains_ignore_case(F.col("query_text"), pattern)
    ).orderBy(F.col("start_time").desc(), F.col("query_id").asc())


def query_performance(
    query_history: DataFrame,
    model: str = "members_clean",
    run_ts: dt.datetime = RUN_TS,
    hours: int = 1,
    limit: int = 10,
) -> DataFrame:
    """The latest ``limit`` queries naming ``model`` in the look-back, with seconds, bytes and credits."""
    since = shift_instant(lit_instant(run_ts), "hour", -hours)
    return (
        query_history.filter(contains_ignore_case(F.col("query_text"), model) & (F.col("start_time") >= since))
        .orderBy(F.col("start_time").desc(), F.col("query_id").asc())
        .limit(limit)
        .select(
            "query_id",
            "query_text",
            "start_time",
            "execution_status",
            (F.col("total_elapsed_time").cast("double") / 1000).alias("elapsed_seconds"),
            "bytes_scanned",
            "credits_used_cloud_services",
        )
    )


def failed_tasks(task_history: DataFrame, run_ts: dt.datetime = RUN_TS, hours: int = 24) -> DataFrame:
    """FAILED task runs of the look-back with error code, full message and statement."""
    since = shift_instant(lit_instant(run_ts), "hour", -hours)
    return (
        task_history.filter((F.col("state") == "FAILED") & (F.col("scheduled_time") >= since))
        .select("name", "database_name", "scheduled_time", "error_code", "error_message", "query_text")
        .orderBy(F.col("scheduled_time").desc(), F.col("name").asc())
    )


ALERT_LEVELS = (100, 90, 75, 50)


def credit_quota_alerts(metering: DataFrame, quota: int = 500) -> DataFrame:
    """Month-to-date credits per UTC day against a monthly quota, with the highest mark reached.

    Days are summed first; the running sum then runs over at most 31 daily rows
    per month.
    """
    daily = metering.groupBy(utc_day(F.col("start_time")).alias("usage_date")).agg(
        F.sum("credits_used").cast("decimal(38,9)").alias("daily_credits")
    )
    month = Window.partitionBy(F.trunc("usage_date", "month")).orderBy("usage_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mtd = F.sum("daily_credits").over(month).cast("decimal(38,9)")
    with_mtd = daily.withColumn("month_to_date", mtd)
    level = F.lit(None).cast("int")
    for mark in reversed(ALERT_LEVELS):
        threshold = F.lit(Decimal(quota) * mark / 100).cast("decimal(38,9)")
        level = F.when(F.col("month_to_date") >= threshold, F.lit(mark)).otherwise(level)
    return with_mtd.select(
        "usage_date",
        "daily_credits",
        "month_to_date",
        (F.col("month_to_date").cast("double") * 100.0 / F.lit(float(quota))).alias("pct_of_quota"),
        level.alias("alert_level"),
    ).orderBy("usage_date")



# Reference SQL (DuckDB dialect) with default parameters.  Instants are turned
# into whole seconds and days from their epoch microseconds, independent of
# the session time zone.
_RUN_TS = "TIMESTAMPTZ '2025-01-31 00:00:00+00'"


def _seconds(c: str) -> str:
    return f"(epoch_us({c}) // 1000000)"


TASK_RUN_HISTORY_SQL = f"""
WITH recent AS (
  SELECT * FROM task_history
  WHERE scheduled_time >= {_RUN_TS} - INTERVAL 7 DAY
  ORDER BY scheduled_time DESC, name ASC NULLS FIRST, query_start_time DESC NULLS LAST
  LIMIT 100
)
SELECT name AS task_name, state AS execution_state, scheduled_time, query_start_time, completed_time,
       CAST({_seconds('completed_time')} - {_seconds('query_start_time')} AS BIGINT) AS duration_seconds,
       error_code, error_message
FROM recent WHERE database_name = 'PENSION_DB'
ORDER BY scheduled_time DESC, task_name ASC NULLS FIRST, query_start_time DESC NULLS LAST
"""

RUN_INTERVALS_SQL = f"""
WITH g AS (
  SELECT task_name, rows_processed, execution_time, log_id,
         {_seconds('execution_time')}
           - {_seconds('lag(execution_time) OVER (PARTITION BY task_name ORDER BY execution_time, log_id)')}
           AS since_last_run
  FROM task_log
)
SELECT task_name, rows_processed, execution_time, CAST(since_last_run AS BIGINT) AS since_last_run
FROM g ORDER BY execution_time DESC, log_id DESC LIMIT 50
"""

PROJECT_RUN_HISTORY_SQL = f"""
SELECT execution_id, project_name, command, status, start_time, end_time,
       CAST({_seconds('end_time')} - {_seconds('start_time')} AS BIGINT) AS duration_seconds
FROM pipeline_history WHERE project_name = 'BENEFITS_PROJECT'
ORDER BY start_time DESC, execution_id ASC
"""

DAILY_CREDIT_USAGE_SQL = """
SELECT warehouse_name, to_timestamp((epoch_us(start_time) // 86400000000) * 86400) AS usage_date,
       CAST(sum(credits_used) AS DECIMAL(38,9)) AS total_credits
FROM metering WHERE warehouse_name LIKE 'BENEFITS_%'
GROUP BY 1, 2 ORDER BY usage_date DESC, warehouse_name ASC
"""

FAILED_TEST_QUERIES_SQL = """
SELECT * FROM query_history
WHERE execution_status = 'FAILED' AND contains(lower(query_text), 'dbt test')
ORDER BY start_time DESC, query_id ASC
"""

QUERY_PERFORMANCE_SQL = f"""
SELECT query_id, query_text, start_time, execution_status,
       CAST(total_elapsed_time AS DOUBLE) / 1000 AS elapsed_seconds, bytes_scanned, credits_used_cloud_services
FROM query_history
WHERE contains(lower(query_text), 'members_clean') AND start_time >= {_RUN_TS} - INTERVAL 1 HOUR
ORDER BY start_time DESC, query_id ASC LIMIT 10
"""

FAILED_TASKS_SQL = f"""
SELECT name, database_name, scheduled_time, error_code, error_message, query_text
FROM task_history
WHERE state = 'FAILED' AND scheduled_time >= {_RUN_TS} - INTERVAL 24 HOUR
ORDER BY scheduled_time DESC, name ASC
"""

CREDIT_QUOTA_ALERTS_SQL = """
WITH d AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(start_time) // 86400000000 AS INTEGER) AS usage_date,
         CAST(sum(credits_used) AS DECIMAL(38,9)) AS daily_credits
  FROM metering GROUP BY 1
),
m AS (
  SELECT usage_date, daily_credits,
         CAST(sum(daily_credits) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,9))
           AS month_to_date
  FROM d
)
SELECT usage_date, daily_credits, month_to_date,
       CAST(month_to_date AS DOUBLE) * 100.0 / 500.0 AS pct_of_quota,
       CASE WHEN month_to_date >= 500 THEN 100 WHEN month_to_date >= 450 THEN 90
            WHEN month_to_date >= 375 THEN 75 WHEN month_to_date >= 250 THEN 50 END AS alert_level
FROM m ORDER BY usage_date
"""
