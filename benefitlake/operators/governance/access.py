"""Who may see what and who does, how long the log is kept, and copies that name nobody."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import RUN_TS
from benefitlake.functions.dates import lit_date, lit_instant, utc_day
from benefitlake.operators.governance.publish import contains_ignore_case

QUARTER_START = dt.date(2025, 1, 1)
MASKED = "***MASKED***"
PERSON_TABLES = ("members", "contributions", "employments", "applications", "tax_income")


def access_review(access: DataFrame, query_history: DataFrame, quarter_start: dt.date = QUARTER_START) -> DataFrame:
    """Per user and department: whether access is granted, and the queries on person ids this quarter and the one before.

    Pairs without a grant are those who queried all the same. Granted pairs that
    stopped or never began are candidates for withdrawal.
    """
    day, start = utc_day(F.col("start_time")), lit_date(quarter_start)
    sensitive = query_history.where(
        contains_ignore_case(F.col("query_text"), "cpr_number") & (day >= F.add_months(start, -3)) & (day < F.add_months(start, 3))
    )
    used = sensitive.groupBy("user_name", F.col("database_name").alias("department_id")).agg(
        F.count_if(day >= start).alias("queries"), F.count_if(day < start).alias("previous_queries"), F.max("start_time").alias("last_used")
    )
    granted = access.where("department_id IS NOT NULL").select("user_name", "department_id").distinct().withColumn("is_granted", F.lit(True))
    both = granted.join(used, ["user_name", "department_id"], "full").fillna(False, ["is_granted"]).fillna(0, ["queries", "previous_queries"])
    status = F.when(F.col("queries") > 0, "Active").when(F.col("previous_queries") > 0, "Stopped").otherwise("Unused")
    return both.select("user_name", "department_id", "is_granted", "queries", "previous_queries", "last_used", status.alias("usage_status"))


def expired(start_time: Column, run_ts: dt.datetime = RUN_TS, years: int = 7) -> Column:
    """Whether a log entry is older than ``years`` calendar years; one exactly that old is not."""
    return start_time < lit_instant(run_ts) - F.make_interval(years=F.lit(years))


def retention_report(log: DataFrame, run_ts: dt.datetime = RUN_TS, years: int = 7) -> DataFrame:
    """Per month of a log: how many entries have expired and how many stay."""
    old = expired(F.col("start_time"), run_ts, years)
    return log.groupBy(F.trunc(utc_day(F.col("start_time")), "month").alias("log_month")).agg(
        F.count_if(old).alias("removed"), F.count_if(~old).alias("kept")
    )


def pseudonym(person_id: Column, secret: str) -> Column:
    """A lasting pseudonym: the id hashed twice with keys made from the secret, so that only its holder can link the two.

    The keys stand in the query plan; keep plans and event logs as safe as the secret.
    """
    inner, outer = (hashlib.sha256(f"{part}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), person_id), 256)), 256)


def pseudonymised(table: DataFrame, secret: str, masked: tuple[str, ...] = ("first_name", "last_name", "street_address")) -> DataFrame:
    """A table, row for row, with ``person_key`` in place of ``cpr_number`` and names and addresses masked."""
    def shown(column: str) -> Column:
        if column == "cpr_number":
            return pseudonym(F.col(column), secret).alias("person_key")
        if column in masked:
            return F.when(F.col(column).isNotNull(), F.lit(MASKED)).alias(column)
        return F.col(column)

    return table.select([shown(c) for c in table.columns])


def rows_per_person(copies: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that each copy holds on each person."""
    counts = [
        table.where("person_key IS NOT NULL").groupBy("person_key").agg(F.count("*").alias("rows")).select(
            "person_key", *[(F.col("rows") if other == name else F.lit(0)).cast("bigint").alias(other) for other in copies]
        )
        for name, table in copies.items()
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("person_key").agg(*[F.sum(name).alias(name) for name in copies])


# Reference SQL (DuckDB dialect) with default parameters.
ACCESS_REVIEW_SQL = """
WITH used AS (
  SELECT user_name, database_name AS department_id, count(*) FILTER (WHERE start_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS queries,
         count(*) FILTER (WHERE start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS previous_queries, max(start_time) AS last_used
  FROM query_history WHERE query_text ILIKE '%cpr\\_number%' ESCAPE '\\'
    AND start_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL
), granted AS (SELECT DISTINCT user_name, department_id FROM user_department_access WHERE department_id IS NOT NULL)
SELECT coalesce(g.user_name, u.user_name) AS user_name, coalesce(g.department_id, u.department_id) AS department_id,
       g.user_name IS NOT NULL AS is_granted, coalesce(queries, 0) AS queries, coalesce(previous_queries, 0) AS previous_queries, last_used,
       CASE WHEN queries > 0 THEN 'Active' WHEN previous_queries > 0 THEN 'Stopped' ELSE 'Unused' END AS usage_status
FROM granted g FULL JOIN used u ON g.user_name = u.user_name AND g.department_id = u.department_id
"""

AUDIT_LOG_RETENTION_SQL = """
SELECT CAST(date_trunc('month', start_time) AS DATE) AS log_month,
       count(*) FILTER (WHERE start_time < TIMESTAMPTZ '2025-01-11 00:00:00+00') AS removed,
       count(*) FILTER (WHERE start_time >= TIMESTAMPTZ '2025-01-11 00:00:00+00') AS kept
FROM query_history GROUP BY 1
"""
