"""Who is in the scheme and who pays: demographics of members, and declared against paid employments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF
from benefitlake.functions.dates import period_start
from benefitlake.operators.pension.behaviour import DISTINCT_CONTRIBUTIONS_SQL, distinct_contributions
from benefitlake.operators.pension.members import MEMBERS_PROFILED_SQL, latest_sql, members_profiled
from benefitlake.sources.tables import latest_per_key

GROUPS = ["age_group", "region", "gender"]


def member_demographics(members: DataFrame, contributions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Members, contributors and contributed value by age group, region and gender, with all subtotals.

    A column reads 'All' where it is summed over. Gender follows the last digit
    of the person id. Members are counted per combination first, so the
    subtotals are taken over a few dozen rows.
    """
    profiled = members_profiled(members, as_of).select("cpr_number", "last_updated", "age_group", "region")
    digit = F.substring("cpr_number", -1, 1)
    gender = F.when(digit.isin(*"13579"), "M").when(digit.isin(*"02468"), "F").otherwise("Unknown")
    people = latest_per_key(profiled, "cpr_number", ["last_updated"]).withColumn("gender", gender)
    paid = distinct_contributions(contributions).groupBy("cpr_number").agg(
        F.sum("total_amount").alias("value"), F.lit(1).alias("pays")
    )
    reduced = people.join(paid, "cpr_number", "left").groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("members"), F.count("pays").alias("contributors"), F.sum("value").alias("value")
    )
    return (
        reduced.cube(*GROUPS)
        .agg(F.sum("members").alias("members"), F.sum("contributors").alias("contributors"), F.sum("value").alias("value"))
        .select(
            *[F.coalesce(c, F.lit("All")).alias(c) for c in GROUPS],
            "members", "contributors", F.col("value").cast("decimal(28,2)").alias("total_value"),
        )
    )


def employment_reconciliation(employments: DataFrame, contributions: DataFrame) -> DataFrame:
    """Every pair of person and employer that is declared or paid for, and whether both agree.

    Both tables are laid end to end and grouped once, so an employer with very
    many rows is reduced before the shuffle.
    """
    paid = distinct_contributions(contributions).select(
        "cpr_number", "cvr_number", F.lit(False).alias("declared"), F.lit(1).alias("paid"), "total_amount",
        period_start(F.col("contribution_period")).alias("period"),
    )
    declared = employments.select("cpr_number", "cvr_number", F.lit(True).alias("declared"))
    pairs = (
        paid.unionByName(declared, allowMissingColumns=True)
        .where("cpr_number IS NOT NULL AND cvr_number IS NOT NULL")
        .groupBy("cpr_number", "cvr_number")
        .agg(
            F.max("declared").alias("is_declared"),
            F.count("paid").alias("contributions"),
            F.sum("total_amount").cast("decimal(28,2)").alias("total_value"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    status = (
        F.when(~F.col("is_declared"), "Undeclared").when(F.col("contributions") == 0, "No Contributions").otherwise("Matched")
    )
    return pairs.withColumn("reconciliation_status", status)


# Reference SQL (DuckDB dialect), joining the tables first.
_PEOPLE = latest_sql(
    f"SELECT cpr_number, last_updated, age_group, region FROM ({MEMBERS_PROFILED_SQL})",
    "cpr_number", "last_updated", ["age_group", "region"],
)

MEMBER_DEMOGRAPHICS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(cpr_number, '[13579]$') THEN 'M'
                 WHEN regexp_matches(cpr_number, '[02468]$') THEN 'F' ELSE 'Unknown' END AS gender
  FROM ({_PEOPLE})
), j AS (
  SELECT p.*, c.contribution_id, c.total_amount FROM p LEFT JOIN ({DISTINCT_CONTRIBUTIONS_SQL}) c USING (cpr_number)
)
SELECT coalesce(age_group, 'All') AS age_group, coalesce(region, 'All') AS region, coalesce(gender, 'All') AS gender,
       count(DISTINCT cpr_number) AS members,
       count(DISTINCT CASE WHEN contribution_id IS NOT NULL THEN cpr_number END) AS contributors,
       sum(total_amount)::DECIMAL(28,2) AS total_value
FROM j GROUP BY CUBE (age_group, region, gender)
"""

EMPLOYMENT_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT DISTINCT cpr_number, cvr_number, TRUE AS declared FROM employments
  WHERE cpr_number IS NOT NULL AND cvr_number IS NOT NULL
), p AS (
  SELECT cpr_number, cvr_number, count(*) AS n, sum(total_amount) AS value,
         min(period) AS first_period, max(period) AS last_period
  FROM (SELECT *, CASE WHEN regexp_full_match(contribution_period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
                       THEN try_strptime(contribution_period || '-01', '%Y-%m-%d')::DATE END AS period
        FROM ({DISTINCT_CONTRIBUTIONS_SQL}))
  WHERE cpr_number IS NOT NULL AND cvr_number IS NOT NULL GROUP BY ALL
)
SELECT cpr_number, cvr_number, coalesce(declared, FALSE) AS is_declared, coalesce(n, 0) AS contributions,
       value::DECIMAL(28,2) AS total_value, first_period, last_period,
       CASE WHEN declared IS NULL THEN 'Undeclared' WHEN n IS NULL THEN 'No Contributions' ELSE 'Matched' END
         AS reconciliation_status
FROM d FULL JOIN p USING (cpr_number, cvr_number)
"""
