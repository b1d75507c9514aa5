"""Housing-benefit applications with signs of fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.operators.pension.members import latest_sql
from benefitlake.sources.tables import latest_per_key

USED = ["last_updated", "cpr_number", "application_date", "annual_income"]
SIGNALS = ["income_review", "unknown_applicant", "overlapping_benefit"]


def _far_off(declared: Column, reported: Column) -> Column:
    """More than a fifth away from the reported income; never for an unknown or non-positive one."""
    return F.coalesce((reported > 0) & (F.abs(declared - reported) * 5 > reported), F.lit(False))


def application_fraud_signals(
    applications: DataFrame, members: DataFrame, payments: DataFrame, tax_income: DataFrame
) -> DataFrame:
    """Applications whose income is far from the tax record, whose applicant is unknown, or that are paid twice in a month.

    Each table is reduced to one row for each key before it is joined. Of several
    tax rows of a year, the smallest and the largest positive income decide: if
    neither is far from the declared income, none between them is.
    """
    current = latest_per_key(applications.select("application_id", *USED), "application_id", ["last_updated"])
    reported = (
        tax_income.where("annual_income > 0 AND cpr_number IS NOT NULL")
        .groupBy("cpr_number", F.col("tax_year").alias("year"))
        .agg(F.min("annual_income").alias("least"), F.max("annual_income").alias("most"))
    )
    known = members.where("cpr_number IS NOT NULL").select("cpr_number").distinct().withColumn("known", F.lit(True))

    paid = (
        payments.groupBy("application_id", F.trunc("payment_date", "month").alias("month"))
        .agg(F.sum("actual_amount").alias("amount"))
        .where("amount > 0 AND month IS NOT NULL")
        .join(current.where("cpr_number IS NOT NULL").select("application_id", "cpr_number"), "application_id")
    )
    doubled = paid.groupBy("cpr_number", "month").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    overlapping = (
        paid.join(doubled, ["cpr_number", "month"], "left_semi").select("application_id").distinct()
        .withColumn("overlapping", F.lit(True))
    )
    income = F.col("annual_income")
    return (
        current.withColumn("year", F.year("application_date"))
        .join(reported, ["cpr_number", "year"], "left")
        .join(known, "cpr_number", "left")
        .join(overlapping, "application_id", "left")
        .select(
            "application_id", "cpr_number",
            (_far_off(income, F.col("least")) | _far_off(income, F.col("most"))).alias("income_review"),
            F.col("known").isNull().alias("unknown_applicant"),
            F.col("overlapping").isNotNull().alias("overlapping_benefit"),
        )
        .withColumn("signals", sum(F.col(c).cast("int") for c in SIGNALS))
        .where("signals > 0")
        .orderBy(F.desc("signals"), "application_id")
    )


# Reference SQL (DuckDB dialect), testing every tax row and every pair of paid applications.
APPLICATION_FRAUD_SIGNALS_SQL = f"""
WITH a AS ({latest_sql(f"SELECT application_id, {', '.join(USED)} FROM applications", "application_id", "last_updated", USED)}),
paid AS (
  SELECT application_id, a.cpr_number, date_trunc('month', payment_date) AS month
  FROM payments JOIN a USING (application_id) GROUP BY ALL HAVING sum(actual_amount) > 0
), s AS (
  SELECT application_id, cpr_number,
    EXISTS (SELECT 1 FROM tax_income t WHERE t.cpr_number = a.cpr_number AND t.tax_year = year(a.application_date)
            AND t.annual_income > 0 AND abs(a.annual_income - t.annual_income) * 5 > t.annual_income) AS income_review,
    NOT EXISTS (SELECT 1 FROM members m WHERE m.cpr_number = a.cpr_number) AS unknown_applicant,
    application_id IN (SELECT p.application_id FROM paid p JOIN paid q ON p.cpr_number = q.cpr_number
                       AND p.month = q.month AND p.application_id <> q.application_id) AS overlapping_benefit
  FROM a
)
SELECT *, (income_review::INT + unknown_applicant::INT + overlapping_benefit::INT)::INT AS signals
FROM s WHERE income_review OR unknown_applicant OR overlapping_benefit ORDER BY signals DESC, application_id
"""
