"""Housing benefit paid while the recipient's pension contributions lapse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlake.sources.tables import latest_per_key

LAPSE_MONTHS = 6

MEMBER_BENEFIT_INTERACTION_SQL = """
WITH current AS (
    SELECT application_id, cpr_number FROM applications
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY last_updated DESC, cpr_number DESC NULLS LAST) = 1
), paid AS (
    SELECT cpr_number, date_trunc('month', payment_date)::DATE AS benefit_month, sum(actual_amount) AS benefit_paid
    FROM payments JOIN current USING (application_id) WHERE cpr_number IS NOT NULL
    GROUP BY ALL HAVING sum(actual_amount) > 0
), months AS (
    SELECT DISTINCT cpr_number, strptime(contribution_period || '-01', '%Y-%m-%d')::DATE AS month FROM contributions
    WHERE regexp_full_match(contribution_period, '[0-9]{4}-(0[1-9]|1[0-2])') AND total_amount > 0
), latest AS (
    SELECT p.*, max(month) AS last_contribution_month
    FROM paid p LEFT JOIN months m ON m.cpr_number = p.cpr_number AND m.month <= p.benefit_month GROUP BY ALL
)
SELECT cpr_number, benefit_month, benefit_paid, last_contribution_month,
       date_diff('month', last_contribution_month, benefit_month)::INT AS months_since_contribution,
       coalesce(date_diff('month', last_contribution_month, benefit_month) >= 6, false) AS contributions_lapsed
FROM latest
"""


def member_benefit_interaction(
    applications: DataFrame, payments: DataFrame, contributions: DataFrame, lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Per person and month with benefit paid: the latest contribution month so far, and whether contributions lapsed.

    A payment belongs to the person on the latest version of its application.
    Contributions lapse when the latest one is at least ``lapse_months`` old;
    someone who never contributed has nothing to lapse. Both sides are reduced to
    months before they meet, so a person brings one row for each month at most.
    """
    current = latest_per_key(applications.select("application_id", "cpr_number", "last_updated"), "application_id", ["last_updated"])
    paid = (
        payments.join(current.where("cpr_number IS NOT NULL"), "application_id")
        .groupBy("cpr_number", F.trunc("payment_date", "month").alias("month"))
        .agg(F.sum("actual_amount").cast("decimal(28,2)").alias("benefit_paid"))
        .where("benefit_paid > 0")
    )
    valid = F.col("contribution_period").rlike("^[0-9]{4}-(0[1-9]|1[0-2])\\z")
    month = F.when(valid, F.concat("contribution_period", F.lit("-01"))).cast("date")
    contributed = (
        contributions.where(valid & (F.col("total_amount") > 0))
        .join(paid.select("cpr_number").distinct(), "cpr_number", "left_semi")
        .select("cpr_number", month.alias("month"), F.lit(None).cast("decimal(28,2)").alias("benefit_paid"))
        .distinct()
    )
    so_far = Window.partitionBy("cpr_number").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("benefit_paid").isNull(), F.col("month"))).over(so_far)
    since = F.months_between("benefit_month", "last_contribution_month").cast("int")
    return (
        paid.select("cpr_number", "month", "benefit_paid").unionByName(contributed)
        .withColumn("last_contribution_month", last)
        .where("benefit_paid IS NOT NULL")
        .withColumnRenamed("month", "benefit_month")
        .select(
            "cpr_number", "benefit_month", "benefit_paid", "last_contribution_month",
            since.alias("months_since_contribution"),
            F.coalesce(since >= lapse_months, F.lit(False)).alias("contributions_lapsed"),
        )
    )
