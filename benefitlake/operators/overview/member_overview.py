"""One row per member across pension and housing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bands and statuses, worst first.
RISK_ORDER = ("High Risk", "Medium Risk", "Low Risk")
VERIFICATION_ORDER = ("Major Discrepancy", "Minor Discrepancy", "No SKAT Data", "Verified")


def _rank(column: str, order: tuple[str, ...]):
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, value in enumerate(order):
        expr = expr.when(F.col(column) == value, F.lit(len(order) - i))
    return expr


def _worst(column: str, order: tuple[str, ...]):
    """The worst value present: the one with the highest rank; NULL when none."""
    return F.max_by(F.col(column), _rank(column, order))


def member_overview(
    members: DataFrame,
    contribution_summary: DataFrame,
    housing_summary: DataFrame,
    income_verification: DataFrame,
) -> DataFrame:
    """Lifetime contributions, worst risk band, applications, benefits and worst income check.

    ``members`` holds one row per person id.  Each input is reduced to one row
    per person before the joins, so every join is one-to-one on the id.
    """
    pension = (
        contribution_summary.filter(F.col("cpr_number").isNotNull())
        .groupBy("cpr_number")
        .agg(
            F.sum("lifetime_contribution_value").cast("decimal(38,2)").alias("lifetime_contribution_value"),
            F.sum("total_contributions").cast("bigint").alias("total_contributions"),
            _worst("payment_risk_category", RISK_ORDER).alias("payment_risk_category"),
        )
    )
    housing = housing_summary.select(
        "cpr_number",
        "total_applications",
        "approved_applications",
        F.col("total_benefits_paid").cast("decimal(28,2)").alias("total_benefits_paid"),
    )
    income = (
        income_verification.filter(F.col("cpr_number").isNotNull())
        .groupBy("cpr_number")
        .agg(_worst("verification_status", VERIFICATION_ORDER).alias("worst_verification_status"))
    )
    people = members.filter(F.col("cpr_number").isNotNull()).select("cpr_number", "full_name", "city")
    return (
        people.join(pension, "cpr_number", "left")
        .join(housing, "cpr_number", "left")
        .join(income, "cpr_number", "left")
        .select(
            "cpr_number",
            "full_name",
            "city",
            "lifetime_contribution_value",
            "total_contributions",
            "payment_risk_category",
            "total_applications",
            "approved_applications",
            "total_benefits_paid",
            "worst_verification_status",
        )
    )



# Reference SQL (DuckDB dialect) with default parameters.
def _member_overview_sql() -> str:
    from benefitlake.operators.housing.payments import MEMBER_HOUSING_SUMMARY_SQL
    from benefitlake.operators.income.verification import INCOME_VERIFICATION_SQL
    from benefitlake.operators.pension.members import MEMBERS_INCREMENTAL_SQL
    from benefitlake.operators.pension.summaries import MEMBER_CONTRIBUTION_SUMMARY_SQL

    def worst(column: str, order: tuple[str, ...]) -> str:
        n = len(order)
        rank = " ".join(f"WHEN '{v}' THEN {n - i}" for i, v in enumerate(order))
        back = " ".join(f"WHEN {n - i} THEN '{v}'" for i, v in enumerate(order))
        return f"CASE max(CASE {column} {rank} END) {back} END"

    return f"""
WITH m AS ({MEMBERS_INCREMENTAL_SQL}),
s AS (
  SELECT cpr_number, sum(lifetime_contribution_value) AS lv, sum(total_contributions) AS tc,
         {worst('payment_risk_category', RISK_ORDER)} AS risk
  FROM ({MEMBER_CONTRIBUTION_SUMMARY_SQL}) WHERE cpr_number IS NOT NULL GROUP BY cpr_number
),
h AS ({MEMBER_HOUSING_SUMMARY_SQL}),
v AS (
  SELECT cpr_number, {worst('verification_status', VERIFICATION_ORDER)} AS worst
  FROM ({INCOME_VERIFICATION_SQL}) WHERE cpr_number IS NOT NULL GROUP BY cpr_number
)
SELECT m.cpr_number, m.full_name, m.city,
       CAST(s.lv AS DECIMAL(38,2)) AS lifetime_contribution_value,
       CAST(s.tc AS BIGINT) AS total_contributions,
       s.risk AS payment_risk_category,
       h.total_applications, h.approved_applications,
       CAST(h.total_benefits_paid AS DECIMAL(28,2)) AS total_benefits_paid,
       v.worst AS worst_verification_status
FROM m
LEFT JOIN s ON m.cpr_number = s.cpr_number
LEFT JOIN h ON m.cpr_number = h.cpr_number
LEFT JOIN v ON m.cpr_number = v.cpr_number
WHERE m.cpr_number IS NOT NULL
"""


MEMBER_OVERVIEW_SQL = _member_overview_sql()
