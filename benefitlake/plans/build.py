"""Full-refresh builds of the SILVER and GOLD tables, in dependency order.

:class:`WarehouseBuild` reads raw tables with declared schemas, writes each
built table once into its warehouse folder and hands later steps the table as
read back from storage.  Reading the written table, instead of reusing the
plan that produced it, cuts the lineage at every layer: a lost executor costs
at most a re-read of Parquet files, and GOLD jobs never recompute SILVER joins.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from benefitlake.defaults import AS_OF, GRACE_DAYS, RUN_TS
from benefitlake.operators.housing import applications as housing_apps
from benefitlake.operators.housing import payments as housing_payments
from benefitlake.operators.income import verification as income_ops
from benefitlake.operators.pension import contributions as contrib_ops
from benefitlake.operators.pension import members as member_ops
from benefitlake.operators.pension import summaries as summary_ops
from benefitlake.session import ensure_utc, join_by_hash, new_warehouse_root
from benefitlake.sources.raw import RawTables
from benefitlake.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Table locations inside a warehouse folder, by domain and layer.
TABLES = {
    "members_clean": "pension_silver/members_clean",
    "contributions_enriched": "pension_silver/contributions_enriched",
    "member_contribution_summary": "pension_gold/member_contribution_summary",
    "employer_contribution_analytics": "pension_gold/employer_contribution_analytics",
    "applications_enriched": "housing_silver/applications_enriched",
    "housing_benefits_summary": "housing_gold/housing_benefits_summary",
    "income_verification": "integration_silver/income_verification",
    # The script variant writes tables of the same names in its own layer, so a
    # build that holds both variants keeps both.
    "contributions_enriched_script": "pension_script/contributions_enriched",
    "member_contribution_summary_script": "pension_script/member_contribution_summary",
    "members_profiled": "pension_chain/members",
    "contributions_employment": "pension_chain/contributions",
    "member_career_summary": "pension_chain/member_summary",
    "task_execution_log": "pension_chain/task_execution_log",
}


class WarehouseBuild:
    """One full refresh of the warehouse from one raw folder."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        warehouse: Warehouse | str | None = None,
        as_of: dt.date = AS_OF,
        run_ts: dt.datetime = RUN_TS,
        grace_days: int = GRACE_DAYS,
        label: str = "build",
        kept: Sequence[str] = (),
    ):
        ensure_utc(spark)
        join_by_hash(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        if warehouse is None:
            warehouse = new_warehouse_root(spark, label)
        self.warehouse = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
        self.as_of = as_of
        self.run_ts = run_ts
        self.grace_days = grace_days
        # Further columns of the contributions that the script build stores.
        self.kept = kept
        # What the script builds report: rows written, and values worth a look.
        self.row_counts: dict[str, int] = {}
        self.warning_counts: dict[str, int] = {}

    def _replace(self, df: DataFrame, table: str) -> DataFrame:
        return self.warehouse.replace(df, TABLES[table])

    # ------------------------------------------------------------ SILVER
    @cached_property
    def members_clean(self) -> DataFrame:
        return self._replace(member_ops.members_clean(self.raw.members, self.as_of, self.run_ts), "members_clean")

    @cached_property
    def contributions_enriched(self) -> DataFrame:
        df = contrib_ops.contributions_enriched(
            self.raw.contributions, self.members_clean, self.raw.employers, self.run_ts
        )
        return self._replace(df, "contributions_enriched")

    @cached_property
    def applications_enriched(self) -> DataFrame:
        df = housing_apps.applications_enriched(self.raw.applications, self.members_clean, self.run_ts)
        return self._replace(df, "applications_enriched")

    @cached_property
    def income_verification(self) -> DataFrame:
        df = income_ops.income_verification(self.applications_enriched, self.raw.tax_income, self.run_ts)
        return self._replace(df, "income_verification")

    # -------------------------------------------------------------- GOLD
    @cached_property
    def member_contribution_summary(self) -> DataFrame:
        df = summary_ops.member_contribution_summary(self.contributions_enriched, self.as_of, self.run_ts)
        return self._replace(df, "member_contribution_summary")

    @cached_property
    def employer_contribution_analytics(self) -> DataFrame:
        df = summary_ops.employer_contribution_analytics(self.contributions_enriched, self.raw.employers, self.run_ts)
        return self._replace(df, "employer_contribution_analytics")

    @cached_property
    def housing_benefits_summary(self) -> DataFrame:
        df = housing_payments.housing_benefits_summary(self.applications_enriched, self.raw.payments, self.run_ts)
        return self._replace(df, "housing_benefits_summary")

    # ------------------------------------------------- script variants
    @cached_property
    def contributions_due_date(self) -> DataFrame:
        """The script build overwrites the contributions table with recomputed lateness."""
        if "contributions_enriched" in vars(self) and not self.kept:
            # Built already, with the same attributes looked up.
            df = contrib_ops.with_due_dates(self.contributions_enriched, self.run_ts, self.grace_days)
        else:
            df = contrib_ops.contributions_due_date(
                self.raw.contributions, self.members_clean, self.raw.employers, self.run_ts, self.grace_days, self.kept
            )
        written, count = self.warehouse.overwrite_counted(df, TABLES["contributions_enriched_script"])
        self.row_counts["contributions_due_date"] = count
        odd = written.where("employer_amount < 0 OR employer_amount > 10000").count()
        self.warning_counts["contributions_due_date"] = odd
        log.info("contributions_due_date: %d rows", count)
        if odd:
            log.warning("contributions_due_date: %d employer amounts outside 0 to 10,000", odd)
        return written

    @cached_property
    def member_risk_summary(self) -> DataFrame:
        df = summary_ops.member_risk_summary(self.members_clean, self.contributions_due_date, self.run_ts)
        written, count = self.warehouse.overwrite_counted(df, TABLES["member_contribution_summary_script"])
        self.row_counts["member_risk_summary"] = count
        log.info("member_risk_summary: %d rows", count)
        return written

    # ------------------------------------------------------------ order
    SEVEN = (
        "members_clean",
        "contributions_enriched",
        "member_contribution_summary",
        "employer_contribution_analytics",
        "applications_enriched",
        "housing_benefits_summary",
        "income_verification",
    )

    def build_all(self) -> dict[str, DataFrame]:
        """Build the seven SILVER and GOLD tables, cleaned tables before summaries."""
        return {name: getattr(self, name) for name in self.SEVEN}


def _warehouse_build_sql() -> str:
    from benefitlake.operators.housing.applications import APPLICATIONS_ENRICHED_SQL
    from benefitlake.operators.housing.payments import HOUSING_BENEFITS_SUMMARY_SQL
    from benefitlake.operators.income.verification import INCOME_VERIFICATION_SQL
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_ENRICHED_SQL
    from benefitlake.operators.pension.members import MEMBERS_CLEAN_SQL
    from benefitlake.operators.pension.summaries import (
        EMPLOYER_CONTRIBUTION_ANALYTICS_SQL,
        MEMBER_CONTRIBUTION_SUMMARY_SQL,
    )

    parts = {
        "members_clean": MEMBERS_CLEAN_SQL,
        "contributions_enriched": CONTRIBUTIONS_ENRICHED_SQL,
        "member_contribution_summary": MEMBER_CONTRIBUTION_SUMMARY_SQL,
        "employer_contribution_analytics": EMPLOYER_CONTRIBUTION_ANALYTICS_SQL,
        "applications_enriched": APPLICATIONS_ENRICHED_SQL,
        "housing_benefits_summary": HOUSING_BENEFITS_SUMMARY_SQL,
        "income_verification": INCOME_VERIFICATION_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in parts.items()
    )


# Reference SQL (DuckDB dialect): the row count of each of the seven tables.
WAREHOUSE_BUILD_SQL = _warehouse_build_sql()
