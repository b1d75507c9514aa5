"""Runnable jobs: each takes a session and a raw-table folder and returns its result.

Every job reads the raw tables of ``raw_dir`` with declared schemas, writes the
tables it is responsible for and returns its result as read back from storage.
``run`` may name the ``warehouse`` folder to write to (by default a fresh one
below the session's shared checkpoint folder), ``as_of``, ``run_ts`` and the
other parameters of the build that the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitlake.operators.housing import applications as housing_apps
from benefitlake.operators.pension import career as career_ops
from benefitlake.operators.pension import summaries as summary_ops
from benefitlake.plans.build import WarehouseBuild


def members_clean(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Replace members_clean from the raw members table."""
    return WarehouseBuild(spark, raw_dir, label="members_clean", **run).members_clean


def contributions_enriched(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Replace members_clean, then contributions_enriched from it."""
    return WarehouseBuild(spark, raw_dir, label="contributions_enriched", **run).contributions_enriched


def member_contribution_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Lifetime value, lateness and risk band per member (full build)."""
    return WarehouseBuild(spark, raw_dir, label="member_contribution_summary", **run).member_contribution_summary


def employer_contribution_analytics(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Volume, coverage and compliance per employer from the full build."""
    return WarehouseBuild(spark, raw_dir, label="employer_contribution_analytics", **run).employer_contribution_analytics


def applications_enriched(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Replace members_clean, then applications_enriched with applicant details and eligibility flags."""
    return WarehouseBuild(spark, raw_dir, label="applications_enriched", **run).applications_enriched


def housing_benefits_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Payment history and utilization per approved application."""
    return WarehouseBuild(spark, raw_dir, label="housing_benefits_summary", **run).housing_benefits_summary


def income_verification(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Declared against tax-reported income per application, with review flags."""
    return WarehouseBuild(spark, raw_dir, label="income_verification", **run).income_verification


def contributions_due_date(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Script build: overwrite contributions_enriched with recomputed lateness."""
    return WarehouseBuild(spark, raw_dir, label="contributions_due_date", **run).contributions_due_date


def member_risk_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Script member summary: totals, late percent and risk band for every member."""
    return WarehouseBuild(spark, raw_dir, label="member_risk_summary", **run).member_risk_summary


def risk_category_stats(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Members, mean total and mean late percent per risk band of the script summary."""
    build = WarehouseBuild(spark, raw_dir, label="risk_category_stats", **run)
    return summary_ops.risk_category_stats(build.member_risk_summary)


def payment_totals(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Count, sum, mean, first and last date and errors of payments per application."""
    from benefitlake.operators.housing.payments import payment_totals as totals

    build = WarehouseBuild(spark, raw_dir, label="payment_totals", **run)
    return totals(build.raw.payments)


def application_analytics(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Applications, approvals, rejections, approval rate and processing days per application month."""
    from benefitlake.plans.incremental import IncrementalLoads

    loads = IncrementalLoads(spark, raw_dir, label="application_analytics", **run)
    return housing_apps.application_analytics(loads.applications())


def portfolio_totals(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run the chain; members processed and their total contributions."""
    from benefitlake.plans.chain import TaskChain

    chain = TaskChain(spark, raw_dir, label="portfolio_totals", **run)
    chain.run()
    return career_ops.portfolio_totals(chain.member_career_summary())


# ------------------------------------------------------------ incremental
def members_incremental(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Two high-water-mark runs of members_clean; the target after run two."""
    from benefitlake.plans.incremental import IncrementalLoads

    return IncrementalLoads(spark, raw_dir, label="members_incremental", **run).members()


def contributions_incremental(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Two high-water-mark runs of contributions_enriched; the target after run two."""
    from benefitlake.plans.incremental import IncrementalLoads

    return IncrementalLoads(spark, raw_dir, label="contributions_incremental", **run).contributions()


def applications_incremental(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Two high-water-mark runs of applications_enriched; the target after run two."""
    from benefitlake.plans.incremental import IncrementalLoads

    return IncrementalLoads(spark, raw_dir, label="applications_incremental", **run).applications()


def upsert_new_columns(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run one writes members_clean without is_valid_record; run two adds the column."""
    from benefitlake.plans.incremental import IncrementalLoads

    return IncrementalLoads(spark, raw_dir, label="upsert_new_columns", **run).members_with_new_column()


# ------------------------------------------------------ housing and income
def member_housing_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Applications, approvals and benefits paid per applicant."""
    from benefitlake.operators.housing.payments import member_housing_summary as summary
    from benefitlake.plans.incremental import IncrementalLoads

    loads = IncrementalLoads(spark, raw_dir, label="member_housing_summary", **run)
    return summary(loads.applications(), loads.raw.payments, loads.members(), loads.run_ts)


def income_match(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Applications and tax rows matched both ways by person and year."""
    from benefitlake.operators.income.verification import income_match as match
    from benefitlake.plans.incremental import IncrementalLoads

    loads = IncrementalLoads(spark, raw_dir, label="income_match", **run)
    return match(loads.applications(), loads.raw.tax_income, loads.members(), loads.run_ts)


# ------------------------------------------------------- scheduled chain
def members_profiled(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run the chain's member step; the profiled member table."""
    from benefitlake.plans.chain import TaskChain

    chain = TaskChain(spark, raw_dir, label="members_profiled", **run)
    chain.run(through="members")
    return chain.members_profiled()


def contributions_employment(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run the chain's member and contribution steps; the dated contribution table."""
    from benefitlake.plans.chain import TaskChain

    chain = TaskChain(spark, raw_dir, label="contributions_employment", **run)
    chain.run(through="contributions")
    return chain.contributions_employment()


def member_career_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run the whole chain; career totals, current employer and trend per member."""
    from benefitlake.plans.chain import TaskChain

    chain = TaskChain(spark, raw_dir, label="member_career_summary", **run)
    chain.run()
    return chain.member_career_summary()


def task_chain_run_log(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Run the chain once and return the three run-log rows it appended."""
    from benefitlake.plans.chain import TaskChain

    chain = TaskChain(spark, raw_dir, label="task_chain_run_log", **run)
    run_id = chain.run()
    return chain.run_log(run_id)


# ------------------------------------------------------------ full build
def warehouse_build(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Full refresh of the seven SILVER and GOLD tables; one row count per written table."""
    from functools import reduce

    from pyspark.sql import functions as F

    build = WarehouseBuild(spark, raw_dir, label="warehouse_build", **run)
    tables = build.build_all()
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
