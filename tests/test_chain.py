"""The scheduled chain, its run log and the full warehouse build."""

from __future__ import annotations

from conftest import compare_with_sql, spark_rows

from benefitlake.operators.pension import career as career_sql
from benefitlake.operators.pension import contributions as contrib_sql
from benefitlake.operators.pension import members as member_sql
from benefitlake.plans import build as build_sql
from benefitlake.plans import chain as chain_sql
from benefitlake.plans import jobs
from benefitlake.plans.chain import TaskChain


def test_members_profiled(spark, sf001):
    compare_with_sql(jobs.members_profiled(spark, sf001), sf001, member_sql.MEMBERS_PROFILED_SQL)


def test_contributions_employment(spark, sf001):
    compare_with_sql(jobs.contributions_employment(spark, sf001), sf001, contrib_sql.CONTRIBUTIONS_EMPLOYMENT_SQL)


def test_member_career_summary(spark, sf001):
    compare_with_sql(jobs.member_career_summary(spark, sf001), sf001, career_sql.MEMBER_CAREER_SUMMARY_SQL)


def test_portfolio_totals(spark, sf001):
    compare_with_sql(jobs.portfolio_totals(spark, sf001), sf001, career_sql.PORTFOLIO_TOTALS_SQL)


def test_task_chain_run_log_and_rerun(spark, sf0001):
    chain = TaskChain(spark, sf0001, label="chain-rerun")
    first = chain.run()
    compare_with_sql(chain.run_log(first), sf0001, chain_sql.TASK_CHAIN_RUN_LOG_SQL)
    tables_before = {step: sorted(spark_rows(chain.table(step)), key=str) for step in ("members", "contributions", "summary")}
    chain.run()
    assert chain.run_log().count() == 6
    for step, rows in tables_before.items():
        assert sorted(spark_rows(chain.table(step)), key=str) == rows


def test_warehouse_build(spark, sf001):
    compare_with_sql(jobs.warehouse_build(spark, sf001), sf001, build_sql.WAREHOUSE_BUILD_SQL)
