"""Pension SILVER and GOLD builds against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

from conftest import compare_with_sql

from benefitlake.operators.pension import contributions as contrib_sql
from benefitlake.operators.pension import members as member_sql
from benefitlake.operators.pension import summaries as summary_sql
from benefitlake.plans import jobs
from benefitlake.plans.build import WarehouseBuild
from benefitlake.plans.incremental import newest_rows
from benefitlake.session import new_warehouse_root
from benefitlake.sources.tables import Warehouse
from benefitlake.operators.pension.contributions import ENRICHED_COLUMNS
from benefitlake.operators.pension.members import MEMBERS_CLEAN_COLUMNS


def test_members_clean(spark, sf001):
    df = jobs.members_clean(spark, sf001)
    assert df.columns == MEMBERS_CLEAN_COLUMNS
    compare_with_sql(df, sf001, member_sql.MEMBERS_CLEAN_SQL)


def test_contributions_enriched(spark, sf001):
    df = jobs.contributions_enriched(spark, sf001)
    assert df.columns == ENRICHED_COLUMNS
    compare_with_sql(df, sf001, contrib_sql.CONTRIBUTIONS_ENRICHED_SQL)


def test_contributions_due_date(spark, sf001):
    df = jobs.contributions_due_date(spark, sf001)
    assert df.columns == ENRICHED_COLUMNS
    compare_with_sql(df, sf001, contrib_sql.CONTRIBUTIONS_DUE_DATE_SQL)


def test_member_contribution_summary(spark, sf001):
    compare_with_sql(jobs.member_contribution_summary(spark, sf001), sf001, summary_sql.MEMBER_CONTRIBUTION_SUMMARY_SQL)


def test_employer_contribution_analytics(spark, sf001):
    compare_with_sql(
        jobs.employer_contribution_analytics(spark, sf001), sf001, summary_sql.EMPLOYER_CONTRIBUTION_ANALYTICS_SQL
    )


def test_member_risk_summary(spark, sf001):
    compare_with_sql(jobs.member_risk_summary(spark, sf001), sf001, summary_sql.MEMBER_RISK_SUMMARY_SQL)


def test_risk_category_stats(spark, sf001):
    compare_with_sql(jobs.risk_category_stats(spark, sf001), sf001, summary_sql.RISK_CATEGORY_STATS_SQL, ordered=True)


def test_due_date_variant_takes_attributes_already_looked_up(spark, sf0001, monkeypatch):
    alone = WarehouseBuild(spark, sf0001, label="due-alone").contributions_due_date
    joined = contrib_sql._joined
    calls = []
    monkeypatch.setattr(contrib_sql, "_joined", lambda *tables: calls.append(1) or joined(*tables))
    build = WarehouseBuild(spark, sf0001, label="due-after")
    build.contributions_enriched
    both = build.contributions_due_date
    assert len(calls) == 1
    assert both.schema == alone.schema
    assert both.exceptAll(alone).isEmpty() and alone.exceptAll(both).isEmpty()


def test_only_rows_with_repeated_keys_are_grouped(spark):
    rows = [(1, 1, "a"), (2, 1, "old"), (2, 2, "new"), (3, 1, "c"), (None, 1, "old"), (None, 3, "new"), (4, None, "d")]
    batch = spark.createDataFrame(rows, "id long, version long, name string")
    store = Warehouse(spark, new_warehouse_root(spark, "test-newest"))
    newest = newest_rows(store, "people", batch, "id", "version")
    found = {(r.id, r.version, r.name) for r in newest.collect()}
    assert found == {(1, 1, "a"), (2, 2, "new"), (3, 1, "c"), (None, 3, "new"), (4, None, "d")}
    assert newest.count() == 5
    # The rows of other keys pass a join with the stored keys, without a shuffle.
    passed = newest._jdf.queryExecution().optimizedPlan().children().head()
    assert "LeftAnti" in passed.toString() and "Aggregate" not in passed.toString()
