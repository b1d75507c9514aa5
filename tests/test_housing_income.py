"""Housing, income and incremental builds against their reference SQL on sf0.01."""

from __future__ import annotations

from conftest import compare_with_sql

from benefitlake.operators.housing import applications as app_sql
from benefitlake.operators.housing import payments as pay_sql
from benefitlake.operators.income import verification as income_sql
from benefitlake.operators.pension import contributions as contrib_sql
from benefitlake.operators.pension import members as member_sql
from benefitlake.plans import jobs


def test_applications_enriched(spark, sf001):
    compare_with_sql(jobs.applications_enriched(spark, sf001), sf001, app_sql.APPLICATIONS_ENRICHED_SQL)


def test_housing_benefits_summary(spark, sf001):
    compare_with_sql(jobs.housing_benefits_summary(spark, sf001), sf001, pay_sql.HOUSING_BENEFITS_SUMMARY_SQL)


def test_income_verification(spark, sf001):
    compare_with_sql(jobs.income_verification(spark, sf001), sf001, income_sql.INCOME_VERIFICATION_SQL)


def test_payment_totals(spark, sf001):
    compare_with_sql(jobs.payment_totals(spark, sf001), sf001, pay_sql.PAYMENT_TOTALS_SQL)


def test_members_incremental(spark, sf001):
    compare_with_sql(jobs.members_incremental(spark, sf001), sf001, member_sql.MEMBERS_INCREMENTAL_SQL)


def test_upsert_new_columns(spark, sf001):
    compare_with_sql(jobs.upsert_new_columns(spark, sf001), sf001, member_sql.UPSERT_NEW_COLUMNS_SQL)


def test_contributions_incremental(spark, sf001):
    compare_with_sql(jobs.contributions_incremental(spark, sf001), sf001, contrib_sql.CONTRIBUTIONS_INCREMENTAL_SQL)


def test_applications_incremental(spark, sf001):
    compare_with_sql(jobs.applications_incremental(spark, sf001), sf001, app_sql.APPLICATIONS_INCREMENTAL_SQL)


def test_application_analytics(spark, sf001):
    compare_with_sql(jobs.application_analytics(spark, sf001), sf001, app_sql.APPLICATION_ANALYTICS_SQL, ordered=True)


def test_member_housing_summary(spark, sf001):
    compare_with_sql(jobs.member_housing_summary(spark, sf001), sf001, pay_sql.MEMBER_HOUSING_SUMMARY_SQL)


def test_income_match(spark, sf001):
    compare_with_sql(jobs.income_match(spark, sf001), sf001, income_sql.INCOME_MATCH_SQL)
