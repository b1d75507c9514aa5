"""Governance, log analytics, pension analytics and layouts against reference SQL or brute force."""

from __future__ import annotations

import json
import math

import pytest
from conftest import compare_with_sql, duck_rows, duckdb_connection, spark_rows

from benefitlake.operators.governance import publish as publish_sql
from benefitlake.operators.housing import payments as payments_sql
from benefitlake.operators.monitoring import lineage as lineage_sql
from benefitlake.operators.monitoring import logs as logs_sql
from benefitlake.operators.overview import member_overview as overview_sql
from benefitlake.operators.pension import analytics as analytics_sql
from benefitlake.operators.pension import contributions as contrib_sql
from benefitlake.operators.pension import members as member_sql
from benefitlake.plans import reports

ORDERED = {
    "task_run_history",
    "run_intervals",
    "daily_credit_usage",
    "failed_test_queries",
    "query_performance",
    "failed_tasks",
    "credit_quota_alerts",
    "sensitive_access_log",
    "contribution_trends",
    "employer_monthly_compliance",
    "task_dependents",
    "project_run_history",
}

CASES = [
    ("task_run_history", logs_sql.TASK_RUN_HISTORY_SQL),
    ("run_intervals", logs_sql.RUN_INTERVALS_SQL),
    ("project_run_history", logs_sql.PROJECT_RUN_HISTORY_SQL),
    ("daily_credit_usage", logs_sql.DAILY_CREDIT_USAGE_SQL),
    ("failed_test_queries", logs_sql.FAILED_TEST_QUERIES_SQL),
    ("query_performance", logs_sql.QUERY_PERFORMANCE_SQL),
    ("failed_tasks", logs_sql.FAILED_TASKS_SQL),
    ("credit_quota_alerts", logs_sql.CREDIT_QUOTA_ALERTS_SQL),
    ("task_dependents", lineage_sql.TASK_DEPENDENTS_SQL),
    ("sensitive_access_log", publish_sql.SENSITIVE_ACCESS_LOG_SQL),
    ("masked_members", publish_sql.MASKED_MEMBERS_SQL),
    ("masked_contributions", publish_sql.MASKED_CONTRIBUTIONS_SQL),
    ("masked_income_verification", publish_sql.MASKED_INCOME_VERIFICATION_SQL),
    ("row_access_filter", publish_sql.ROW_ACCESS_FILTER_SQL),
    ("classified_members_write", member_sql.MEMBERS_CLEAN_SQL),
    ("employer_member_summary", analytics_sql.EMPLOYER_MEMBER_SUMMARY_SQL),
    ("industry_benchmark", analytics_sql.INDUSTRY_BENCHMARK_SQL),
    ("contribution_trends", analytics_sql.CONTRIBUTION_TRENDS_SQL),
    ("employer_monthly_compliance", analytics_sql.EMPLOYER_MONTHLY_COMPLIANCE_SQL),
    ("member_overview", overview_sql.MEMBER_OVERVIEW_SQL),
    ("member_contribution_gaps", analytics_sql.MEMBER_CONTRIBUTION_GAPS_SQL),
    ("benefit_overpayment_check", payments_sql.BENEFIT_OVERPAYMENT_CHECK_SQL),
    ("contributions_layout_write", contrib_sql.CONTRIBUTIONS_ENRICHED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_job(spark, sf001, name, sql):
    compare_with_sql(getattr(reports, name)(spark, sf001), sf001, sql, ordered=name in ORDERED)


def test_masks_for_every_role(spark, sf0001):
    from benefitlake.operators.governance.publish import masked
    from benefitlake.operators.pension.members import members_clean
    from benefitlake.sources.raw import read_raw

    members = members_clean(read_raw(spark, sf0001, "members")).withColumn("k", row_key())
    rows = {r["k"]: r for r in members.select("k", "cpr_number", "street_address").collect()}
    for role in ("admin", "compliance_officer", "data_engineer", "analyst", "auditor"):
        out = masked(members, {"cpr_number": "cpr", "street_address": "address"}, role)
        for r in out.select("k", "cpr_number", "street_address").collect():
            original = rows[r["k"]]
            if role in ("admin", "compliance_officer"):
                assert (r["cpr_number"], r["street_address"]) == (original["cpr_number"], original["street_address"])
            elif role == "data_engineer":
                expected = None if original["cpr_number"] is None else original["cpr_number"][:6] + "-****"
                assert r["cpr_number"] == expected and r["street_address"] == "***MASKED***"
            else:
                assert r["cpr_number"] == "******-****" and r["street_address"] == "***MASKED***"


def row_key():
    from pyspark.sql import functions as F

    return F.xxhash64(*[F.col(c) for c in ("cpr_number", "first_name", "last_name", "last_updated", "street_address")])


def test_classification_labels_survive_write(spark, sf0001):
    df = reports.classified_members_write(spark, sf0001)
    for field in df.schema.fields:
        assert set(field.metadata) >= {"data_classification", "data_domain", "cost_center", "data_owner"}
        assert field.metadata["data_domain"] == "PENSION"
    pii = {f.name for f in df.schema.fields if f.metadata["data_classification"] == "PII"}
    assert {"cpr_number", "first_name", "last_name", "full_name", "birth_date", "street_address"} <= pii


def test_approx_members_within_five_percent(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in spark_rows(reports.approx_members_per_employer(spark, sf001))}
    exact = duck_rows(
        duckdb_connection(sf001),
        "SELECT cvr_number, count(*), count(DISTINCT cpr_number) FROM contributions "
        "WHERE cvr_number IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for cvr, n, members in exact:
        rows, estimate = got[cvr]
        assert rows == n
        assert (estimate == 0) if members == 0 else abs(estimate - members) <= 0.05 * members


def test_days_late_quantiles_ranks(spark, sf001):
    from benefitlake.plans.build import WarehouseBuild

    got = spark_rows(reports.days_late_quantiles(spark, sf001))
    build = WarehouseBuild(spark, sf001, label="quantile-check")
    late = (
        build.contributions_due_date.filter("is_late AND cvr_number IS NOT NULL")
        .select("cvr_number", "days_late")
        .collect()
    )
    by_employer: dict[str, list[int]] = {}
    for cvr, days in late:
        by_employer.setdefault(cvr, []).append(days)
    assert len(got) == len(by_employer)
    for cvr, n, p50, p90 in got:
        values = sorted(by_employer[cvr])
        assert n == len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} not a days_late value of {cvr}"
            assert min(abs(r - target) for r in ranks) <= slack


def test_subject_access_export_matches_brute_force(spark, sf0001):
    import pyarrow.parquet as pq

    got = [(c, t, json.loads(r)) for c, t, r in spark_rows(reports.subject_access_export(spark, sf0001))]
    members = pq.read_table(f"{sf0001}/members.parquet").to_pylist()
    requested = set(sorted({m["cpr_number"] for m in members if m["cpr_number"] is not None})[:100])
    expected_counts: dict[tuple[str, str], int] = {}
    for table in ("members", "contributions", "employments", "applications", "tax_income"):
        for row in pq.read_table(f"{sf0001}/{table}.parquet").to_pylist():
            if row["cpr_number"] in requested:
                expected_counts[(row["cpr_number"], table)] = expected_counts.get((row["cpr_number"], table), 0) + 1
    apps = pq.read_table(f"{sf0001}/applications.parquet").to_pylist()
    owners: dict[int, set[str]] = {}
    for a in apps:
        if a["cpr_number"] in requested:
            owners.setdefault(a["application_id"], set()).add(a["cpr_number"])
    for p in pq.read_table(f"{sf0001}/payments.parquet").to_pylist():
        for cpr in owners.get(p["application_id"], ()):
            expected_counts[(cpr, "payments")] = expected_counts.get((cpr, "payments"), 0) + 1
    got_counts: dict[tuple[str, str], int] = {}
    for cpr, table, record in got:
        got_counts[(cpr, table)] = got_counts.get((cpr, table), 0) + 1
        if table != "payments":
            assert record["cpr_number"] == cpr
    assert got_counts == expected_counts
    sample = next(r for _, t, r in got if t == "contributions")
    assert set(sample) == {
        "contribution_id", "cpr_number", "cvr_number", "contribution_period", "employer_amount",
        "employee_amount", "total_amount", "payment_date", "is_late", "created_at", "contribution_date",
        "hours_worked",
    }


def test_contributions_preview(spark, sf0001):
    preview = reports.contributions_preview(spark, sf0001)
    rows = spark_rows(preview)
    assert len(rows) == 10
    table = spark_rows(spark.read.parquet(f"{sf0001}/contributions.parquet"))
    for row in set(rows):
        assert rows.count(row) <= table.count(row)


def test_layout_prunes_periods(spark, sf0001):
    from benefitlake.plans.build import WarehouseBuild
    from benefitlake.plans.layout import read_period, write_layouts

    build = WarehouseBuild(spark, sf0001, label="layout-check")
    write_layouts(build)
    one = read_period(build, "2020-02")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "period_partition" in plan
    assert one.count() == build.contributions_enriched.filter("contribution_period = '2020-02'").count()


def test_subject_access_export_takes_a_request_list(spark, sf0001):
    wanted = sorted({r[0] for r in spark.read.parquet(f"{sf0001}/members.parquet").select("cpr_number").collect() if r[0]})[-3:]
    listed = spark_rows(reports.subject_access_export(spark, sf0001, requests=[*wanted, "unknown"]))
    table = spark.createDataFrame([(w,) for w in wanted * 2], "cpr_number string")
    assert {row[0] for row in listed} == set(wanted)
    assert sorted(spark_rows(reports.subject_access_export(spark, sf0001, table))) == sorted(listed)


def test_reports_read_a_standing_warehouse(spark, sf0001, monkeypatch):
    from benefitlake.plans.incremental import IncrementalLoads
    from benefitlake.session import new_warehouse_root

    root = new_warehouse_root(spark, "test-standing")
    first = spark_rows(reports.contribution_trends(spark, sf0001, warehouse=root))

    def no_load(*_):
        raise AssertionError("a report started a load")

    for step in ("members_run", "contributions_run", "applications_run"):
        monkeypatch.setattr(IncrementalLoads, step, no_load)
    assert spark_rows(reports.contribution_trends(spark, sf0001, warehouse=root)) == first
    assert reports.employer_monthly_compliance(spark, sf0001, warehouse=root).count() > 0


def test_log_reports_take_their_parameters(spark, sf0001):
    assert reports.run_intervals(spark, sf0001, unit="minute", limit=3).count() == 3
    marks = reports.credit_quota_alerts(spark, sf0001, quota=1)
    assert marks.count() == reports.credit_quota_alerts(spark, sf0001).count()
    root = spark.read.parquet(f"{sf0001}/lineage.parquet").where("target_product_id LIKE 'dp%'").first()["target_product_id"]
    assert reports.task_dependents(spark, sf0001, root=root).where("depth = 0").first()[0] == root
