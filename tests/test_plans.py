"""Physical plans: pushed filters, pruned columns, no Python evaluation, no pair explosion."""

from __future__ import annotations

import pytest

from benefitlake.plans import jobs, quality, reports
from benefitlake.plans.build import WarehouseBuild
from benefitlake.plans.incremental import newer_than
from benefitlake.session import HASH_JOIN_LIMIT
from benefitlake.sources.raw import read_raw

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.member_contribution_summary,
        jobs.employer_contribution_analytics,
        jobs.housing_benefits_summary,
        jobs.income_verification,
        jobs.member_risk_summary,
        jobs.member_career_summary,
        jobs.income_match,
        quality.quality_report,
        reports.member_overview,
        reports.employer_member_summary,
        reports.task_run_history,
        reports.days_late_quantiles,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_pairs(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{op} in plan of {job.__name__}"


def test_high_water_mark_reaches_the_scan(spark, sf0001):
    source = read_raw(spark, sf0001, "contributions")
    text = plan_text(newer_than(source, "created_at", 1_700_000_000_000_000).select("contribution_id"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text
    assert "ReadSchema: struct<contribution_id:bigint,created_at:timestamp>" in text


def test_look_back_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(reports.failed_tasks(spark, sf0001))
    assert "GreaterThanOrEqual(scheduled_time" in text and "EqualTo(state,FAILED)" in text


def test_run_intervals_pick_newest_rows_before_the_shuffle(spark, sf0001):
    text = plan_text(reports.run_intervals(spark, sf0001))
    # The plan is printed from the result down to the scan.
    assert "WindowGroupLimit" in text[text.rindex("Exchange hashpartitioning") :]


def test_summary_reads_only_needed_columns(spark, sf0001):
    build = WarehouseBuild(spark, sf0001, label="plan-columns")
    from benefitlake.operators.pension.summaries import member_contribution_summary

    text = plan_text(member_contribution_summary(build.contributions_enriched))
    read = text[text.index("ReadSchema: struct<") :].split(">")[0]
    assert "employer_name" not in read and "created_at" not in read
    assert "total_amount" in read and "is_late" in read


def test_employer_distinct_counts_avoid_expand(spark, sf0001):
    text = plan_text(jobs.employer_contribution_analytics(spark, sf0001))
    assert "Expand" not in text


def test_aggregation_is_partial_before_the_shuffle(spark, sf0001):
    build = WarehouseBuild(spark, sf0001, label="plan-partial")
    from benefitlake.operators.pension.summaries import member_contribution_summary

    df = member_contribution_summary(build.contributions_enriched)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in text or "mode=Partial" in text or "Partial" in text


def test_member_join_is_not_forced_to_broadcast(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build = WarehouseBuild(spark, sf0001, label="plan-join")
        from benefitlake.operators.pension.contributions import contributions_enriched

        df = contributions_enriched(build.raw.contributions, build.members_clean, build.raw.employers)
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_member_join_sorts_no_contributions(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build = WarehouseBuild(spark, sf0001, label="plan-hash-join")
        from benefitlake.operators.pension.contributions import contributions_enriched

        df = contributions_enriched(build.raw.contributions, build.members_clean, build.raw.employers)
        df.collect()
        final = plan_text(df).split("Initial Plan")[0]
        assert "ShuffledHashJoin" in final and "Sort " not in final and "SortMergeJoin" not in final
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hash_join_limit_of_the_caller_stays(spark, sf0001):
    before = spark.conf.get(HASH_JOIN_LIMIT)
    spark.conf.set(HASH_JOIN_LIMIT, "1m")
    try:
        WarehouseBuild(spark, sf0001, label="plan-limit")
        assert spark.conf.get(HASH_JOIN_LIMIT) == "1m"
    finally:
        spark.conf.set(HASH_JOIN_LIMIT, before)


def test_layout_keeps_exact_period_text(spark, sf0001):
    df = reports.contributions_layout_write(spark, sf0001)
    stored = {r[0] for r in read_raw(spark, sf0001, "contributions").select("contribution_period").distinct().collect()}
    written = {r[0] for r in df.select("contribution_period").distinct().collect()}
    assert written == stored
    assert df.schema["contribution_period"].dataType.simpleString() == "string"


def test_copies_for_later_months_are_not_shuffled(spark, sf0001):
    text = plan_text(reports.unusual_contributions(spark, sf0001))
    # From the medians down to where a member's counts are passed on to the months after them.
    assert "Exchange" not in text[text.index("percentile(") : text.index("Generate explode")]


def test_unique_numbers_are_counted_as_numbers(spark, sf0001):
    from benefitlake.operators.quality.checks import check_unique

    text = plan_text(check_unique({"contributions": read_raw(spark, sf0001, "contributions")}, [("contributions", "contribution_id")]))
    assert "cast(" not in text[text.rindex("Exchange hashpartitioning") :]


def test_payment_records_read_the_contributions_once(spark, sf0001):
    from benefitlake.operators.pension.track_record import late_payment_features

    assert plan_text(late_payment_features(read_raw(spark, sf0001, "contributions"))).count("FileScan") <= 1


def test_only_rows_that_share_a_key_are_shuffled_to_keep_one(spark):
    from benefitlake.sources.tables import by_sharing, latest_of_shared, latest_per_key

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, None)], "id long, name string")
    alone, shared = by_sharing(rows, "id")
    assert "Exchange hashpartitioning" not in plan_text(alone)
    assert sorted(r.id for r in alone.collect()) == [1, 3] and shared.count() == 4
    assert set(latest_of_shared(rows, "id", ["name"]).collect()) == set(latest_per_key(rows, "id", ["name"]).collect())
