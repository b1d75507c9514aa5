"""Summaries that follow the contributions that changed, against summaries made anew."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, compare_with_sql, spark_rows
from pyspark.sql import functions as F

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.operators.pension import summaries
from benefitlake.operators.pension.partial_sums import first_recent_month
from benefitlake.plans import standing_summaries as standing
from benefitlake.plans.incremental import IncrementalLoads
from benefitlake.plans.nightly import load_night


@pytest.mark.parametrize(
    "job, sql",
    [
        (standing.member_summary_update, summaries.MEMBER_SUMMARY_UPDATE_SQL),
        (standing.employer_analytics_update, summaries.EMPLOYER_ANALYTICS_UPDATE_SQL),
    ],
)
def test_updated_summaries_match_reference_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


def _same_as_made_anew(loads, as_of):
    warehouse, employers = loads.warehouse, loads.raw.employers
    contributions = warehouse.read(standing.CONTRIBUTIONS)
    updated = standing.update_member_summary(warehouse, as_of, RUN_TS)
    anew = summaries.member_contribution_summary(contributions, as_of, RUN_TS)
    assert [(f.name, f.dataType) for f in updated.schema] == [(f.name, f.dataType) for f in anew.schema]
    assert_same_rows(spark_rows(updated), spark_rows(anew))
    analytics = standing.update_employer_analytics(warehouse, employers, RUN_TS)
    assert_same_rows(spark_rows(analytics), spark_rows(summaries.employer_contribution_analytics(contributions, employers, RUN_TS)))


def test_small_night_writes_only_whom_it_concerns(spark, sf0001):
    loads = IncrementalLoads(spark, sf0001)
    loads.contributions()
    warehouse, table = loads.warehouse, standing.CONTRIBUTIONS
    _same_as_made_anew(loads, AS_OF)

    # One person's rows go to an unknown person, an employer's amounts turn NULL, and new rows arrive without ids or a period.
    rows = warehouse.read(table)
    person, employer = rows.agg(F.min("cpr_number"), F.max("cvr_number")).first()
    moved = rows.where(F.col("cpr_number") == person).withColumns({"cpr_number": F.lit("unknown"), "member_name": F.lit(None).cast("string")})
    emptied = rows.where((F.col("cvr_number") == employer) & (F.col("cpr_number") != person)).limit(3)
    emptied = emptied.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in ("total_amount", "employer_amount", "is_late", "days_late")})
    first = rows.orderBy("contribution_id").limit(2)
    added = first.withColumns({
        "contribution_id": F.concat(F.lit("new-"), F.col("contribution_id").cast("string")).cast(rows.schema["contribution_id"].dataType)
        if rows.schema["contribution_id"].dataType.typeName() == "string" else -F.col("contribution_id"),
        "cpr_number": F.lit(None).cast("string"), "cvr_number": F.lit(None).cast(rows.schema["cvr_number"].dataType),
        "contribution_period": F.lit(None).cast("string"),
    })
    warehouse.upsert(moved.unionByName(emptied).unionByName(added), table, "contribution_id")
    old = {t: warehouse.state(t).folders for t in (standing.MEMBER_PERIODS, standing.MEMBER_SUMMARY)}
    _same_as_made_anew(loads, AS_OF)
    for name, folders in old.items():
        now = warehouse.state(name)
        assert now.folders[:1] == folders and len(now.layers) == 2 and now.layers[1].rows * 10 < now.layers[0].rows
    assert warehouse.read(standing.MEMBER_SUMMARY).where(F.col("cpr_number") == person).isEmpty()

    # Nothing new: nothing is written. A later day moves the recent months.
    summary = warehouse.state(standing.MEMBER_SUMMARY)
    _same_as_made_anew(loads, AS_OF)
    assert warehouse.state(standing.MEMBER_SUMMARY) == summary
    _same_as_made_anew(loads, AS_OF - dt.timedelta(days=70))

    # Contributions replaced as a whole leave no changes to follow.
    warehouse.replace(warehouse.read(table).where(F.col("cpr_number") > person).limit(500), table, "contribution_id")
    _same_as_made_anew(loads, AS_OF)


def test_first_recent_month():
    for day, month in [("2025-01-15", "2024-08-01"), ("2025-01-01", "2024-07-01"), ("2024-08-31", "2024-03-01"), ("2024-12-31", "2024-07-01")]:
        assert first_recent_month(dt.date.fromisoformat(day)) == dt.date.fromisoformat(month)


def test_summaries_are_rebuilt_after_a_large_night_only(spark, sf0001):
    loads = IncrementalLoads(spark, sf0001)
    warehouse = loads.warehouse
    sizes = {name: rows for name, _, rows in load_night(loads)}
    assert not warehouse.exists(standing.MEMBER_PERIODS) and not warehouse.exists(standing.EMPLOYER_PERIODS)
    contributions = warehouse.read(standing.CONTRIBUTIONS)
    anew = {
        standing.MEMBER_SUMMARY: summaries.member_contribution_summary(contributions, AS_OF, RUN_TS),
        standing.BUILT["employer_contribution_analytics"]: summaries.employer_contribution_analytics(contributions, loads.raw.employers, RUN_TS),
    }
    for name, expected in anew.items():
        assert warehouse.read(name).dtypes == expected.dtypes
        assert_same_rows(spark_rows(warehouse.read(name)), spark_rows(expected))
    # A night without contributions stores the sums, which later nights follow.
    assert {name: rows for name, _, rows in load_night(loads)} == sizes
    assert warehouse.exists(standing.MEMBER_PERIODS)
    _same_as_made_anew(loads, AS_OF)
