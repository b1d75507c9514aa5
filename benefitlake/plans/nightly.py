"""Nightly loads that continue a standing warehouse and report what they did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.functions.dates import lit_instant
from benefitlake.operators.housing.payments import housing_benefits_summary
from benefitlake.operators.income.verification import income_verification
from benefitlake.plans.build import TABLES as BUILT
from benefitlake.plans.incremental import TABLES, IncrementalLoads, high_water_mark, newer_than
from benefitlake.plans.standing_summaries import rebuild_summaries, update_employer_analytics, update_member_summary

CUTOFFS = (dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
VERSIONS = {"members": "last_updated", "contributions": "created_at", "applications": "last_updated"}
# A night that brings more than one in so many contributions concerns a large part of the members.
REBUILD_AT = 200
REPORT = "run int, table_name string, new_rows bigint, row_count bigint"


def load_night(loads: IncrementalLoads, before: dt.datetime | None = None) -> list[tuple[str, int | None, int]]:
    """Load what is newer than the last completed load, then bring the summaries up to date.

    After a night with few contributions the pension summaries follow those that changed;
    after any other they are rebuilt, as the other summaries always are.
    Returns each table's name, the source rows taken (None for a summary) and its
    size. ``before`` hides source rows from that instant on. A load that failed
    left its mark where it was, so the next night takes its rows again.
    """
    warehouse, report = loads.warehouse, []
    runs = {"members": loads.members_run, "contributions": loads.contributions_run, "applications": loads.applications_run}
    for name, run in runs.items():
        source, table = getattr(loads.raw, name), TABLES[name]
        if before is not None:
            source = source.where(F.col(VERSIONS[name]) < lit_instant(before))
        taken = newer_than(source, VERSIONS[name], high_water_mark(warehouse, table)).count()
        if taken or not warehouse.exists(table):
            run(source)
        report.append((table.rsplit("/", 1)[1], taken, warehouse.read(table).count()))

    _, taken, stored = next(row for row in report if row[0] == "contributions_enriched")
    if taken * REBUILD_AT > stored:
        members, employers = rebuild_summaries(warehouse, loads.raw.employers, loads.as_of, loads.run_ts)
    else:
        members = update_member_summary(warehouse, loads.as_of, loads.run_ts)
        employers = update_employer_analytics(warehouse, loads.raw.employers, loads.run_ts)
    report += [("member_contribution_summary", None, members.count()), ("employer_contribution_analytics", None, employers.count())]
    applications = warehouse.read(TABLES["applications"])
    summaries = {
        "housing_benefits_summary": housing_benefits_summary(applications, loads.raw.payments, loads.run_ts),
        "income_verification": income_verification(applications, loads.raw.tax_income, loads.run_ts),
    }
    for name, summary in summaries.items():
        report.append((name, None, warehouse.overwrite_counted(summary, BUILT[name])[1]))
    return report


def nightly_update(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """One nightly load into the warehouse folder given as ``warehouse``; one row per table."""
    report = load_night(IncrementalLoads(spark, raw_dir, label="nightly_update", **run))
    return spark.createDataFrame([(1, *row) for row in report], REPORT)


def nightly_load(spark: SparkSession, raw_dir: str, cutoffs: tuple[dt.datetime, ...] = CUTOFFS, **run) -> DataFrame:
    """Catch up night by night: a load up to each cutoff, then one of everything; one row per run and table."""
    loads = IncrementalLoads(spark, raw_dir, label="nightly_load", **run)
    nights = [(night, *row) for night, before in enumerate([*cutoffs, None], 1) for row in load_night(loads, before)]
    return spark.createDataFrame(nights, REPORT)
