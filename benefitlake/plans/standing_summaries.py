"""Pension summaries of a standing warehouse, brought up to date from what changed.

Sums per member and period, per employer and period, and per employer and member
are stored. Each of these tables, and each summary, notes the layers of the table
it was made from. An update asks that table for its changes since, adds the new
rows, takes off the replaced ones, and writes only the members and employers
concerned. A job that dies in between leaves each table with its own note, so the
next update takes up the rest. If the changes can't be told, because a table was
replaced as a whole, the sums are made anew.

``processed_at`` says when a row was last computed, so it stays as it is on rows
that a night leaves alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.functions.dates import lit_date, period_start
from benefitlake.operators.pension import partial_sums as sums
from benefitlake.operators.pension.summaries import member_contribution_summary, with_head_counts
from benefitlake.plans.build import TABLES as BUILT
from benefitlake.plans.incremental import TABLES, IncrementalLoads
from benefitlake.sources.tables import DELETED, Warehouse, rows_with_keys

CONTRIBUTIONS = TABLES["contributions"]
MEMBER_SUMMARY = BUILT["member_contribution_summary"]
MEMBER_PERIODS = "pension_gold/member_period_sums"
EMPLOYER_PERIODS = "pension_gold/employer_period_sums"
EMPLOYER_MEMBERS = "pension_gold/employer_member_sums"
EMPLOYER_TOTALS = "pension_gold/employer_totals"


def update_sums(warehouse: Warehouse, table: str, grain: list[str]) -> None:
    """Bring the contribution sums per ``grain`` up to date. Only sums that changed are written."""
    key = sums.ROW_KEY
    basis, stored = {"layers": warehouse.state(CONTRIBUTIONS).folders}, warehouse.state(table)
    if stored and stored.basis == basis:
        return
    # Sums looked up by another key are of an older form.
    changes = warehouse.changes(CONTRIBUTIONS, stored.basis["layers"]) if stored and stored.key == key else None
    if changes is None:
        warehouse.replace(sums.contribution_sums(warehouse.read(CONTRIBUTIONS), None, grain), table, key, basis)
        return
    came, went = changes
    # Most nights replace nothing, which the ids alone tell.
    replaced = None if went.select("contribution_id").isEmpty() else went
    change = sums.without_zeros(sums.contribution_sums(came, replaced, grain), grain).persist()
    try:
        concerned = rows_with_keys(warehouse.read(table), change, key)
        batch = sums.added_up([concerned, change], grain).withColumn(DELETED, F.col("n") == 0)
        warehouse.upsert(batch, table, key, basis=basis)
    finally:
        change.unpersist()


def _replace_concerned(
    warehouse: Warehouse, rows: DataFrame, concerned: DataFrame, left: DataFrame, table: str, key: str, basis: dict
) -> None:
    """Write the rows of the keys ``concerned``; keys that the sums ``left`` no longer hold are deleted."""
    gone = rows_with_keys(concerned, left, key, "left_anti").withColumn(DELETED, F.lit(True))
    warehouse.upsert(rows.withColumn(DELETED, F.lit(False)).unionByName(gone, allowMissingColumns=True), table, key, basis=basis)


def update_member_summary(warehouse: Warehouse, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The member contribution summary after the contributions loaded so far."""
    update_sums(warehouse, MEMBER_PERIODS, sums.MEMBER_PERIODS)
    recent = sums.first_recent_month(as_of)
    basis = {"layers": warehouse.state(MEMBER_PERIODS).folders, "recent_from": recent.isoformat()}
    stored, periods = warehouse.state(MEMBER_SUMMARY), warehouse.read(MEMBER_PERIODS)
    before = stored.basis if stored else None
    if before == basis:
        return warehouse.read(MEMBER_SUMMARY)
    concerned = periods.select("cpr_number").limit(0)
    if before and before["layers"] != basis["layers"]:
        changes = warehouse.changes(MEMBER_PERIODS, before["layers"])
        before, concerned = (before, changes[0].select("cpr_number")) if changes else (None, None)
    if before is None:
        return warehouse.replace(sums.member_summary(periods, as_of, run_ts), MEMBER_SUMMARY, "cpr_number", basis)
    if before["recent_from"] != basis["recent_from"]:
        # Months that the recent value gains or loses concern everyone who paid in them.
        first, last = sorted((dt.date.fromisoformat(before["recent_from"]), recent))
        start = period_start(F.col("contribution_period"))
        concerned = concerned.unionAll(periods.where((start >= lit_date(first)) & (start < lit_date(last))).select("cpr_number"))
    concerned = concerned.distinct()
    rows = sums.member_summary(rows_with_keys(periods, concerned, "cpr_number"), as_of, run_ts)
    _replace_concerned(warehouse, rows, concerned, periods, MEMBER_SUMMARY, "cpr_number", basis)
    return warehouse.read(MEMBER_SUMMARY)


def update_employer_analytics(warehouse: Warehouse, employers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The employer analytics after the contributions loaded so far.

    Head counts may change without a contribution, so they are joined to the employers' stored totals each time.
    """
    # Totals follow the periods, so the members must be up to date before them.
    update_sums(warehouse, EMPLOYER_MEMBERS, sums.EMPLOYER_MEMBERS)
    update_sums(warehouse, EMPLOYER_PERIODS, sums.EMPLOYER_PERIODS)
    basis, stored = {"layers": warehouse.state(EMPLOYER_PERIODS).folders}, warehouse.state(EMPLOYER_TOTALS)
    periods, members = warehouse.read(EMPLOYER_PERIODS), warehouse.read(EMPLOYER_MEMBERS)
    if not stored or stored.basis != basis:
        changes = warehouse.changes(EMPLOYER_PERIODS, stored.basis["layers"]) if stored else None
        if changes is None:
            warehouse.replace(sums.employer_totals(periods, members), EMPLOYER_TOTALS, "cvr_number", basis)
        else:
            concerned = changes[0].select("cvr_number").distinct()
            rows = sums.employer_totals(*[rows_with_keys(t, concerned, "cvr_number") for t in (periods, members)])
            _replace_concerned(warehouse, rows, concerned, periods, EMPLOYER_TOTALS, "cvr_number", basis)
    analytics = with_head_counts(warehouse.read(EMPLOYER_TOTALS), employers, run_ts)
    return warehouse.replace(analytics, BUILT["employer_contribution_analytics"])


def rebuild_summaries(warehouse: Warehouse, employers: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Both pension summaries from all contributions, without storing sums.

    Cheaper than an update once most members and employers have new contributions.
    The next update takes up the stored sums where they stand, or makes them.
    """
    contributions = warehouse.read(CONTRIBUTIONS)
    members = warehouse.replace(member_contribution_summary(contributions, as_of, run_ts), MEMBER_SUMMARY, "cpr_number")
    parts = [sums.contribution_sums(contributions, None, grain) for grain in (sums.EMPLOYER_PERIODS, sums.EMPLOYER_MEMBERS)]
    analytics = with_head_counts(sums.employer_totals(*parts), employers, run_ts)
    return members, warehouse.replace(analytics, BUILT["employer_contribution_analytics"])


def member_summary_update(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """The member summary after a first load up to the cutoff and an update by the contributions since."""
    loads = IncrementalLoads(spark, raw_dir, label="member_summary_update", **run).as_loaded()
    for _ in loads.contribution_nights():
        summary = update_member_summary(loads.warehouse, loads.as_of, loads.run_ts)
    return summary


def employer_analytics_update(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """The employer analytics after a first load up to the cutoff and an update by the contributions since."""
    loads = IncrementalLoads(spark, raw_dir, label="employer_analytics_update", **run).as_loaded()
    for _ in loads.contribution_nights():
        analytics = update_employer_analytics(loads.warehouse, loads.raw.employers, loads.run_ts)
    return analytics
