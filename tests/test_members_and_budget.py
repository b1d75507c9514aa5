"""Payers, coverage, fraud signals, the budget forecast and nightly loads."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from conftest import compare_with_sql
from pyspark.sql import functions as F

from benefitlake.operators.housing.signals import APPLICATION_FRAUD_SIGNALS_SQL
from benefitlake.operators.pension import behaviour, coverage
from benefitlake.plans import nightly, reports
from benefitlake.plans.incremental import IncrementalLoads
from benefitlake.session import new_warehouse_root
from benefitlake.sources.raw import read_raw

CASES = [
    ("unusual_contributions", behaviour.UNUSUAL_CONTRIBUTIONS_SQL),
    ("member_demographics", coverage.MEMBER_DEMOGRAPHICS_SQL),
    ("employment_reconciliation", coverage.EMPLOYMENT_RECONCILIATION_SQL),
    ("application_fraud_signals", APPLICATION_FRAUD_SIGNALS_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert compare_with_sql(getattr(reports, name)(spark, sf001), sf001, sql, ordered=name == "application_fraud_signals")


def test_only_more_than_half_off_is_unusual(spark):
    columns = "contribution_id long, cpr_number string, cvr_number string, contribution_period string, total_amount decimal(18,2), is_late boolean, created_at timestamp"
    amounts = ["180", "180", "180", "90", "270", "89.99", "270.01"]
    months = ["2023-01", "2023-02", "2023-03", *["2023-04"] * 4]
    stamp = dt.datetime(2023, 5, 1)
    rows = [(i, "a", "e", m, Decimal(x), False, stamp) for i, (m, x) in enumerate(zip(months, amounts))]
    found = behaviour.unusual_contributions(spark.createDataFrame(rows + rows[-1:], columns)).collect()
    assert {(r.contribution_id, r.predecessors, r.usual_amount) for r in found} == {(5, 3, 180.0), (6, 3, 180.0)}


def test_payment_patterns_separate_members_and_repeat(spark, sf001):
    compare_with_sql(behaviour.payment_shares(read_raw(spark, sf001, "contributions")), sf001, behaviour.PAYMENT_SHARES_SQL)
    first, again = (reports.payment_patterns(spark, sf001).toPandas().sort_values("cpr_number", ignore_index=True) for _ in range(2))
    assert first.equals(again)
    shares = first[behaviour.SHARES].to_numpy()
    shares = shares / shares.std(axis=0)
    groups, member = np.unique(first["pattern"], return_inverse=True)
    means = np.array([shares[member == g].mean(axis=0) for g in range(len(groups))])
    distance = ((shares[:, None] - means) ** 2).sum(axis=2)
    assert len(groups) <= 5 and (distance.argmin(axis=1) == member).mean() >= 0.98
    assert distance[np.arange(len(member)), member].sum() <= 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_no_contributions_make_no_patterns(spark, sf001):
    shares = behaviour.payment_shares(read_raw(spark, sf001, "contributions").limit(0))
    assert behaviour.payment_patterns(shares).collect() == []


def test_forecast_is_near_the_months_paid(spark, sf001):
    rows = reports.benefit_budget_forecast(spark, sf001).collect()
    assert [r.month for r in rows] == [dt.date(2024, m, 1) for m in range(1, 13)]
    past = read_raw(spark, sf001, "payments").where(F.year("payment_date") == 2023).agg(F.sum("actual_amount")).first()[0]
    actual = [float(r.actual_amount or 0) for r in rows]
    missed = sum(abs(r.forecast_amount - a) for r, a in zip(rows, actual))
    assert missed <= 1.2 * sum(abs(float(past) / 12 - a) for a in actual)


def test_nightly_loads_continue_one_warehouse(spark, sf001):
    root = new_warehouse_root(spark, "test-nightly")
    nights = nightly.nightly_load(spark, sf001, warehouse=root).collect()
    assert len(nights) == 21
    members = [r for r in nights if r.table_name == "members_clean"]
    stored = read_raw(spark, sf001, "members")
    assert sum(r.new_rows for r in members) == stored.count()
    assert members[-1].row_count == stored.select("cpr_number").distinct().count()
    again = {r.table_name: r for r in nightly.nightly_update(spark, sf001, warehouse=root).collect()}
    for night in nights[-7:]:
        assert again[night.table_name].row_count == night.row_count
        assert again[night.table_name].new_rows == (None if night.new_rows is None else 0)
    # The whole history loaded night by night ends like one load of everything.
    whole = IncrementalLoads(spark, sf001)
    assert whole.contributions().count() == again["contributions_enriched"].row_count
