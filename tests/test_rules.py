"""Boundary and NULL cases of the column rules and jobs, on small rows built here.

All person ids, company ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from benefitlake.operators.housing.applications import applications_enriched
from benefitlake.operators.housing.payments import housing_benefits_summary
from benefitlake.operators.income.verification import income_verification
from benefitlake.operators.pension.career import member_career_summary
from benefitlake.operators.pension.contributions import (
    contributions_due_date,
    contributions_employment,
    contributions_enriched,
)
from benefitlake.operators.pension.members import members_clean, members_profiled
from benefitlake.operators.pension.summaries import (
    employer_contribution_analytics,
    member_contribution_summary,
    member_risk_summary,
    risk_category_stats,
)
from benefitlake.operators.quality.checks import check_unique
from benefitlake.operators.quality.profiles import cvr_validation, members_script_checks
from benefitlake.sources import schemas

D = dt.date
UTC = dt.timezone.utc
TS = dt.datetime(2024, 1, 1, tzinfo=UTC)


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def member(cpr, first="Ann", last="Lee", birth=D(1980, 5, 1), **extra):
    base = dict(cpr_number=cpr, first_name=first, last_name=last, birth_date=birth, gender="F",
                civil_status="Single", street_address="Vej 1", postal_code="2100", city="By",
                is_active=True, registration_date=TS, last_updated=TS)
    return {**base, **extra}


def contribution(cid, cpr="010180-1234", cvr="12345674", period="2024-01", total="270.00", late=False,
                 paid=D(2024, 2, 5), er="180.00", ee="90.00", **extra):
    base = dict(contribution_id=cid, cpr_number=cpr, cvr_number=cvr, contribution_period=period,
                employer_amount=None if er is None else Decimal(er), employee_amount=None if ee is None else Decimal(ee),
                total_amount=None if total is None else Decimal(total), payment_date=paid, is_late=late,
                created_at=TS, contribution_date=D(2024, 1, 15), hours_worked=37.0)
    return {**base, **extra}


EMPLOYER = dict(cvr_number="12345674", company_name="Firma", industry_name="Bygge", size_category="Small", num_employees=30)


def test_age_counts_year_boundaries_and_validity(spark):
    rows = [
        member("010160-1234", birth=D(2000, 12, 31)),
        member("0101601234"),
        member("abcdefghij-"),
        member(None),
        member("020260-1234", first=None),
    ]
    out = members_clean(frame(spark, schemas.MEMBERS, rows), as_of=D(2001, 1, 1)).collect()
    assert out[0]["age"] == 1
    assert [r["is_valid_record"] for r in out] == [True, False, True, True, False]
    assert out[4]["full_name"] is None


def test_profile_bands_regions_and_exact_score(spark):
    rows = [
        member("010101-0001", birth=D(2008, 1, 1), postal_code="2100"),
        member("010101-0002", birth=D(1995, 1, 1), postal_code="8000"),
        member("010101-0003", birth=D(1975, 1, 1), postal_code="0800"),
        member("010101-0004", birth=D(1960, 1, 1), postal_code=None, last_name=None, city=None),
        member("010101-0005", birth=None, postal_code=" 2100"),
        member(None),
    ]
    out = members_profiled(frame(spark, schemas.MEMBERS, rows), as_of=D(2025, 1, 15)).collect()
    assert len(out) == 5
    assert [r["age_group"] for r in out] == ["18-29", "30-49", "50-64", "65+", "65+"]
    assert [r["region"] for r in out] == ["Capital Region", "North Denmark", "Unknown", "Unknown", "Unknown"]
    assert out[3]["data_quality_score"] == 0.6
    assert all(r["is_active"] for r in out)


def test_days_late_anomaly_and_variance(spark):
    rows = [
        contribution(1, total="99.99", late=True, paid=D(2024, 2, 12)),
        contribution(2, total="100.00"),
        contribution(3, total="500.00"),
        contribution(4, total="500.01"),
        contribution(5, total=None),
        contribution(6, period="2024-13", late=True),
    ]
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234")]))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER])
    out = contributions_enriched(frame(spark, schemas.CONTRIBUTIONS, rows), members, employers).orderBy("contribution_id").collect()
    assert out[0]["days_late"] == 42
    assert [r["is_anomaly"] for r in out] == [True, False, False, True, False, False]
    assert out[0]["amount_variance"] == Decimal("-170.01")
    assert out[5]["contribution_year"] is None and out[5]["days_late"] is None


def test_due_date_rule(spark):
    rows = [
        contribution(1, paid=D(2024, 2, 11)),
        contribution(2, paid=D(2024, 2, 12)),
        contribution(3, paid=None),
        contribution(4, er=None),
    ]
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234")]))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER])
    out = contributions_due_date(frame(spark, schemas.CONTRIBUTIONS, rows), members, employers).orderBy("contribution_id").collect()
    assert [(r["is_late"], r["days_late"]) for r in out[:3]] == [(False, 0), (True, 1), (False, 0)]
    assert out[3]["total_amount"] is None


@pytest.mark.parametrize(
    "late,rate_band,percent_band",
    [(1, "Low Risk", "Medium Risk"), (2, "Medium Risk", "Medium Risk"), (3, "High Risk", "Medium Risk"), (4, "High Risk", "High Risk")],
)
def test_risk_bands_at_exact_thresholds(spark, late, rate_band, percent_band):
    rows = [contribution(i, late=i < late, paid=D(2024, 3, 1) if i < late else D(2024, 2, 5)) for i in range(20)]
    members_rows = [member("010180-1234")]
    members = members_clean(frame(spark, schemas.MEMBERS, members_rows))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER])
    facts = frame(spark, schemas.CONTRIBUTIONS, rows)
    summary = member_contribution_summary(contributions_enriched(facts, members, employers)).collect()[0]
    assert summary["payment_risk_category"] == rate_band
    risk = member_risk_summary(members, contributions_due_date(facts, members, employers)).collect()[0]
    assert risk["payment_risk_category"] == percent_band
    analytics = employer_contribution_analytics(contributions_enriched(facts, members, employers), employers).collect()[0]
    assert analytics["is_high_risk_employer"] == (late > 3)


def test_avg_days_late_and_recent_window(spark):
    rows = [
        contribution(1, period="2024-01", late=True, paid=D(2024, 2, 12)),
        contribution(2, period="2024-02"),
    ]
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234")]))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER])
    enriched = contributions_enriched(frame(spark, schemas.CONTRIBUTIONS, rows), members, employers)
    summary = member_contribution_summary(enriched, as_of=D(2024, 7, 15)).collect()[0]
    assert summary["avg_days_late"] == 21.0
    assert summary["recent_6m_contributions"] == Decimal("270.00")


def test_idle_member_in_script_summary_and_mean_with_null_total(spark):
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234"), member("020280-2222")]))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER])
    facts = frame(spark, schemas.CONTRIBUTIONS, [contribution(1, er="100.00", ee="0.00")])
    risk = member_risk_summary(members, contributions_due_date(facts, members, employers))
    idle = risk.filter(F.col("cpr_number") == "020280-2222").collect()[0]
    assert (idle["total_contributions"], idle["total_contributed_amount"], idle["payment_risk_category"]) == (0, None, "Low Risk")
    stats = risk_category_stats(risk).collect()[0]
    assert stats["avg_total_contribution"] == Decimal("50.00")


def test_career_summary_latest_employer_and_idle_member(spark):
    members = members_profiled(frame(spark, schemas.MEMBERS, [member("010180-1234"), member("020280-2222")]))
    employers = frame(spark, schemas.EMPLOYERS, [EMPLOYER, dict(EMPLOYER, cvr_number="11111111", company_name="Anden")])
    rows = [contribution(5, cvr="12345674"), contribution(9, cvr="11111111")]
    dated = contributions_employment(frame(spark, schemas.CONTRIBUTIONS, rows), members, employers)
    out = {r["cpr_number"]: r for r in member_career_summary(members, dated).collect()}
    assert out["010180-1234"]["current_employer"] == "Anden"
    idle = out["020280-2222"]
    assert (idle["months_with_contributions"], idle["number_of_employers"], idle["contribution_trend"]) == (0, 0, "Stable")
    assert idle["total_contributions_dkk"] is None


def test_rent_burden_and_benefit_limit(spark):
    apps = [
        dict(application_id=1, cpr_number="010180-1234", application_date=D(2023, 1, 1), status="Approved",
             approval_date=D(2023, 1, 10), annual_income=Decimal("30000"), monthly_rent=Decimal("1000"),
             calculated_benefit=Decimal("800"), last_updated=TS),
        dict(application_id=2, cpr_number="010180-1234", application_date=D(2023, 1, 1), status="Approved",
             annual_income=Decimal("30000"), monthly_rent=Decimal("1000.01"), calculated_benefit=Decimal("800.01"),
             last_updated=TS),
        dict(application_id=3, cpr_number="010180-1234", application_date=D(2023, 1, 1), status=" Approved",
             annual_income=Decimal("0"), monthly_rent=Decimal("1000"), last_updated=TS),
    ]
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234")]))
    enriched = applications_enriched(frame(spark, schemas.APPLICATIONS, apps), members)
    out = enriched.orderBy("application_id").collect()
    assert [r["high_rent_burden"] for r in out] == [False, True, False]
    assert [r["benefit_exceeds_limit"] for r in out] == [False, True, False]
    assert out[0]["processing_days"] == 9 and out[1]["processing_days"] is None
    payments = frame(spark, schemas.PAYMENTS, [
        dict(application_id=1, actual_amount=Decimal("900"), payment_date=D(2023, 2, 1), has_error=False),
        dict(application_id=1, actual_amount=Decimal("1000"), payment_date=D(2023, 3, 1), has_error=None),
    ])
    summary = {r["application_id"]: r for r in housing_benefits_summary(enriched, payments).collect()}
    assert set(summary) == {1, 2}
    assert summary[1]["benefit_utilization_rate"] == pytest.approx(0.95 * 1000 / 800)
    assert summary[2]["months_receiving_benefits"] is None and summary[2]["error_count"] is None


def test_income_statuses_at_thresholds(spark):
    declared = ["104", "105", "110", "120", "121", None]
    apps = [
        dict(application_id=i, cpr_number=f"0101{i:02d}-1234", application_date=D(2023, 5, 1), status="Pending",
             annual_income=None if d is None else Decimal(d), monthly_rent=Decimal("1"), last_updated=TS)
        for i, d in enumerate(declared)
    ]
    tax = [dict(cpr_number=f"0101{i:02d}-1234", tax_year=2023, annual_income=Decimal("100"), tax_paid=Decimal("37"))
           for i in range(len(declared))]
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010100-1234")]))
    enriched = applications_enriched(frame(spark, schemas.APPLICATIONS, apps), members)
    out = income_verification(enriched, frame(spark, schemas.TAX_INCOME, tax)).orderBy("application_id").collect()
    assert [r["verification_status"] for r in out] == [
        "Verified", "Minor Discrepancy", "Major Discrepancy", "Major Discrepancy", "Major Discrepancy", "Major Discrepancy"]
    assert [r["requires_manual_review"] for r in out] == [False, False, False, False, True, False]


def test_duplicate_checks_count_nulls_as_one_key(spark):
    rows = [member("a"), member("a"), member(None), member(None)]
    members = members_clean(frame(spark, schemas.MEMBERS, rows))
    assert members_script_checks(members).collect()[0]["duplicate_ids"] == 2
    violations = check_unique({"members": members}, checks=(("members", "cpr_number"),)).collect()
    assert [(r["key_value"], r["occurrences"]) for r in violations] == [("a", 2)]


def test_cvr_checksum(spark):
    rows = [dict(EMPLOYER), dict(EMPLOYER, cvr_number="12345675"), dict(EMPLOYER, cvr_number="1234567")]
    out = cvr_validation(frame(spark, schemas.EMPLOYERS, rows)).collect()
    assert [(r["format_ok"], r["checksum_ok"]) for r in out] == [(True, True), (True, False), (False, False)]


def test_incremental_mark_is_strict_and_empty_target_loads_all(spark, tmp_path):
    from benefitlake.plans.incremental import incremental_upsert
    from benefitlake.sources.tables import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)
    first = frame(spark, schemas.MEMBERS, [member("010180-1234", last_updated=t1), member("020280-2222", last_updated=t1)])
    derive = members_clean
    incremental_upsert(wh, "m", first, "last_updated", "cpr_number", derive)
    assert wh.read("m").count() == 2
    second = frame(spark, schemas.MEMBERS, [
        member("010180-1234", city="At mark", last_updated=t1),
        member("020280-2222", city="Moved", last_updated=t2),
    ])
    incremental_upsert(wh, "m", second, "last_updated", "cpr_number", derive)
    cities = {r["cpr_number"]: r["city"] for r in wh.read("m").collect()}
    assert cities == {"010180-1234": "By", "020280-2222": "Moved"}


def test_task_history_boundaries_and_short_look_back(spark):
    from benefitlake.operators.monitoring.logs import run_intervals, task_run_history

    run_ts = dt.datetime(2025, 1, 31, tzinfo=UTC)

    def at(minutes, micros=0):
        return run_ts - dt.timedelta(minutes=minutes) + dt.timedelta(microseconds=micros)

    history = frame(spark, schemas.TASK_HISTORY, [
        dict(name="t1", state="SUCCEEDED", database_name="PENSION_DB", query_text="q", scheduled_time=at(5),
             query_start_time=at(5, 900_000), completed_time=at(5, 1_100_000)),
        dict(name="t2", state="FAILED", database_name="PENSION_DB", query_text="q", scheduled_time=at(30),
             query_start_time=at(30), completed_time=None, error_code="1", error_message="boom"),
        dict(name="t3", state="SUCCEEDED", database_name="HOUSING_DB", query_text="q", scheduled_time=at(2)),
    ])
    recent = task_run_history(history, run_ts=run_ts, look_back=dt.timedelta(minutes=10)).collect()
    assert [(r["task_name"], r["duration_seconds"]) for r in recent] == [("t1", 1)]
    week = task_run_history(history, run_ts=run_ts).collect()
    assert [r["task_name"] for r in week] == ["t1", "t2"] and week[1]["duration_seconds"] is None
    log = frame(spark, schemas.TASK_LOG, [
        dict(log_id=1, task_name="a", rows_processed=5, execution_time=at(120)),
        dict(log_id=2, task_name="a", rows_processed=6, execution_time=at(59, 500_000)),
        dict(log_id=3, task_name="a", rows_processed=7, execution_time=at(59, 500_000)),
    ])
    gaps = {r["rows_processed"]: r["since_last_run"] for r in run_intervals(log, unit="minute").collect()}
    assert gaps == {5: None, 6: 61, 7: 0}
    # The oldest row returned still finds its predecessor, which is not returned itself.
    assert [(r["rows_processed"], r["since_last_run"]) for r in run_intervals(log, "minute", 2).collect()] == [(7, 0), (6, 61)]


def test_small_upserts_leave_the_large_layer_alone(spark, tmp_path):
    from benefitlake.sources.tables import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = members_clean(frame(spark, schemas.MEMBERS, [member(f"0101{i:02d}-{j:04d}") for i in range(20) for j in range(20)]))
    wh.upsert(first, "m", "cpr_number")
    base = wh.state("m").layers[0].folder
    for batch in range(3):
        extra = members_clean(frame(spark, schemas.MEMBERS, [member(f"0202{batch:02d}-{j:04d}") for j in range(5)]))
        wh.upsert(extra, "m", "cpr_number")
    moved = [member("010103-0000", city="Moved"), member(None, city="Moved")]
    wh.upsert(members_clean(frame(spark, schemas.MEMBERS, moved)), "m", "cpr_number")
    wh.upsert(members_clean(frame(spark, schemas.MEMBERS, [member(None, city="Back")])), "m", "cpr_number")
    layers = wh.state("m").layers
    # The large layer was never rewritten, and the small ones were merged among themselves.
    assert layers[0].folder == base and 2 <= len(layers) <= 3
    assert base not in str(wh.unused_layers("m")) and wh.unused_layers("m")
    rows = wh.read("m").collect()
    assert len(rows) == 416 == len({r["cpr_number"] for r in rows})
    assert {r["cpr_number"]: r["city"] for r in rows if r["city"] in ("Moved", "Back")} == {"010103-0000": "Moved", None: "Back"}
    wh.upsert(first, "m", "cpr_number")
    assert len(wh.state("m").layers) == 1 and wh.read("m").count() == 416


def test_income_match_never_pairs_null_keys(spark):
    from benefitlake.operators.income.verification import income_match

    apps = frame(spark, schemas.APPLICATIONS, [
        dict(application_id=1, cpr_number="010180-1234", application_date=D(2023, 3, 1), annual_income=Decimal("100"),
             last_updated=TS),
        dict(application_id=2, cpr_number=None, application_date=D(2023, 3, 1), annual_income=Decimal("100"),
             last_updated=TS),
        dict(application_id=3, cpr_number="020280-2222", application_date=D(2023, 3, 1), annual_income=Decimal("150"),
             last_updated=TS),
    ])
    tax = frame(spark, schemas.TAX_INCOME, [
        dict(cpr_number="010180-1234", tax_year=2023, annual_income=Decimal("95")),
        dict(cpr_number=None, tax_year=2023, annual_income=Decimal("100")),
        dict(cpr_number="010180-1234", tax_year=None, annual_income=Decimal("100")),
        dict(cpr_number="020280-2222", tax_year=2023, annual_income=Decimal("0")),
        dict(cpr_number="030380-3333", tax_year=2022, annual_income=Decimal("10")),
    ])
    members = members_clean(frame(spark, schemas.MEMBERS, [member("010180-1234")]))
    rows = income_match(apps, tax, members).collect()
    statuses = sorted((r["cpr_number"] or "", r["tax_year"] or 0, r["income_match_status"]) for r in rows)
    assert statuses == [
        ("", 2023, "No Application Data"),
        ("", 2023, "No SKAT Data"),
        ("010180-1234", 0, "No Application Data"),
        ("010180-1234", 2023, "Match"),
        ("020280-2222", 2023, "Discrepancy"),
        ("030380-3333", 2022, "No Application Data"),
    ]
    assert {r["full_name"] for r in rows if r["cpr_number"] == "010180-1234"} == {"Ann Lee"}


def test_contribution_gaps_skip_malformed_periods(spark):
    from benefitlake.operators.pension.analytics import member_contribution_gaps

    rows = [
        contribution(1, period="2023-11"),
        contribution(2, period="2023-11"),
        contribution(3, period="2024-02"),
        contribution(4, period="2024-03"),
        contribution(5, period="2024-13"),
        contribution(6, period=" 2024-04"),
        contribution(7, cpr=None, period="2024-01"),
        contribution(8, cpr="020280-2222", period="2024-05"),
    ]
    out = {r["cpr_number"]: r for r in member_contribution_gaps(frame(spark, schemas.CONTRIBUTIONS, rows)).collect()}
    assert set(out) == {"010180-1234", "020280-2222"}
    first = out["010180-1234"]
    assert (first["first_period"], first["last_period"]) == (D(2023, 11, 1), D(2024, 3, 1))
    assert (first["months_with_contributions"], first["expected_months"], first["missing_months"]) == (3, 5, 2)
    assert first["longest_gap_months"] == 2
    single = out["020280-2222"]
    assert (single["missing_months"], single["longest_gap_months"]) == (0, 0)


def test_overpayment_sums_payments_per_month(spark):
    from benefitlake.operators.housing.payments import benefit_overpayment_check

    apps = frame(spark, schemas.APPLICATIONS, [
        dict(application_id=1, cpr_number="010180-1234", application_date=D(2023, 1, 1),
             calculated_benefit=Decimal("1000.00"), last_updated=TS),
        dict(application_id=2, cpr_number="020280-2222", application_date=D(2023, 1, 1),
             calculated_benefit=None, last_updated=TS),
    ])
    payments = frame(spark, schemas.PAYMENTS, [
        dict(application_id=1, actual_amount=Decimal("600.00"), payment_date=D(2023, 2, 1)),
        dict(application_id=1, actual_amount=Decimal("600.00"), payment_date=D(2023, 2, 20)),
        dict(application_id=1, actual_amount=Decimal("1000.00"), payment_date=D(2023, 3, 1)),
        dict(application_id=2, actual_amount=Decimal("5000.00"), payment_date=D(2023, 2, 1)),
        dict(application_id=None, actual_amount=Decimal("9999.00"), payment_date=D(2023, 2, 1)),
    ])
    out = benefit_overpayment_check(apps, payments).collect()
    assert [(r["application_id"], r["payment_month"], r["payments"], r["excess"]) for r in out] == [
        (1, D(2023, 2, 1), 2, Decimal("200.00"))
    ]
