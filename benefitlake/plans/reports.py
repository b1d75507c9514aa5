"""Jobs for governed publication, log analytics, pension analytics and layouts.

Each job takes a session and a raw-table folder, like those in
:mod:`benefitlake.plans.jobs`, and returns its result. ``run`` takes the
parameters of the operator or build behind it by name. Reports on incrementally
loaded tables read those of the ``warehouse`` folder that nightly loads keep, if
it is given, and load them into a new folder otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.defaults import MEMBERS_CUTOFF
from benefitlake.functions.dates import lit_instant
from benefitlake.operators.governance import publish
from benefitlake.operators.housing import forecast, lapses, signals
from benefitlake.operators.monitoring import logs
from benefitlake.operators.overview.member_overview import member_overview as overview
from benefitlake.operators.pension import analytics, behaviour, coverage, history
from benefitlake.operators.pension.contributions import ENRICHED_COLUMNS
from benefitlake.plans.build import WarehouseBuild
from benefitlake.plans.incremental import IncrementalLoads, dedupe_employers
from benefitlake.session import ensure_utc, new_warehouse_root
from benefitlake.sources.raw import RawTables
from benefitlake.sources.tables import PERIOD_PARTITION, Warehouse

DEFAULT_READER_ROLE = "analyst"


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    ensure_utc(spark)
    return RawTables(spark, raw_dir)


# ------------------------------------------------------------- governance
def masked_members(spark: SparkSession, raw_dir: str, role: str = DEFAULT_READER_ROLE, **run) -> DataFrame:
    """members_clean with person id and address masked for the reader's role."""
    build = WarehouseBuild(spark, raw_dir, label="masked_members", **run)
    masks = {"cpr_number": "cpr", "street_address": "address"}
    return publish.publish_masked_view(build.members_clean, masks, role, "members_clean_masked")


def masked_contributions(spark: SparkSession, raw_dir: str, role: str = DEFAULT_READER_ROLE, **run) -> DataFrame:
    """contributions_enriched with person ids masked for the reader's role."""
    build = WarehouseBuild(spark, raw_dir, label="masked_contributions", **run)
    return publish.publish_masked_view(build.contributions_enriched, {"cpr_number": "cpr"}, role, "contributions_enriched_masked")


def masked_income_verification(spark: SparkSession, raw_dir: str, role: str = DEFAULT_READER_ROLE, **run) -> DataFrame:
    """income_verification with person ids masked for the reader's role."""
    build = WarehouseBuild(spark, raw_dir, label="masked_income_verification", **run)
    return publish.publish_masked_view(build.income_verification, {"cpr_number": "cpr"}, role, "income_verification_masked")


def classified_members_write(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Write members_clean with governance labels on every column and read it back."""
    build = WarehouseBuild(spark, raw_dir, label="classified_members_write", **run)
    tagged = publish.tag_columns(
        build.members_clean,
        publish.MEMBER_CLASSIFICATION,
        domain="PENSION",
        cost_center="CC-PENSION",
        owner="pension-data-team",
    )
    build.warehouse.replace(tagged, "pension_silver/members_clean_classified")
    return build.warehouse.read("pension_silver/members_clean_classified")


def sensitive_access_log(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Queries naming the person-id column in the domain databases, published as a view."""
    log = publish.sensitive_access_log(_raw(spark, raw_dir).query_history, **run)
    log.createOrReplaceTempView("sensitive_data_access_log")
    return log


def subject_access_export(spark: SparkSession, raw_dir: str, requests: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Export everything held on the requested person ids: a list, or a table with ``cpr_number``.

    Without requests, the members with the 100 smallest ids are exported, as a trial run.
    """
    raw = _raw(spark, raw_dir)
    tables = {name: getattr(raw, name) for name in (*publish.SUBJECT_TABLES, "payments")}
    if requests is None:
        requests = publish.first_members(raw.members)
    elif not isinstance(requests, DataFrame):
        requests = spark.createDataFrame([(cpr,) for cpr in requests], "cpr_number string")
    return publish.subject_access_export(tables, requests)


def row_access_filter(spark: SparkSession, raw_dir: str, user: str | None = None, role: str = DEFAULT_READER_ROLE) -> DataFrame:
    """Task runs that ``user`` may see: those of the departments granted to them, or all for an admin.

    Without a user, the one with the most departments is shown.
    """
    raw = _raw(spark, raw_dir)
    if user is None:
        widest = raw.user_department_access.groupBy("user_name").agg(F.count_distinct("department_id").alias("n"))
        user = widest.orderBy(F.desc("n"), "user_name").first()["user_name"]
    return publish.row_access_filter(raw.task_history, raw.user_department_access, user, role, "database_name")


# ---------------------------------------------------------- log analytics
def task_run_history(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Recent task runs of one database with durations and errors."""
    return logs.task_run_history(_raw(spark, raw_dir).task_history, **run)


def run_intervals(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Latest run-log rows with the time since the task last ran."""
    return logs.run_intervals(_raw(spark, raw_dir).task_log, **run)


def project_run_history(spark: SparkSession, raw_dir: str, project: str = "BENEFITS_PROJECT") -> DataFrame:
    """A project's transformation runs with command, status and duration."""
    return logs.project_run_history(_raw(spark, raw_dir).pipeline_history, project)


def daily_credit_usage(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Credits per matching warehouse and UTC day, newest first."""
    return logs.daily_credit_usage(_raw(spark, raw_dir).metering, **run)


def failed_test_queries(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Failed data-test queries, newest first."""
    return logs.failed_test_queries(_raw(spark, raw_dir).query_history, **run)


def query_performance(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Latest queries naming a table in the last hour, with seconds, bytes and credits."""
    return logs.query_performance(_raw(spark, raw_dir).query_history, **run)


def failed_tasks(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Failed task runs of the last day with error and statement."""
    return logs.failed_tasks(_raw(spark, raw_dir).task_history, **run)


def credit_quota_alerts(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Month-to-date credits per day against the monthly quota, with alert marks."""
    return logs.credit_quota_alerts(_raw(spark, raw_dir).metering, **run)


def task_dependents(spark: SparkSession, raw_dir: str, root: str = "raw.members", max_depth: int | None = None) -> DataFrame:
    """Every product downstream of ``root`` with its depth."""
    from benefitlake.operators.monitoring.lineage import downstream

    return downstream(spark, _raw(spark, raw_dir).lineage, root, max_depth)


# ------------------------------------------------------ pension analytics
def employer_member_summary(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Members, employer-paid total, late payments and monthly mean per member, per employer."""
    loads = IncrementalLoads(spark, raw_dir, label="employer_member_summary", **run).as_loaded()
    return analytics.employer_member_summary(loads.contributions(), dedupe_employers(loads.raw.employers), loads.run_ts)


def industry_benchmark(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Employers, value and pooled late rate per industry and size band."""
    build = WarehouseBuild(spark, raw_dir, label="industry_benchmark", **run)
    return analytics.industry_benchmark(build.employer_contribution_analytics, build.run_ts)


def contribution_trends(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Count, value, late rate and change on the previous period, per contribution period."""
    loads = IncrementalLoads(spark, raw_dir, label="contribution_trends", **run).as_loaded()
    return analytics.contribution_trends(loads.contributions())


def employer_monthly_compliance(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Payments, late payments and worst lateness per employer and period."""
    loads = IncrementalLoads(spark, raw_dir, label="employer_monthly_compliance", **run).as_loaded()
    return analytics.employer_monthly_compliance(loads.contributions())


def approx_members_per_employer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count and estimated distinct members per employer over every contribution."""
    return analytics.approx_members_per_employer(_raw(spark, raw_dir).contributions)


def days_late_quantiles(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Median and 90th percentile of days late per employer (recomputed lateness)."""
    build = WarehouseBuild(spark, raw_dir, label="days_late_quantiles", **run)
    return analytics.days_late_quantiles(build.contributions_due_date)


def member_contribution_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Covered and missing contribution months per member, from every stored contribution."""
    return analytics.member_contribution_gaps(_raw(spark, raw_dir).contributions)


def benefit_overpayment_check(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Application months paid above the calculated benefit, on the current application versions."""
    from benefitlake.operators.housing.payments import benefit_overpayment_check as check

    loads = IncrementalLoads(spark, raw_dir, label="benefit_overpayment_check", **run).as_loaded()
    return check(loads.applications(), loads.raw.payments)


def member_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per member across pension, housing and income checks."""
    from benefitlake.operators.housing.payments import member_housing_summary

    loads = IncrementalLoads(spark, raw_dir, label="member_overview")
    build = WarehouseBuild(spark, raw_dir, label="member_overview_full")
    housing = member_housing_summary(loads.applications(), loads.raw.payments, loads.members(), loads.run_ts)
    return overview(loads.members(), build.member_contribution_summary, housing, build.income_verification)


# ---------------------------------------------------------------- layouts
def contributions_layout_write(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Write the enriched contributions by period (clustered by member), payments by day and
    applications by month; return the contributions folder as read back."""
    from benefitlake.plans.layout import write_layouts

    from benefitlake.plans.layout import read_layout

    build = WarehouseBuild(spark, raw_dir, label="contributions_layout_write", **run)
    write_layouts(build)
    return read_layout(build).drop(PERIOD_PARTITION).select(ENRICHED_COLUMNS)


def contributions_preview(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """A quick unordered look at ``n`` contributions rows."""
    return _raw(spark, raw_dir).contributions.limit(n)



# ------------------------------------------------------------------ model
def late_payment_model(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Train on pre-2024 payment history, save the model, write and return 2024 late probabilities."""
    from benefitlake.operators.pension.late_model import fit_and_score

    build = WarehouseBuild(spark, raw_dir, label="late_payment_model", kept=["hours_worked"], **run)
    model, scores = fit_and_score(build.contributions_due_date)
    model.write().overwrite().save(build.warehouse.path("models/late_payment"))
    return build.warehouse.replace(scores, "pension_gold/late_payment_scores")


def employer_late_risk_ranking(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Employers ranked by the model's mean late probability for the scored year, beside observed rates."""
    from benefitlake.operators.pension import late_model

    build = WarehouseBuild(spark, raw_dir, label="employer_late_risk_ranking", kept=["hours_worked"], **run)
    labelled = build.contributions_due_date
    _, scores = late_model.fit_and_score(labelled)
    written = build.warehouse.replace(scores, "pension_gold/late_payment_scores")
    return late_model.employer_late_risk_ranking(written, labelled, build.raw.employers)


def member_history(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each member's record with its validity period.

    With a ``warehouse`` folder the rows join the history kept there. Without
    one, the history is built in a new folder by two runs, as two nightly loads would.
    """
    ensure_utc(spark)
    members = RawTables(spark, raw_dir).members
    store = Warehouse(spark, warehouse or new_warehouse_root(spark, "member_history"))
    if warehouse is None:
        # Rows without a time come with the second run.
        first = F.coalesce(F.col("last_updated") < lit_instant(MEMBERS_CUTOFF), F.lit(False))
        history.record_versions(store, members.where(first))
        members = members.where(~first)
    history.record_versions(store, members)
    return history.member_history(store)


def member_benefit_interaction(spark: SparkSession, raw_dir: str, lapse_months: int = lapses.LAPSE_MONTHS) -> DataFrame:
    """Months in which people receive housing benefit, and whether their pension contributions lapsed."""
    ensure_utc(spark)
    raw = RawTables(spark, raw_dir)
    return lapses.member_benefit_interaction(raw.applications, raw.payments, raw.contributions, lapse_months)


# --------------------------------------------- payers, coverage and budget
def unusual_contributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contributions more than half off the median of the member's preceding year."""
    return behaviour.unusual_contributions(_raw(spark, raw_dir).contributions)


def payment_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members grouped by how late, how regularly and in what amounts they are paid for."""
    shares = behaviour.payment_shares(_raw(spark, raw_dir).contributions)
    warehouse = Warehouse(spark, new_warehouse_root(spark, "payment_patterns"))
    return behaviour.payment_patterns(warehouse.replace(shares, "pension_gold/payment_shares"))


def member_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members, contributors and value by age group, region and gender, with subtotals."""
    raw = _raw(spark, raw_dir)
    return coverage.member_demographics(raw.members, raw.contributions)


def employment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared employments without contributions, and contributions without a declared employment."""
    raw = _raw(spark, raw_dir)
    return coverage.employment_reconciliation(raw.employments, raw.contributions)


def application_fraud_signals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applications with a doubtful income, an unknown applicant or a benefit paid twice in a month."""
    raw = _raw(spark, raw_dir)
    return signals.application_fraud_signals(raw.applications, raw.members, raw.payments, raw.tax_income)


def benefit_budget_forecast(spark: SparkSession, raw_dir: str, **run) -> DataFrame:
    """Expected housing benefit of the next twelve months, beside what was paid."""
    return forecast.benefit_budget_forecast(_raw(spark, raw_dir).payments, **run)
