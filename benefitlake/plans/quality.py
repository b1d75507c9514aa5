"""Data-quality jobs over raw tables and full builds of the cleaned tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from benefitlake.operators.quality import checks, profiles
from benefitlake.plans.build import WarehouseBuild

RAW_TABLES = ("members", "employers", "contributions", "applications", "employments", "tax_income", "payments")
BUILT_TABLES = (
    "members_clean",
    "contributions_enriched",
    "applications_enriched",
    "income_verification",
    "member_risk_summary",
)
MAINTAINED_TABLES = ("employer_member_summary", "member_housing_summary", "income_match")


class CheckedTables(Mapping):
    """Raw tables, full builds and incrementally maintained summaries by name.

    Each built table is written once, on first use.
    """

    def __init__(self, build: WarehouseBuild):
        self.build = build
        self._maintained: dict[str, DataFrame] = {}

    @cached_property
    def _loads(self):
        """The incremental loads behind every maintained table; each runs once."""
        from benefitlake.plans.incremental import IncrementalLoads

        return IncrementalLoads(self.build.spark, self.build.raw.raw_dir, warehouse=self.build.warehouse.path("maintained"))

    def _maintained_table(self, name: str) -> DataFrame:
        if name not in self._maintained:
            from benefitlake.operators.housing.payments import member_housing_summary
            from benefitlake.operators.income.verification import income_match
            from benefitlake.operators.pension.analytics import employer_member_summary
            from benefitlake.plans.incremental import dedupe_employers

            loads, raw = self._loads, self.build.raw
            if name == "employer_member_summary":
                df = employer_member_summary(loads.contributions(), dedupe_employers(raw.employers), loads.run_ts)
            elif name == "member_housing_summary":
                df = member_housing_summary(loads.applications(), raw.payments, loads.members(), loads.run_ts)
            else:
                df = income_match(loads.applications(), raw.tax_income, loads.members(), loads.run_ts)
            self._maintained[name] = self.build.warehouse.replace(df, f"checked/{name}")
        return self._maintained[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return getattr(self.build.raw, name)
        if name in BUILT_TABLES:
            return getattr(self.build, name)
        if name in MAINTAINED_TABLES:
            return self._maintained_table(name)
        raise KeyError(name)

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES + BUILT_TABLES + MAINTAINED_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES) + len(BUILT_TABLES) + len(MAINTAINED_TABLES)


def _tables(spark: SparkSession, raw_dir: str, label: str) -> CheckedTables:
    return CheckedTables(WarehouseBuild(spark, raw_dir, label=label))


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL rows of each declared not-null column of the raw tables."""
    return checks.check_not_null(_tables(spark, raw_dir, "check_not_null"))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated raw key values with their row counts."""
    return checks.check_unique(_tables(spark, raw_dir, "check_unique"))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside their allowed sets in the cleaned tables, with row counts."""
    return checks.check_accepted_values(_tables(spark, raw_dir, "check_accepted_values"))


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child keys without a parent row in the cleaned tables, with row counts."""
    return checks.check_relationships(_tables(spark, raw_dir, "check_relationships"))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every declared check with its failures and PASS or FAIL."""
    return checks.quality_report(spark, _tables(spark, raw_dir, "quality_report"))


def declared_checks_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 96 declared checks over raw, cleaned and summary tables, one row each."""
    return checks.quality_report(
        spark,
        _tables(spark, raw_dir, "declared_checks_report"),
        checks.FULL_NOT_NULL_CHECKS,
        checks.FULL_UNIQUE_CHECKS,
        checks.FULL_ACCEPTED_VALUE_CHECKS,
        checks.FULL_RELATIONSHIP_CHECKS,
    )


def key_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and distinct keys of each cleaned table."""
    return profiles.key_profile(_tables(spark, raw_dir, "key_profile"))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and NULL keys of each cleaned table."""
    return profiles.null_profile(_tables(spark, raw_dir, "null_profile"))


def quality_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """members_clean against its completeness, validity, freshness and check targets."""
    tables = _tables(spark, raw_dir, "quality_scorecard")
    report = checks.quality_report(spark, tables)
    return profiles.quality_scorecard(tables["members_clean"], tables["members"], report, tables.build.run_ts)


def members_script_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script build: overwrite members_clean, then report its count and checks."""
    build = WarehouseBuild(spark, raw_dir, label="members_script_checks")
    return profiles.members_script_checks(build.members_clean)


def contributions_script_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script build: overwrite contributions_enriched with recomputed lateness, then report."""
    build = WarehouseBuild(spark, raw_dir, label="contributions_script_checks")
    return profiles.contributions_script_checks(build.contributions_due_date)


def cpr_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Format, date, birth-date and gender-digit audit of every person id."""
    return profiles.cpr_validation(WarehouseBuild(spark, raw_dir, label="cpr_validation").raw.members)


def cvr_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Format and modulus-11 audit of every company id."""
    return profiles.cvr_validation(WarehouseBuild(spark, raw_dir, label="cvr_validation").raw.employers)


def check_temporal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applications approved before they were made or dated outside the plausible range."""
    return profiles.check_temporal(WarehouseBuild(spark, raw_dir, label="check_temporal").raw.applications)
