"""Physical layouts that let readers skip data.

* Enriched contributions: one folder per contribution period, rows range-
  partitioned and sorted by (period, member) inside it, so a period filter
  prunes folders and a member look-up skips row groups by their min/max
  statistics.
* Payments: one folder per payment day.
* Applications: one folder per application month.

Partition folders are named from a partition column derived from the value;
the stored column keeps its exact text (a blank or malformed period keeps its
spaces, and an empty period stays distinct from NULL), because folder names
cannot tell an empty string from NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from benefitlake.plans.build import WarehouseBuild
from benefitlake.sources.tables import EMPTY_PERIOD, PERIOD_PARTITION

LAYOUT_TABLES = {
    "contributions": "pension_layout/contributions_by_period",
    "payments": "housing_layout/payments_by_day",
    "applications": "housing_layout/applications_by_month",
}


def period_partition(period: Column) -> Column:
    """Folder value of a period: the text itself, a marker for the empty string, NULL for NULL."""
    return F.when(period == "", F.lit(EMPTY_PERIOD)).otherwise(period)


def write_layouts(build: WarehouseBuild) -> dict[str, str]:
    wh = build.warehouse
    wh.write_partitioned(
        build.contributions_enriched,
        LAYOUT_TABLES["contributions"],
        partition_by=period_partition(F.col("contribution_period")),
        cluster_by=["contribution_period", "cpr_number"],
        partition_name=PERIOD_PARTITION,
    )
    wh.write_partitioned(
        build.raw.payments,
        LAYOUT_TABLES["payments"],
        partition_by=F.col("payment_date"),
        cluster_by=["payment_date", "application_id"],
        partition_name="payment_day",
    )
    wh.write_partitioned(
        build.raw.applications,
        LAYOUT_TABLES["applications"],
        partition_by=F.date_format("application_date", "yyyy-MM"),
        cluster_by=["application_date", "application_id"],
        partition_name="application_month",
    )
    return LAYOUT_TABLES


def read_layout(build: WarehouseBuild) -> DataFrame:
    """The partitioned contributions with their declared types.

    The schema is given so folder values such as ``202105`` stay text instead
    of being inferred as numbers.
    """
    schema = StructType(build.contributions_enriched.schema.fields + [StructField(PERIOD_PARTITION, StringType())])
    return build.warehouse.read(LAYOUT_TABLES["contributions"], schema)


def read_period(build: WarehouseBuild, period: str) -> DataFrame:
    """Contributions of one stored period, reading only that period's folder."""
    value = EMPTY_PERIOD if period == "" else period
    return read_layout(build).filter(F.col(PERIOD_PARTITION) == value).drop(PERIOD_PARTITION)
