"""Every version of each member's record, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.sources.tables import Warehouse

TABLE = "pension_history/members"
RECORD = [
    "first_name", "last_name", "gender", "birth_date", "civil_status", "street_address", "postal_code", "city",
    "is_active", "registration_date",
]

MEMBER_HISTORY_SQL = """
WITH versions AS (
    SELECT DISTINCT cpr_number, last_updated AS valid_from FROM members WHERE cpr_number IS NOT NULL
), bounded AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY cpr_number ORDER BY valid_from) AS valid_to FROM versions
)
SELECT cpr_number, valid_from, valid_to, valid_to IS NULL AS is_current FROM bounded
"""


def record_versions(warehouse: Warehouse, members: DataFrame) -> None:
    """Add a batch of member rows to the history table.

    The table holds one row for each id with its versions in order of time, so
    a batch rewrites only the buckets of the ids it names. Rows may arrive in any
    order and more than once: a late version takes its place between its
    neighbours, and a repeated one changes nothing. Of different rows with one id
    and time the greatest stays. Rows without an id are left out.
    """
    version = F.struct(F.col("last_updated").alias("valid_from"), F.struct(*RECORD).alias("record"))
    found = members.where("cpr_number IS NOT NULL").select("cpr_number", version.alias("version"))
    if warehouse.exists(TABLE):
        known = warehouse.read(TABLE).join(found.select("cpr_number").distinct(), "cpr_number", "left_semi")
        found = found.unionByName(known.select("cpr_number", F.explode("versions").alias("version")))
    latest = found.groupBy("cpr_number", F.col("version.valid_from")).agg(F.max("version").alias("version"))
    warehouse.upsert(
        latest.groupBy("cpr_number").agg(F.sort_array(F.collect_list("version")).alias("versions")), TABLE, "cpr_number"
    )


def member_history(warehouse: Warehouse) -> DataFrame:
    """One row for each version: valid from its own time until the next version's, which closes it."""
    version = F.posexplode("versions").alias("at", "version")
    return (
        warehouse.read(TABLE)
        .select("cpr_number", "versions.valid_from", version)
        .select(
            "cpr_number", *(F.col(f"version.record.{c}") for c in RECORD), F.col("version.valid_from"),
            F.get("valid_from", F.col("at") + 1).alias("valid_to"),
            (F.col("at") == F.size("valid_from") - 1).alias("is_current"),
        )
    )
