"""Incremental loads: high-water-mark filters and keyed upserts of SILVER tables.

Each run reads only source rows whose version column is strictly greater than
the mark that the last finished run left (every row before the first one),
derives the SILVER columns, keeps the newest row per key and upserts it.
Rows that arrive at or below the mark after a run are not loaded; a full
refresh (:mod:`benefitlake.plans.build`) picks them up.

The mark is read as an integer of microseconds and turned back into a
timestamp literal inside the plan, so the filter reaches the Parquet scan as a
pushed predicate and does not depend on the Python process's time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlake.defaults import (
    APPLICATIONS_CUTOFF,
    AS_OF,
    CONTRIBUTIONS_CUTOFF,
    MEMBERS_CUTOFF,
    RUN_TS,
)
from benefitlake.functions.dates import lit_instant
from benefitlake.operators.housing.applications import APPLICATION_COLUMNS, applications_enriched
from benefitlake.operators.pension.contributions import ENRICHED_COLUMNS, contributions_enriched
from benefitlake.operators.pension.members import MEMBERS_CLEAN_COLUMNS, members_clean
from benefitlake.session import ensure_utc, join_by_hash, new_warehouse_root
from benefitlake.sources.raw import RawTables
from benefitlake.sources.tables import Warehouse, latest_per_key, rows_with_keys

TABLES = {
    "members": "pension_silver/members_clean",
    "contributions": "pension_silver/contributions_enriched",
    "applications": "housing_silver/applications_enriched",
}


def high_water_mark(warehouse: Warehouse, table: str) -> int | None:
    """The mark that the last finished run left, in microseconds; None before the first one.

    It is stored with the rows it covers, so a run that dies leaves both as they were.
    """
    state = warehouse.state(table)
    return state and state.mark


def newer_than(source: DataFrame, column: str, mark: int | None) -> DataFrame:
    if mark is None:
        return source
    return source.filter(F.col(column) > F.timestamp_micros(F.lit(mark)))


def newest_rows(warehouse: Warehouse, table: str, batch: DataFrame, key: str, version: str) -> DataFrame:
    """The rows that :func:`latest_per_key` keeps, grouping only those whose key repeats.

    Most keys occur once, so their rows need not be shuffled. The repeated keys are
    stored first: Spark then knows how few they are before it plans the joins.
    """
    repeated = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    repeated = warehouse.replace(repeated, f"{table}_repeated_keys")
    several = latest_per_key(rows_with_keys(batch, repeated, key), key, [version])
    return rows_with_keys(batch, repeated, key, "left_anti").unionAll(several)


def incremental_upsert(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    version: str,
    key: str,
    derive: Callable[[DataFrame], DataFrame],
    dedupe_before_derive: bool = False,
) -> None:
    """One incremental run: filter by the mark, derive, keep the newest per key, upsert."""
    batch = newer_than(source, version, high_water_mark(warehouse, table))
    if dedupe_before_derive:
        batch = newest_rows(warehouse, table, batch, key, version)
        derived = derive(batch)
    else:
        derived = latest_per_key(derive(batch), key, [version])
    warehouse.upsert(derived, table, key, version)


def dedupe_employers(employers: DataFrame) -> DataFrame:
    """One row per employer id: the one with the most employees (NULL counts least)."""
    return latest_per_key(employers, "cvr_number", ["num_employees"])


class IncrementalLoads:
    """Two incremental runs of each SILVER table into one warehouse.

    Run one reads the source rows before a cutoff into an empty target; run two
    reads the whole source.  :meth:`members`, :meth:`contributions` and
    :meth:`applications` return each target as it stands after run two.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        warehouse: Warehouse | str | None = None,
        as_of: dt.date = AS_OF,
        run_ts: dt.datetime = RUN_TS,
        members_cutoff: dt.datetime = MEMBERS_CUTOFF,
        contributions_cutoff: dt.datetime = CONTRIBUTIONS_CUTOFF,
        applications_cutoff: dt.datetime = APPLICATIONS_CUTOFF,
        label: str = "incremental",
    ):
        ensure_utc(spark)
        join_by_hash(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        if warehouse is None:
            warehouse = new_warehouse_root(spark, label)
        self.warehouse = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
        self.as_of = as_of
        self.run_ts = run_ts
        self.cutoffs = {
            "members": members_cutoff,
            "contributions": contributions_cutoff,
            "applications": applications_cutoff,
        }
        self._loaded: set[str] = set()

    def as_loaded(self) -> IncrementalLoads:
        """Take tables that the warehouse holds already as they are, instead of loading them again."""
        self._loaded |= {name for name, table in TABLES.items() if high_water_mark(self.warehouse, table) is not None}
        return self

    def _before_cutoff(self, df: DataFrame, column: str, name: str) -> DataFrame:
        return df.filter(F.col(column) < lit_instant(self.cutoffs[name]))

    # ---------------------------------------------------------- members
    def members_run(self, source: DataFrame, drop_columns: tuple[str, ...] = ()) -> None:
        def derive(batch: DataFrame) -> DataFrame:
            return members_clean(batch, self.as_of, self.run_ts).drop(*drop_columns)

        incremental_upsert(self.warehouse, TABLES["members"], source, "last_updated", "cpr_number", derive)

    def _load_members(self) -> None:
        if "members" in self._loaded:
            return
        members = self.raw.members
        self.members_run(self._before_cutoff(members, "last_updated", "members"))
        self.members_run(members)
        self._loaded.add("members")

    def members(self) -> DataFrame:
        """members_clean kept current: one row per person id, the newest version."""
        self._load_members()
        return self.warehouse.read(TABLES["members"]).select(MEMBERS_CLEAN_COLUMNS)

    # ---------------------------------------------------- contributions
    def contributions_run(self, source: DataFrame) -> None:
        """One run over the members as last loaded."""
        members = self.warehouse.read(TABLES["members"]).select(MEMBERS_CLEAN_COLUMNS)
        employers = dedupe_employers(self.raw.employers)

        def derive(batch: DataFrame) -> DataFrame:
            return contributions_enriched(batch, members, employers, self.run_ts)

        incremental_upsert(
            self.warehouse, TABLES["contributions"], source, "created_at", "contribution_id", derive,
            dedupe_before_derive=True,
        )

    def contribution_nights(self) -> Iterator[None]:
        """Run the loads that are due, pausing after each one; one pause if the table is loaded already."""
        if "contributions" not in self._loaded:
            self._load_members()
            contributions = self.raw.contributions
            self.contributions_run(self._before_cutoff(contributions, "created_at", "contributions"))
            yield
            self.contributions_run(contributions)
            self._loaded.add("contributions")
        yield

    def _load_contributions(self) -> None:
        for _ in self.contribution_nights():
            pass

    def contributions(self) -> DataFrame:
        """contributions_enriched kept current: one row per contribution id."""
        self._load_contributions()
        return self.warehouse.read(TABLES["contributions"]).select(ENRICHED_COLUMNS)

    # ----------------------------------------------------- applications
    def applications_run(self, source: DataFrame) -> None:
        """One run over the members as last loaded."""
        members = self.warehouse.read(TABLES["members"]).select(MEMBERS_CLEAN_COLUMNS)

        def derive(batch: DataFrame) -> DataFrame:
            return applications_enriched(batch, members, self.run_ts)

        incremental_upsert(
            self.warehouse, TABLES["applications"], source, "last_updated", "application_id", derive,
            dedupe_before_derive=True,
        )

    def _load_applications(self) -> None:
        if "applications" in self._loaded:
            return
        self._load_members()
        applications = self.raw.applications
        self.applications_run(self._before_cutoff(applications, "last_updated", "applications"))
        self.applications_run(applications)
        self._loaded.add("applications")

    def applications(self) -> DataFrame:
        """applications_enriched kept current: one row per application id, newest version."""
        self._load_applications()
        return self.warehouse.read(TABLES["applications"]).select(APPLICATION_COLUMNS)

    # ------------------------------------------------- schema evolution
    def members_with_new_column(self, new_column: str = "is_valid_record") -> DataFrame:
        """Run one writes the target without ``new_column``; run two's batch adds it.

        Rows not rewritten by run two keep NULL in the new column.
        """
        members = self.raw.members
        self.members_run(self._before_cutoff(members, "last_updated", "members"), drop_columns=(new_column,))
        self.members_run(members)
        return self.warehouse.read(TABLES["members"]).select(MEMBERS_CLEAN_COLUMNS)
