"""The scheduled three-step chain: members, contributions, career summary.

Each step truncates and reloads a fixed-schema table, then appends one row to a
run log with the loaded row count.  A step runs only after the previous one
succeeded; a failure stops the chain and is raised to the scheduler.  Rerunning
the chain with the same inputs leaves the three tables unchanged and appends
three more log rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from benefitlake.defaults import AS_OF, RUN_TS
from benefitlake.functions.dates import lit_instant
from benefitlake.operators.pension.career import member_career_summary
from benefitlake.operators.pension.contributions import contributions_employment
from benefitlake.operators.pension.members import members_profiled
from benefitlake.session import ensure_utc, new_warehouse_root
from benefitlake.sources.raw import RawTables
from benefitlake.sources.schemas import RUN_LOG
from benefitlake.sources.tables import Warehouse

MEMBERS_DDL = (
    "cpr_number string, full_name string, gender string, birth_date date, age bigint, age_group string, "
    "civil_status string, street_address string, postal_code string, city string, region string, "
    "is_active boolean, registration_date timestamp, last_updated timestamp, data_quality_score double, "
    "processed_at timestamp"
)
CONTRIBUTIONS_DDL = (
    "contribution_id bigint, cpr_number string, employer_cvr string, employer_name string, "
    "contribution_date date, contribution_year int, contribution_month int, contribution_quarter int, "
    "employee_contribution_dkk decimal(18,2), employer_contribution_dkk decimal(18,2), "
    "total_contribution_dkk decimal(19,2), hours_worked double, employment_type string, member_age bigint, "
    "member_gender string, processed_at timestamp"
)
SUMMARY_DDL = (
    "cpr_number string, full_name string, age bigint, gender string, total_contributions_dkk decimal(29,2), "
    "total_employee_contributions_dkk decimal(28,2), total_employer_contributions_dkk decimal(28,2), "
    "avg_monthly_contribution_dkk double, first_contribution_date date, last_contribution_date date, "
    "months_with_contributions bigint, years_active int, total_hours_worked double, number_of_employers bigint, "
    "current_employer string, last_contribution_amount_dkk decimal(19,2), contribution_trend string, "
    "processed_at timestamp"
)

TABLES = {
    "members": "pension_chain/members",
    "contributions": "pension_chain/contributions",
    "summary": "pension_chain/member_contribution_summary",
    "log": "pension_chain/task_execution_log",
}

TASK_NAMES = {
    "members": "TASK_MEMBERS_CLEAN",
    "contributions": "TASK_CONTRIBUTIONS_ENRICHED",
    "summary": "TASK_MEMBER_CONTRIBUTION_SUMMARY",
}


class ChainStepFailed(RuntimeError):
    pass


class TaskChain:
    """One warehouse's scheduled chain; :meth:`run` executes all three steps."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        warehouse: Warehouse | str | None = None,
        as_of: dt.date = AS_OF,
        run_ts: dt.datetime = RUN_TS,
        label: str = "chain",
    ):
        ensure_utc(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        if warehouse is None:
            warehouse = new_warehouse_root(spark, label)
        self.warehouse = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
        self.as_of = as_of
        self.run_ts = run_ts
        self.schemas = {
            "members": StructType.fromDDL(MEMBERS_DDL),
            "contributions": StructType.fromDDL(CONTRIBUTIONS_DDL),
            "summary": StructType.fromDDL(SUMMARY_DDL),
        }

    def create_tables(self) -> None:
        for step, schema in self.schemas.items():
            self.warehouse.create_if_missing(TABLES[step], schema)
        self.warehouse.create_if_missing(TABLES["log"], RUN_LOG)

    def _step_frame(self, step: str) -> DataFrame:
        if step == "members":
            return members_profiled(self.raw.members, self.as_of, self.run_ts)
        if step == "contributions":
            return contributions_employment(
                self.raw.contributions, self.table("members"), self.raw.employers, self.run_ts
            )
        return member_career_summary(self.table("members"), self.table("contributions"), self.as_of, self.run_ts)

    def table(self, step: str) -> DataFrame:
        return self.warehouse.read(TABLES[step], self.schemas[step])

    def _log(self, step: str, rows: int, run_id: str) -> None:
        row = self.spark.createDataFrame([(TASK_NAMES[step], rows, run_id)], "task_name string, rows_processed bigint, run_id string")
        entry = row.select(
            "task_name",
            "rows_processed",
            lit_instant(self.run_ts).alias("execution_time"),
            F.current_timestamp().alias("created_at"),
            "run_id",
        )
        self.warehouse.append(entry, TABLES["log"])

    STEPS = ("members", "contributions", "summary")

    def run(self, through: str = "summary") -> str:
        """Run the steps in order up to and including ``through``.

        Returns the run id of the appended log rows.
        """
        self.create_tables()
        run_id = uuid.uuid4().hex
        for step in self.STEPS[: self.STEPS.index(through) + 1]:
            try:
                _, rows = self.warehouse.reload(self._step_frame(step), TABLES[step], self.schemas[step])
            except Exception as error:
                raise ChainStepFailed(f"{TASK_NAMES[step]} failed; later steps skipped") from error
            self._log(step, rows, run_id)
        return run_id

    def run_log(self, run_id: str | None = None) -> DataFrame:
        log = self.warehouse.read(TABLES["log"], RUN_LOG)
        if run_id is not None:
            log = log.filter(F.col("run_id") == run_id)
        return log.select("task_name", "rows_processed", "execution_time")

    def members_profiled(self) -> DataFrame:
        return self.table("members")

    def contributions_employment(self) -> DataFrame:
        return self.table("contributions")

    def member_career_summary(self) -> DataFrame:
        return self.table("summary")


def _task_chain_run_log_sql() -> str:
    from benefitlake.operators.pension.career import MEMBER_CAREER_SUMMARY_SQL
    from benefitlake.operators.pension.contributions import CONTRIBUTIONS_EMPLOYMENT_SQL
    from benefitlake.operators.pension.members import MEMBERS_PROFILED_SQL

    parts = [
        (TASK_NAMES["members"], MEMBERS_PROFILED_SQL),
        (TASK_NAMES["contributions"], CONTRIBUTIONS_EMPLOYMENT_SQL),
        (TASK_NAMES["summary"], MEMBER_CAREER_SUMMARY_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS task_name, CAST(count(*) AS BIGINT) AS rows_processed, "
        f"TIMESTAMPTZ '2025-01-31 00:00:00+00' AS execution_time FROM ({sql})"
        for name, sql in parts
    )


# Reference SQL (DuckDB dialect): one log row per step with its table's row count.
TASK_CHAIN_RUN_LOG_SQL = _task_chain_run_log_sql()
