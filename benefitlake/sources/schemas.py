"""Declared schemas of the raw input tables.

Raw tables are always read with these schemas, never inferred, so a column that
changes type upstream fails loudly at the scan instead of silently changing the
meaning of a job.  Money is ``decimal(18,2)`` in DKK; timestamps are instants
(``TimestampType``) except the lineage table, which stores wall-clock times.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
CREDITS = DecimalType(38, 9)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(
    ("cpr_number", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("birth_date", DateType()),
    ("civil_status", StringType()),
    ("street_address", StringType()),
    ("postal_code", StringType()),
    ("city", StringType()),
    ("is_active", BooleanType()),
    ("registration_date", TimestampType()),
    ("last_updated", TimestampType()),
)

EMPLOYERS = _schema(
    ("cvr_number", StringType()),
    ("company_name", StringType()),
    ("industry_name", StringType()),
    ("size_category", StringType()),
    ("num_employees", LongType()),
)

CONTRIBUTIONS = _schema(
    ("contribution_id", LongType()),
    ("cpr_number", StringType()),
    ("cvr_number", StringType()),
    ("contribution_period", StringType()),
    ("employer_amount", MONEY),
    ("employee_amount", MONEY),
    ("total_amount", MONEY),
    ("payment_date", DateType()),
    ("is_late", BooleanType()),
    ("created_at", TimestampType()),
    ("contribution_date", DateType()),
    ("hours_worked", DoubleType()),
)

EMPLOYMENTS = _schema(
    ("cpr_number", StringType()),
    ("cvr_number", StringType()),
)

APPLICATIONS = _schema(
    ("application_id", LongType()),
    ("cpr_number", StringType()),
    ("application_date", DateType()),
    ("status", StringType()),
    ("approval_date", DateType()),
    ("annual_income", MONEY),
    ("monthly_rent", MONEY),
    ("household_size", LongType()),
    ("dwelling_type", StringType()),
    ("dwelling_size_m2", LongType()),
    ("calculated_benefit", MONEY),
    ("last_updated", TimestampType()),
)

PAYMENTS = _schema(
    ("application_id", LongType()),
    ("actual_amount", MONEY),
    ("payment_date", DateType()),
    ("has_error", BooleanType()),
)

TAX_INCOME = _schema(
    ("cpr_number", StringType()),
    ("tax_year", LongType()),
    ("annual_income", MONEY),
    ("tax_paid", MONEY),
)

TASK_HISTORY = _schema(
    ("name", StringType()),
    ("state", StringType()),
    ("database_name", StringType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
    ("query_text", StringType()),
    ("scheduled_time", TimestampType()),
    ("query_start_time", TimestampType()),
    ("completed_time", TimestampType()),
)

TASK_LOG = _schema(
    ("log_id", LongType()),
    ("task_name", StringType()),
    ("rows_processed", LongType()),
    ("execution_time", TimestampType()),
    ("created_at", TimestampType()),
)

QUERY_HISTORY = _schema(
    ("query_id", StringType()),
    ("query_text", StringType()),
    ("user_name", StringType()),
    ("role_name", StringType()),
    ("database_name", StringType()),
    ("schema_name", StringType()),
    ("execution_status", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("total_elapsed_time", LongType()),
    ("rows_produced", LongType()),
    ("bytes_scanned", LongType()),
    ("credits_used_cloud_services", CREDITS),
)

METERING = _schema(
    ("warehouse_name", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("credits_used", CREDITS),
)

LINEAGE = _schema(
    ("lineage_id", StringType()),
    ("source_product_id", StringType()),
    ("target_product_id", StringType()),
    ("transformation_type", StringType()),
    ("created_at", TimestampNTZType()),
)

PIPELINE_HISTORY = _schema(
    ("execution_id", LongType()),
    ("project_name", StringType()),
    ("command", StringType()),
    ("status", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
)

USER_DEPARTMENT_ACCESS = _schema(
    ("user_name", StringType()),
    ("department_id", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "members": MEMBERS,
    "employers": EMPLOYERS,
    "contributions": CONTRIBUTIONS,
    "employments": EMPLOYMENTS,
    "applications": APPLICATIONS,
    "payments": PAYMENTS,
    "tax_income": TAX_INCOME,
    "task_history": TASK_HISTORY,
    "task_log": TASK_LOG,
    "query_history": QUERY_HISTORY,
    "metering": METERING,
    "lineage": LINEAGE,
    "pipeline_history": PIPELINE_HISTORY,
    "user_department_access": USER_DEPARTMENT_ACCESS,
}

# Fixed schema of the run log that the scheduled chain appends to.  The run id
# tells one chain run from a rerun with the same execution time.
RUN_LOG = _schema(
    ("task_name", StringType()),
    ("rows_processed", LongType()),
    ("execution_time", TimestampType()),
    ("created_at", TimestampType()),
    ("run_id", StringType()),
)

INT = IntegerType()
