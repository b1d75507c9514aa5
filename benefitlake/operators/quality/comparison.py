"""Two builds of the same figures side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTRIBUTION_COLUMNS = ["total_amount", "is_late", "days_late", "is_anomaly", "amount_variance"]
MEMBER_COLUMNS = ["total_contributions", "first_contribution_period", "last_contribution_period", "payment_risk_category"]


def _rows(build: DataFrame, key: str, columns: list[str], side: str) -> DataFrame:
    """Key and compared values of each row, the values as ``side``. Numbers become decimals, so they compare by value."""
    def value(column: str) -> Column:
        number = build.schema[column].dataType.simpleString().startswith(("decimal", "int", "bigint", "double"))
        return (F.col(column).cast("decimal(38,4)") if number else F.col(column)).alias(column)

    return build.where(F.col(key).isNotNull()).select(key, F.struct(*map(value, columns)).alias(side))


def compare_builds(name: str, sql: DataFrame, script: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per column: keys of both builds with equal and with different values, and keys of one build only.

    The rows of both builds meet in one grouping by key. A column's values are
    compared as sets, NULL being a value.
    """
    rows = _rows(sql, key, columns, "sql").unionByName(_rows(script, key, columns, "script"), allowMissingColumns=True)
    both = rows.groupBy(key).agg(F.collect_set("sql").alias("sql"), F.collect_set("script").alias("script"))
    in_sql, in_script = F.size("sql") > 0, F.size("script") > 0

    def values(side: str, column: str) -> Column:
        return F.sort_array(F.array_distinct(F.transform(side, lambda row: F.struct(row[column].alias("value")))))

    counts = both.agg(*[
        F.struct(
            F.lit(name).alias("comparison"), F.lit(c).alias("column_name"),
            F.count_if(in_sql & in_script & (values("sql", c) == values("script", c))).alias("equal_keys"),
            F.count_if(in_sql & in_script & (values("sql", c) != values("script", c))).alias("different_keys"),
            F.count_if(~in_script).alias("sql_only_keys"), F.count_if(~in_sql).alias("script_only_keys"),
        ).alias(c)
        for c in columns
    ])
    return counts.select(F.inline(F.array(*columns)))


def _comparison_sql(name: str, sql: str, script: str, key: str, columns: list[str]) -> str:
    def sets(build: str) -> str:
        values = ", ".join(f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>'))) AS {c}" for c in columns)
        return f"SELECT {key}, {values} FROM ({build}) WHERE {key} IS NOT NULL GROUP BY {key}"

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS comparison, '{c}' AS column_name, count(*) FILTER (WHERE a.{c} = b.{c}) AS equal_keys, "
        f"count(*) FILTER (WHERE a.{c} <> b.{c}) AS different_keys, count(*) FILTER (WHERE b.{key} IS NULL) AS sql_only_keys, "
        f"count(*) FILTER (WHERE a.{key} IS NULL) AS script_only_keys FROM ({sets(sql)}) a FULL JOIN ({sets(script)}) b ON a.{key} = b.{key}"
        for c in columns
    )


def _build_comparison_sql() -> str:
    from benefitlake.operators.pension import contributions, summaries

    return _comparison_sql(
        "contributions", contributions.CONTRIBUTIONS_ENRICHED_SQL, contributions.CONTRIBUTIONS_DUE_DATE_SQL, "contribution_id", CONTRIBUTION_COLUMNS
    ) + "\nUNION ALL\n" + _comparison_sql(
        "members", summaries.MEMBER_CONTRIBUTION_SUMMARY_SQL, summaries.MEMBER_RISK_SUMMARY_SQL, "cpr_number", MEMBER_COLUMNS
    )


# Reference SQL (DuckDB dialect): compares the reference SQL of both builds.
BUILD_COMPARISON_SQL = _build_comparison_sql()
