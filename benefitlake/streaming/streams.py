"""Structured Streaming jobs: enrichment on arrival, keyed change feeds, running compliance.

Every stream reads Parquet files as they land in a folder (optionally
filtered by a file-name pattern), with a declared schema, and keeps its
progress in a checkpoint folder; restarting with the same checkpoint resumes
after the last committed batch, so nothing is lost or repeated.

* :func:`contributions_stream` enriches arriving contributions with
  stream-static left joins (no state) and appends them to a file sink, whose
  commit log makes the output exactly-once.
* :func:`change_stream_upsert` keeps a keyed table current from a change feed;
  each micro-batch is upserted with the newest-version-wins rule, so a replayed
  or out-of-order batch never lets an older version overwrite a newer one.
* :func:`employer_compliance_stream` keeps running per-employer totals in the
  state store (a few numbers per employer) and upserts the employers a batch
  changed into a result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from benefitlake.functions.aggregates import count_true, ratio
from benefitlake.sources.tables import Warehouse, latest_per_key


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, in file order."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer) -> None:
    """Process everything available now in as many batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def contributions_stream(
    stream: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
) -> None:
    """Enrich arriving contributions and append them to a Parquet file sink."""
    writer = (
        enrich(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)


def change_stream_upsert(
    stream: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    key: str,
    version: str,
    checkpoint: str,
) -> None:
    """Keep ``table`` current from a change feed: newest ``version`` per ``key`` wins.

    Each batch is reduced to its newest row per key, derived, and merged so that
    it replaces a target row only with a strictly greater version.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, key, [version])
        warehouse.upsert_newer(derive(newest), table, key, version)

    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    run_available(writer)


COMPLIANCE_COLUMNS = ["cvr_number", "contributions", "late_payment_count", "late_payment_rate", "total_value", "last_created_at"]


def employer_compliance_stream(
    stream: DataFrame, warehouse: Warehouse, table: str, checkpoint: str
) -> None:
    """Running rows, late rows, value and latest arrival per employer (NULL is an employer).

    Update mode emits only the employers a batch changed; they replace their
    rows in the result table, so a replayed batch writes the same values again.
    """
    running = stream.groupBy("cvr_number").agg(
        F.count(F.lit(1)).alias("contributions"),
        count_true(F.col("is_late")).alias("late_payment_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_value"),
        F.max("created_at").alias("last_created_at"),
    )
    shaped = running.select(
        "cvr_number",
        "contributions",
        "late_payment_count",
        ratio(F.col("late_payment_count"), F.col("contributions")).alias("late_payment_rate"),
        "total_value",
        "last_created_at",
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert(batch, table, "cvr_number")

    writer = shaped.writeStream.outputMode("update").foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    run_available(writer)


# Reference SQL (DuckDB dialect): the running totals equal one batch aggregation.
EMPLOYER_COMPLIANCE_STREAM_SQL = """
SELECT cvr_number, CAST(count(*) AS BIGINT) AS contributions,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_payment_count,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_payment_rate,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_value,
       max(created_at) AS last_created_at
FROM contributions GROUP BY cvr_number
"""
