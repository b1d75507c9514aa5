"""Members an employer reaches over any span of months, from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.functions.dates import period_start

# 2^14 registers: a standard error of 0.8%, and at most 16 KB for an employer and month.
SKETCH_SIZE = 14


def monthly_member_sketches(contributions: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the contributing members per employer and month.

    Sketches are built in part before the shuffle, so a large employer is no
    burden. Rows without an employer, a member or a valid period are left out.
    """
    month = period_start(F.col("contribution_period"))
    return (
        contributions.withColumn("month", month).where("cvr_number IS NOT NULL AND cpr_number IS NOT NULL AND month IS NOT NULL")
        .groupBy("cvr_number", "month").agg(F.hll_sketch_agg("cpr_number", SKETCH_SIZE).alias("members"))
    )


def employer_member_trend(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated members who contributed to each employer within ``months`` months, for every month of its history.

    Each month's sketch counts for its own month and the ``months - 1`` after it.
    """
    span = sketches.groupBy("cvr_number").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("cvr_number", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    reach = F.sequence("month", F.least("last", F.add_months("month", months - 1)), F.expr("INTERVAL 1 MONTH"))
    counted = (
        sketches.join(span, "cvr_number").select("cvr_number", F.explode(reach).alias("month"), "members")
        .groupBy("cvr_number", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double").alias("estimate"))
    )
    return every.join(counted, ["cvr_number", "month"], "left").select(
        "cvr_number", "month", F.coalesce("estimate", F.lit(0.0)).alias("active_members")
    )
