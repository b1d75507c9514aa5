"""How members pay: contributions unusual for the member, and groups of similar payers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlake.defaults import ANOMALY_HIGH, ANOMALY_LOW
from benefitlake.functions.aggregates import count_true, ratio
from benefitlake.functions.dates import period_start
from benefitlake.operators.pension.members import latest_sql
from benefitlake.sources.tables import latest_per_key

SHARES = ["late_share", "anomaly_share", "month_coverage"]
USED = ["created_at", "cpr_number", "cvr_number", "contribution_period", "total_amount", "is_late"]


def distinct_contributions(contributions: DataFrame) -> DataFrame:
    """Each contribution id once: its row with the latest ``created_at``."""
    return latest_per_key(contributions.select("contribution_id", *USED), "contribution_id", ["created_at"])


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def unusual_contributions(contributions: DataFrame, months: int = 12, least: int = 3) -> DataFrame:
    """Contributions more than half off the median of the same member's ``months`` months before.

    A contribution needs ``least`` earlier ones in that time to be judged. Amounts
    are counted per member, month and value first, so a member with very many
    contributions brings few rows. A member's counts are then brought together
    before each is passed on to the months that it precedes, so these copies are
    never shuffled. Amounts are compared as whole cents.
    """
    rows = (
        distinct_contributions(contributions)
        .withColumn("period_start", period_start(F.col("contribution_period")))
        .where("cpr_number IS NOT NULL AND total_amount IS NOT NULL AND period_start IS NOT NULL")
        .select(
            "contribution_id", "cpr_number", "cvr_number", "period_start", "total_amount",
            _month_number(F.col("period_start")).alias("month"), (F.col("total_amount") * 100).cast("bigint").alias("cents"),
        )
    )
    usual = (
        rows.groupBy("cpr_number", "month", "cents").agg(F.count(F.lit(1)).alias("n")).repartition("cpr_number")
        .select("cpr_number", "cents", "n", F.explode(F.sequence(F.col("month") + 1, F.col("month") + months)).alias("month"))
        .groupBy("cpr_number", "month")
        .agg(F.sum("n").alias("predecessors"), F.percentile("cents", F.lit(0.5), F.col("n")).alias("usual"))
        .where(F.col("predecessors") >= least)
    )
    off = F.col("cents") - F.col("usual")
    return (
        rows.join(usual, ["cpr_number", "month"])
        .where(F.abs(off) * 2 > F.abs("usual"))
        .select(
            "contribution_id", "cpr_number", "cvr_number", "period_start", "total_amount", "predecessors",
            (F.col("usual") / 100).alias("usual_amount"), (off / 100).alias("deviation"),
        )
    )


def payment_shares(contributions: DataFrame) -> DataFrame:
    """Per member: shares of late and of unusual amounts, and of months covered from the first to the last."""
    odd = (F.col("total_amount") < ANOMALY_LOW) | (F.col("total_amount") > ANOMALY_HIGH)
    by_month = (
        distinct_contributions(contributions)
        .withColumn("month", _month_number(period_start(F.col("contribution_period"))))
        .where("cpr_number IS NOT NULL AND month IS NOT NULL")
        .groupBy("cpr_number", "month")
        .agg(F.count(F.lit(1)).alias("n"), count_true(F.col("is_late")).alias("late"), count_true(odd).alias("odd"))
    )
    return by_month.groupBy("cpr_number").agg(
        ratio(F.sum("late"), F.sum("n")).alias("late_share"),
        ratio(F.sum("odd"), F.sum("n")).alias("anomaly_share"),
        ratio(F.count(F.lit(1)), F.max("month") - F.min("month") + 1).alias("month_coverage"),
    )


def payment_patterns(shares: DataFrame, groups: int = 5, seed: int = 7) -> DataFrame:
    """Members in at most ``groups`` groups of similar payment shares, by k-means.

    Each share counts in units of its standard deviation. The model is fitted on
    the distinct combinations of shares, weighted by their members and in a
    fixed order, so a seed gives the same groups again.
    """
    spread = shares.agg(*[F.stddev_pop(c).alias(c) for c in SHARES]).first()
    if spread["month_coverage"] is None:
        return shares.withColumn("pattern", F.lit(None).cast("int"))
    # A constant share tells nobody apart.
    scaled = [(F.col(c) / spread[c] if spread[c] else F.lit(0.0)).alias(f"_{c}") for c in SHARES]
    features = VectorAssembler(inputCols=[f"_{c}" for c in SHARES], outputCol="features")
    parts = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        shares.groupBy(*SHARES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .repartition(parts, *SHARES).sortWithinPartitions(*SHARES)
    )
    kmeans = KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, weightCol="weight")
    model = kmeans.fit(features.transform(distinct.select("weight", *scaled)))
    found = model.transform(features.transform(shares.select("*", *scaled)))
    return found.select("cpr_number", *SHARES, (F.col("prediction") + 1).cast("int").alias("pattern"))


# Reference SQL (DuckDB dialect): every contribution beside each of its predecessors.
DISTINCT_CONTRIBUTIONS_SQL = latest_sql(
    f"SELECT contribution_id, {', '.join(USED)} FROM contributions", "contribution_id", "created_at", USED
)

UNUSUAL_CONTRIBUTIONS_SQL = f"""
WITH c AS (
  SELECT *, try_strptime(contribution_period || '-01', '%Y-%m-%d')::DATE AS period_start, (total_amount * 100)::BIGINT AS cents
  FROM ({DISTINCT_CONTRIBUTIONS_SQL})
  WHERE cpr_number IS NOT NULL AND total_amount IS NOT NULL
    AND regexp_full_match(contribution_period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
), usual AS (
  SELECT a.contribution_id, count(*) AS predecessors, median(b.cents::DOUBLE) AS usual
  FROM c a JOIN c b ON a.cpr_number = b.cpr_number
   AND b.period_start < a.period_start AND b.period_start >= a.period_start - INTERVAL 12 MONTH
  GROUP BY a.contribution_id HAVING count(*) >= 3
)
SELECT contribution_id, cpr_number, cvr_number, period_start, total_amount, predecessors,
       usual / 100 AS usual_amount, (cents - usual) / 100 AS deviation
FROM c JOIN usual USING (contribution_id) WHERE abs(cents - usual) * 2 > abs(usual)
"""

PAYMENT_SHARES_SQL = f"""
WITH c AS (
  SELECT *, try_strptime(contribution_period || '-01', '%Y-%m-%d')::DATE AS month FROM ({DISTINCT_CONTRIBUTIONS_SQL})
  WHERE cpr_number IS NOT NULL AND regexp_full_match(contribution_period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
)
SELECT cpr_number, count(*) FILTER (is_late) / count(*) AS late_share,
       count(*) FILTER (total_amount < 100 OR total_amount > 500) / count(*) AS anomaly_share,
       count(DISTINCT month) / (date_diff('month', min(month), max(month)) + 1) AS month_coverage
FROM c GROUP BY cpr_number
"""
