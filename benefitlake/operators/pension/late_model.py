"""Late-payment model: learn from payment history, score the latest year.

Labels are the recomputed lateness of :func:`contributions_due_date`.  The model
sees, for each contribution, only what is known before payment: its amounts,
hours, calendar month and employer size, plus the late rates of its employer and
member (smoothed towards the overall rate, so an employer or member with little
history is not judged on a handful of rows).  A training row sees only the record
known before its own period began, so no answer is hidden in its features; a
scored row sees that of all training years.  The model is a Spark ML pipeline
(assembler, scaler, logistic regression), trained and applied on executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlake.functions.dates import lit_date, period_start
from benefitlake.operators.pension.track_record import RECORD, with_record
from benefitlake.sources.tables import latest_of_shared, latest_per_key

TRAIN_BEFORE = dt.date(2024, 1, 1)
SCORE_FROM = dt.date(2024, 1, 1)
SCORE_BEFORE = dt.date(2025, 1, 1)
PRIOR_WEIGHT = 20.0
SIZE_BANDS = ("Micro", "Small", "Medium", "Large")

FEATURES = [
    "employer_late_rate",
    "employer_history",
    "member_late_rate",
    "member_history",
    "total_amount_d",
    "employer_amount_d",
    "employee_amount_d",
    "hours",
    "period_month",
    "member_age_d",
    *[f"size_{band.lower()}" for band in SIZE_BANDS],
]
# What a row itself tells the model.
KNOWN_AT_ONCE = [
    "total_amount", "employer_amount", "employee_amount", "hours_worked", "contribution_month", "member_age", "employer_size"
]


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period_start", period_start(F.col("contribution_period")))


def training_rows(labelled: DataFrame) -> DataFrame:
    return _with_period(labelled).filter(F.col("period_start") < lit_date(TRAIN_BEFORE))


def scoring_rows(labelled: DataFrame) -> DataFrame:
    """One row per contribution id with a valid period in the scored year.

    A contribution joined to several member or employer rows is scored once,
    on a fixed choice among them, so reruns give the same scores.
    """
    rows = _with_period(labelled).filter(
        (F.col("period_start") >= lit_date(SCORE_FROM)) & (F.col("period_start") < lit_date(SCORE_BEFORE))
    )
    return latest_of_shared(rows, "contribution_id", ["member_age", "member_name", "employer_size", "employer_name"])


def _rates(record: DataFrame, prefix: str, overall: float) -> DataFrame:
    """Replace the counted rows and late rows of a record by a smoothed rate and the weight of its history."""
    n, late = F.col(f"{prefix}_contributions"), F.col(f"{prefix}_late")
    rate = (late + F.lit(PRIOR_WEIGHT * overall)) / (n + F.lit(PRIOR_WEIGHT))
    return record.withColumns({f"{prefix}_late_rate": rate, f"{prefix}_history": F.log1p(n)}).drop(f"{prefix}_contributions", f"{prefix}_late")


def _history(train: DataFrame, key: str, prefix: str, overall: float) -> DataFrame:
    """The record of each employer or member over all training years."""
    counted = train.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_contributions"), F.count_if("is_late").alias(f"{prefix}_late")
    )
    return _rates(counted, prefix, overall)


def _known_before(labelled: DataFrame, overall: float, kept: Sequence[str] = ()) -> DataFrame:
    """The record of each row's employer and member as known before its period, beside the columns ``kept``."""
    record = with_record(labelled, kept=kept).where("given").select("contribution_id", *kept, *RECORD)
    return _rates(_rates(record, "employer", overall), "member", overall)


def _features(rows: DataFrame, overall: float) -> DataFrame:
    size = F.coalesce(F.col("employer_size"), F.lit(""))
    return rows.select(
        "contribution_id",
        F.coalesce(F.col("employer_late_rate"), F.lit(overall)).alias("employer_late_rate"),
        F.coalesce(F.col("employer_history"), F.lit(0.0)).alias("employer_history"),
        F.coalesce(F.col("member_late_rate"), F.lit(overall)).alias("member_late_rate"),
        F.coalesce(F.col("member_history"), F.lit(0.0)).alias("member_history"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("total_amount_d"),
        F.coalesce(F.col("employer_amount").cast("double"), F.lit(0.0)).alias("employer_amount_d"),
        F.coalesce(F.col("employee_amount").cast("double"), F.lit(0.0)).alias("employee_amount_d"),
        F.coalesce(F.col("hours_worked"), F.lit(0.0)).alias("hours"),
        F.col("contribution_month").cast("double").alias("period_month"),
        F.coalesce(F.col("member_age").cast("double"), F.lit(0.0)).alias("member_age_d"),
        *[(size == band).cast("double").alias(f"size_{band.lower()}") for band in SIZE_BANDS],
        *[c for c in ["label"] if c in rows.columns],
    )


def fit_and_score(labelled: DataFrame, max_iter: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Train on periods before 2024 and score 2024's contributions.

    The fit (L-BFGS on scaled features) is deterministic, so reruns on the same
    input return the same scores.

    ``labelled`` are the recomputed-lateness rows with their weekly ``hours_worked``.
    """
    train = training_rows(labelled)
    overall = train.agg(F.avg(F.col("is_late").cast("double"))).first()[0] or 0.0
    scoring = (
        scoring_rows(labelled)
        .join(_history(train, "cvr_number", "employer", overall), "cvr_number", "left")
        .join(_history(train, "cpr_number", "member", overall), "cpr_number", "left")
    )
    # What was created later is in no record that a training row may see.
    until = F.lit(TRAIN_BEFORE.isoformat()).cast("timestamp")
    seen = _with_period(labelled).where((F.col("period_start") < lit_date(TRAIN_BEFORE)) | (F.col("created_at") < until))
    label = F.when(F.col("period_start") < lit_date(TRAIN_BEFORE), F.col("is_late").cast("double"))
    known = _known_before(seen.withColumn("label", label), overall, [*KNOWN_AT_ONCE, "label"]).where("label IS NOT NULL")
    # Written once, as the scaler and the regression each read it.
    features = _features(known, overall).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
        ]
    )
    model = pipeline.fit(features)
    scored = model.transform(_features(scoring, overall)).select(
        "contribution_id", vector_to_array("probability")[1].alias("late_probability")
    )
    return model, scored


def area_under_roc(scores: DataFrame, labels: DataFrame) -> float:
    """AUC of ``late_probability`` against ``label`` (distributed, binned evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scores.join(labels, "contribution_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label", numBins=10000)
    return evaluator.evaluate(joined)


def employer_late_risk_ranking(scores: DataFrame, labelled: DataFrame, employers: DataFrame) -> DataFrame:
    """Employers by mean predicted late probability of their scored contributions.

    Beside the prediction stand the employer's late rate in the training years
    and in the scored year, so a reader sees whether the model's ranking
    follows the employer's history or its latest behaviour.  Both rates count a
    contribution once, however many member rows share its id.  Scores are
    reduced per employer before meeting the employer table.
    """
    per_contribution = scoring_rows(labelled).select("contribution_id", "cvr_number", "is_late")
    scored = scores.join(per_contribution, "contribution_id").filter(F.col("cvr_number").isNotNull())
    predicted = scored.groupBy("cvr_number").agg(
        F.count(F.lit(1)).alias("scored_contributions"),
        F.avg("late_probability").alias("mean_late_probability"),
        F.avg(F.col("is_late").cast("double")).alias("scored_year_late_rate"),
    )
    history = (
        latest_of_shared(
            training_rows(labelled).select("contribution_id", "cvr_number", "is_late"), "contribution_id", ["cvr_number"]
        )
        .filter(F.col("cvr_number").isNotNull())
        .groupBy("cvr_number")
        .agg(F.avg(F.col("is_late").cast("double")).alias("training_late_rate"))
    )
    names = latest_per_key(employers, "cvr_number", ["num_employees"]).select("cvr_number", "company_name")
    return (
        predicted.join(history, "cvr_number", "left")
        .join(names, "cvr_number", "left")
        .select(
            "cvr_number",
            "company_name",
            "scored_contributions",
            "mean_late_probability",
            "training_late_rate",
            "scored_year_late_rate",
        )
        .orderBy(F.col("mean_late_probability").desc(), F.col("cvr_number"))
    )
