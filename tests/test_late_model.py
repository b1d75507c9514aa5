"""The late-payment model separates late from on-time 2024 contributions and is repeatable."""

from __future__ import annotations

import pandas as pd

from benefitlake.plans import reports
from benefitlake.plans.build import WarehouseBuild


def _auc(frame: pd.DataFrame) -> float:
    ranks = frame["late_probability"].rank(method="average")
    pos = frame["label"].sum()
    neg = len(frame) - pos
    return (ranks[frame["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_late_payment_model_auc_and_determinism(spark, sf001):
    scores = reports.late_payment_model(spark, sf001).toPandas()
    again = reports.late_payment_model(spark, sf001).toPandas()
    build = WarehouseBuild(spark, sf001, label="late-model-labels")
    labels = (
        build.contributions_due_date.filter("contribution_year = 2024")
        .select("contribution_id", "is_late")
        .dropDuplicates(["contribution_id"])
        .toPandas()
    )
    assert scores["contribution_id"].is_unique
    assert set(scores["contribution_id"]) == set(labels["contribution_id"])
    assert scores["late_probability"].between(0, 1).all()
    merged = scores.merge(labels, on="contribution_id")
    merged["label"] = merged["is_late"].astype(int)
    assert _auc(merged) >= 0.60
    pd.testing.assert_frame_equal(
        scores.sort_values("contribution_id").reset_index(drop=True),
        again.sort_values("contribution_id").reset_index(drop=True),
    )


def test_employer_ranking_follows_scores(spark, sf001):
    ranking = reports.employer_late_risk_ranking(spark, sf001).toPandas()
    assert ranking["cvr_number"].is_unique
    assert ranking["mean_late_probability"].between(0, 1).all()
    assert ranking["mean_late_probability"].is_monotonic_decreasing
    build = WarehouseBuild(spark, sf001, label="ranking-check")
    scored = (
        build.contributions_due_date.filter("contribution_year = 2024 AND cvr_number IS NOT NULL")
        .select("contribution_id")
        .distinct()
        .count()
    )
    assert ranking["scored_contributions"].sum() == scored
    top, bottom = ranking.head(5), ranking.tail(5)
    assert top["training_late_rate"].mean() > bottom["training_late_rate"].mean()


def test_a_training_row_does_not_see_its_own_answer(spark, sf0001):
    from pyspark.sql import functions as F

    from benefitlake.operators.pension.late_model import _known_before

    rows = WarehouseBuild(spark, sf0001, label="late-model-own").contributions_due_date
    one = rows.where("contribution_year = 2022").agg(F.min("contribution_id")).first()[0]
    # The one row becomes late, or on time again.
    moved = F.when(F.col("contribution_id") == one, F.when(~F.col("is_late"), F.lit("2030-01-01")).cast("date")).otherwise(F.col("payment_date"))
    before, after = (
        _known_before(table, 0.1).where(F.col("contribution_id") == one).first() for table in (rows, rows.withColumn("payment_date", moved))
    )
    assert before == after and before is not None
