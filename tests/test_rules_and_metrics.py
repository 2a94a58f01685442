"""Risk rule boundaries and metric formulas on small hand-built rows."""

from __future__ import annotations

import pytest

from riskweave.config import RiskRules
from riskweave.operators import evaluate, scoring

BOUNDARIES = [
    (30.0, RiskRules(), 0, "LOW_RISK", "APPROVE"),
    (30.01, RiskRules(), 0, "LOW_RISK", "FLAG"),
    (40.0, RiskRules(), 0, "LOW_RISK", "FLAG"),
    (40.01, RiskRules(), 0, "MEDIUM_RISK", "FLAG"),
    (50.0, RiskRules(), 0, "MEDIUM_RISK", "FLAG"),
    (50.01, RiskRules(), 1, "HIGH_RISK", "BLOCK"),
    (100.0, RiskRules(), 1, "HIGH_RISK", "BLOCK"),
    (60.0, RiskRules(decision_threshold=65.0), 0, "MEDIUM_RISK", "FLAG"),
    (60.01, RiskRules(decision_threshold=65.0), 0, "MEDIUM_RISK", "HOLD_FOR_REVIEW"),
    (65.01, RiskRules(decision_threshold=65.0), 1, "HIGH_RISK", "BLOCK"),
    (None, RiskRules(), None, "LOW_RISK", "APPROVE"),
]


@pytest.mark.parametrize("p,rules,pred,tier,action", BOUNDARIES)
def test_rule_boundaries(spark, p, rules, pred, tier, action):
    df = spark.createDataFrame([(p,)], "fraud_probability double")
    row = scoring.apply_rules(df, rules).first()
    assert (row["ml_prediction"], row["fraud_status"], row["recommended_action"]) == (pred, tier, action)
    assert row["fraud_score"] == p


def test_standin_score_clips_and_drops(spark):
    # made-up rows for the test: refund, huge amount, NaN and missing numerics
    rows = [(1, -20.0, 1.0, 1.0, 10), (2, 5000.0, 1.0, 1.0, 10), (3, float("nan"), 1.0, 1.0, 10),
            (4, 100.0, None, 1.0, 10), (5, 100.0, 1.0, 1.0, None), (6, float("inf"), 1.0, 1.0, 10),
            (7, 415.0, 1.0, float("nan"), 10)]
    df = spark.createDataFrame(rows, "_c0 long, amt double, lat double, long double, city_pop int")
    got = {r["_c0"]: r["fraud_probability"] for r in scoring.standin_scores(df).collect()}
    assert got == {1: 0.0, 2: 100.0, 6: 100.0}


def _report(spark, tn, fp, fn, tp):
    df = spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")
    return evaluate.overall_metrics(df).first(), evaluate.fraud_class_metrics(df).first()


def test_published_confusion_matrix_gives_published_metrics(spark):
    overall, fraud = _report(spark, 108584, 1909, 130, 293)
    assert overall["accuracy"] == pytest.approx(0.981617, abs=1e-6)
    assert overall["weighted_f1"] == pytest.approx(0.987771, abs=1e-6)
    assert overall["weighted_precision"] == pytest.approx(0.995503, abs=1e-6)
    assert overall["weighted_recall"] == pytest.approx(overall["accuracy"])
    assert fraud["fraud_precision"] == pytest.approx(0.133061, abs=1e-6)
    assert fraud["fraud_recall"] == pytest.approx(0.692671, abs=1e-6)
    assert fraud["fraud_f1"] == pytest.approx(0.223238, abs=1e-6)


def test_no_positive_labels_or_predictions_give_zero_fraud_metrics(spark):
    _, fraud = _report(spark, 10, 0, 0, 0)
    assert (fraud["fraud_precision"], fraud["fraud_recall"], fraud["fraud_f1"]) == (0.0, 0.0, 0.0)


def test_confusion_counts_ignore_other_labels(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (2, 1), (None, 0)],
                               "is_fraud int, ml_prediction int")
    row = evaluate.confusion_counts(df).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (1, 1, 1, 2)
