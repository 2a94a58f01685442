"""Scores, tiers and metrics of the model's jobs against the rules written out in plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskweave.operators import scoring
from riskweave.plans import history, model, topic


def verdict(p: float) -> tuple:
    """Prediction, tier and action of a probability from 0 to 100."""
    if p > 50:
        return 1, "HIGH_RISK", "BLOCK"
    return 0, "MEDIUM_RISK" if p > 40 else "LOW_RISK", "FLAG" if p > 30 else "APPROVE"


def model_scores(spark, data_dir, rows) -> list:
    """Each row that has all numbers, with the probability that the saved model itself gives."""
    scored = model.saved_model(spark, data_dir).transform(scoring.keep_scorable(rows))
    return scored.withColumn("p", vector_to_array("probability")[1] * 100).collect()


def minutes(rows: list, score) -> dict:
    """Count, amounts and scores per minute and tier of rows with a readable time."""
    groups = defaultdict(list)
    for r in rows:
        if r["t"] is not None:
            p = score(r)
            groups[r["t"], verdict(p)[1]].append((r["amt"], p))
    return {key: (len(g), sum(a for a, _ in g), max(a for a, _ in g), min(a for a, _ in g), sum(p for _, p in g) / len(g),
                  sum(p > 50 for _, p in g)) for key, g in groups.items()}


def check_minutes(got, want: dict) -> None:
    rows = {(r["start"], r["fraud_status"]): r for r in got.withColumn("start", F.date_format("window_start", "yyyy-MM-dd HH:mm")).collect()}
    assert rows.keys() == want.keys()
    names = ("transaction_count", "total_amount", "max_amount", "min_amount", "avg_fraud_probability", "predicted_fraud_count")
    for key, values in want.items():
        assert [rows[key][n] for n in names] == pytest.approx(values)


#: The minute of a readable transaction time.
MINUTE = """if(try_to_timestamp(trans_date_trans_time, 'yyyy-MM-dd HH:mm:ss') is not null, substr(trans_date_trans_time, 1, 16), null)"""


@pytest.fixture(scope="module")
def scored_events(spark, sf001):
    return model_scores(spark, sf001, topic.decoded(spark, sf001).withColumn("t", F.expr(MINUTE)))


def standin(row) -> float:
    return min(100.0, max(0.0, row["amt"] / 10))


def test_history_scores_and_their_evaluation(spark, sf001):
    rows = model_scores(spark, sf001, history.load(spark, sf001))
    want = Counter((r["_c0"], r["is_fraud"], r["p"], *verdict(r["p"])) for r in rows)
    assert Counter(map(tuple, model.backfill_score_history(spark, sf001).collect())) == want
    report = model.evaluate_saved_model(spark, sf001).first()
    cells = Counter((r["is_fraud"], verdict(r["p"])[0]) for r in rows)
    assert [report[c] for c in ("tn", "fp", "fn", "tp")] == [cells[k] for k in ((0, 0), (0, 1), (1, 0), (1, 1))]
    fraud, legit = ([r["p"] for r in rows if r["is_fraud"] == y] for y in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in fraud for b in legit)
    assert report["auc_roc"] == pytest.approx(wins / len(fraud) / len(legit))
