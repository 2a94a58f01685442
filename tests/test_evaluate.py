"""Curve areas against a brute-force computation on small made-up scores."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskweave.operators import evaluate


def brute_force(rows):
    """Exact ROC and PR trapezoid areas, tied scores as one step."""
    P = sum(1 for _, y in rows if y == 1)
    N = sum(1 for _, y in rows if y == 0)
    groups = {}
    for s, y in rows:
        pos, neg = groups.get(s, (0, 0))
        groups[s] = (pos + (y == 1), neg + (y == 0))
    tp = fp = 0
    roc = pr = 0.0
    prev = None
    for s in sorted(groups, reverse=True):
        pos, neg = groups[s]
        tp += pos
        fp += neg
        prec = tp / (tp + fp)
        if prev is None:
            prev = prec
        roc += neg / N * (tp - pos / 2) / P if N and P else 0.0
        pr += pos / P * (prec + prev) / 2 if P else 0.0
        prev = prec
    return (roc if P and N else None), (pr if P else None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_areas_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # made-up scores with many ties and a skewed label
    rows = [(round(rnd.random(), 2), 1 if rnd.random() < 0.15 else 0) for _ in range(3000)]
    df = spark.createDataFrame(rows, "s double, is_fraud int")
    got = evaluate.curve_areas(df, "s", buckets=16).first()
    roc, pr = brute_force(rows)
    assert got["auc_roc"] == pytest.approx(roc, abs=1e-9)
    assert got["auc_pr"] == pytest.approx(pr, abs=1e-9)


def test_binned_areas_are_close(spark):
    rnd = random.Random(7)
    rows = [(rnd.random(), 1 if rnd.random() < 0.1 else 0) for _ in range(20000)]
    df = spark.createDataFrame(rows, "s double, is_fraud int")
    binned = evaluate.curve_areas(df, "s", num_bins=1000).first()
    roc, pr = brute_force(rows)
    assert binned["auc_roc"] == pytest.approx(roc, abs=0.01)
    assert binned["auc_pr"] == pytest.approx(pr, abs=0.05)


def test_single_class_gives_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 0)], "s double, is_fraud int")
    got = evaluate.curve_areas(df, "s").first()
    assert got["auc_roc"] is None and got["auc_pr"] is None
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "s double, is_fraud int")
    got = evaluate.curve_areas(df, "s").first()
    assert got["auc_roc"] is None and got["auc_pr"] == pytest.approx(1.0)


def test_report_counts_every_row(spark):
    rows = [(0.9, 1, 1), (0.2, 0, 0), (0.7, 0, 1), (0.4, 1, 0), (0.4, 0, 0), (None, 0, 0)]
    df = spark.createDataFrame(rows, "s double, is_fraud int, ml_prediction int")
    r = evaluate.evaluation_report(df, "s").first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (3, 1, 1, 1)
    roc, pr = brute_force([(s, y) for s, y, _ in rows if s is not None])
    assert r["auc_roc"] == pytest.approx(roc)
    assert r["auc_pr"] == pytest.approx(pr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]), st.sampled_from([0, 1])),
                min_size=1, max_size=40),
       st.integers(min_value=2, max_value=6))
def test_areas_match_brute_force_on_generated_input(spark, rows, buckets):
    df = spark.createDataFrame(rows, "s double, is_fraud int")
    got = evaluate.curve_areas(df, "s", buckets=buckets).first()
    roc, pr = brute_force(rows)
    if roc is None:
        assert got["auc_roc"] is None
    else:
        assert got["auc_roc"] == pytest.approx(roc, abs=1e-9)
    if pr is None:
        assert got["auc_pr"] is None
    else:
        assert got["auc_pr"] == pytest.approx(pr, abs=1e-9)


def test_bucket_count_bounds():
    assert evaluate.bucket_count(0) == 2
    assert evaluate.bucket_count(10) == 2
    assert evaluate.bucket_count(5_000_000) == 5
    assert evaluate.bucket_count(10**12) == 4096
    assert evaluate.bucket_count(2_500, per_bucket=1_000) == 3


def test_many_buckets_match_few(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 3), 1 if rnd.random() < 0.2 else 0) for _ in range(4000)]
    df = spark.createDataFrame(rows, "s double, is_fraud int")
    few = evaluate.curve_areas(df, "s", buckets=2).first()
    many = evaluate.curve_areas(df, "s", buckets=200).first()
    assert many["auc_roc"] == pytest.approx(few["auc_roc"], abs=1e-12)
    assert many["auc_pr"] == pytest.approx(few["auc_pr"], abs=1e-12)
