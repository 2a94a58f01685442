"""Our distributed metrics agree with Spark ML's own evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from riskweave.operators import evaluate
from riskweave.plans import history as history_jobs


def test_overall_metrics_equal_multiclass_evaluator(spark, sf01):
    rows = history_jobs.standin_evaluation_input(spark, sf01).select(
        F.col("is_fraud").cast("double").alias("label"), F.col("ml_prediction").cast("double").alias("prediction"))
    ours = history_jobs.overall_metrics(spark, sf01).first()
    for metric, col in [("accuracy", "accuracy"), ("f1", "weighted_f1"),
                        ("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall")]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(rows)
        assert ours[col] == pytest.approx(theirs, abs=1e-12), metric


def test_exact_areas_equal_binary_evaluator_without_bins(spark, sf01):
    rows = history_jobs.standin_evaluation_input(spark, sf01).select(
        F.col("is_fraud").cast("double").alias("label"), F.col("s").alias("rawPrediction"))
    ours = evaluate.curve_areas(rows.withColumnRenamed("label", "is_fraud"), "rawPrediction").first()
    for metric, col in [("areaUnderROC", "auc_roc"), ("areaUnderPR", "auc_pr")]:
        theirs = BinaryClassificationEvaluator(metricName=metric, numBins=0).evaluate(rows)
        assert ours[col] == pytest.approx(theirs, abs=1e-9), metric
