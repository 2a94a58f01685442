"""History jobs agree with their plain-SQL statements, run in DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskweave.plans import history as H

from oracle import compare, duck

CASES = [
    ("history_row_count", H.HISTORY_ROW_COUNT_SQL, True),
    ("class_distribution", H.CLASS_DISTRIBUTION_SQL, True),
    ("null_profile", H.NULL_PROFILE_SQL, False),
    ("imbalance_ratio", H.IMBALANCE_RATIO_SQL, False),
    ("history_profile_report", H.HISTORY_PROFILE_REPORT_SQL, False),
    ("class_weights", H.CLASS_WEIGHTS_SQL, False),
    ("class_weight_totals", H.CLASS_WEIGHT_TOTALS_SQL, False),
    ("drop_identifiers", H.DROP_IDENTIFIERS_SQL, False),
    ("keyed_train_test_split", H.KEYED_TRAIN_TEST_SPLIT_SQL, False),
    ("split_class_counts", H.SPLIT_CLASS_COUNTS_SQL, False),
    ("feature_drop_count", H.FEATURE_DROP_COUNT_SQL, False),
    ("ingest_history_csv", H.INGEST_HISTORY_CSV_SQL, False),
    ("category_vocabulary", H.CATEGORY_VOCABULARY_SQL, False),
    ("standin_risk_rules", H.STANDIN_RISK_RULES_SQL, False),
    ("raised_threshold_actions", H.RAISED_THRESHOLD_ACTIONS_SQL, False),
    ("tier_action_counts", H.TIER_ACTION_COUNTS_SQL, False),
    ("hourly_risk_metrics", H.HOURLY_RISK_METRICS_SQL, False),
    ("confusion_matrix", H.CONFUSION_MATRIX_SQL, False),
    ("overall_metrics", H.OVERALL_METRICS_SQL, False),
    ("fraud_class_metrics", H.FRAUD_CLASS_METRICS_SQL, False),
    ("auc_roc_exact", H.AUC_ROC_EXACT_SQL, False),
    ("auc_pr_exact", H.AUC_PR_EXACT_SQL, False),
    ("evaluation_report_standin", H.EVALUATION_REPORT_STANDIN_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_history_job_matches_sql(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    compare(getattr(H, name)(spark, data_dir), duck(data_dir), sql, ordered=ordered, rel=1e-7)


def test_binned_areas_close_to_exact(spark, sf01):
    exact = H.evaluation_report_standin(spark, sf01).first()
    roc = H.auc_roc_binned(spark, sf01).first()["auc_roc"]
    pr = H.auc_pr_binned(spark, sf01).first()["auc_pr"]
    assert abs(roc - exact["auc_roc"]) <= 0.01
    assert abs(pr - exact["auc_pr"]) <= 0.05


def test_select_features_follows_schema_rule(spark, sf001):
    rows = {r["feature_name"]: (r["role"], r["ordinal"]) for r in H.select_features(spark, sf001).collect()}
    assert rows == {
        "amt": ("numeric", 0), "lat": ("numeric", 1), "long": ("numeric", 2), "city_pop": ("numeric", 3),
        "trans_date_trans_time": ("categorical", 4), "category": ("categorical", 5),
        "gender": ("categorical", 6), "state": ("categorical", 7), "dob": ("categorical", 8),
    }


def test_keyed_split_share_and_stability(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = H.keyed_train_test_split(spark, data_dir)
    keys = df.select("_c0").distinct().count()
    test_keys = df.where(F.col("split") == "test").select("_c0").distinct().count()
    assert abs(test_keys / keys - 0.2) <= 0.01
    sides = df.groupBy("_c0").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    again = H.keyed_train_test_split(spark, data_dir).exceptAll(df)
    assert again.count() == 0
