"""Jobs over the labelled history: profiles, weights, splits and rule checks.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.  The SQL constants
state the same results in plain SQL over a ``card_history`` view, as an
independent check of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, LABEL_COL, RiskRules
from ..functions.rules import valid_numerics
from ..operators import evaluate, features, prepare, profile, scoring, windows
from ..sources import history
from .workspace import table_path

HISTORY = "card_history"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled history of a data folder, declared column order."""
    return history.read_history(spark, table_path(data_dir, HISTORY))


# ---------------------------------------------------------------- profiles

def history_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the history as loaded, repeats and rows with nulls included."""
    return profile.row_count(load(spark, data_dir))


HISTORY_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM card_history"


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, ascending by label."""
    return profile.class_distribution(load(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT is_fraud, count(*) AS count FROM card_history GROUP BY is_fraud ORDER BY is_fraud
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column that has nulls, all columns in one scan."""
    return profile.null_profile(load(spark, data_dir))


def _null_profile_sql(columns) -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count FROM card_history"
             for c in columns]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE null_count > 0"


NULL_PROFILE_SQL = _null_profile_sql([
    "_c0", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last", "gender",
    "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "trans_num", "unix_time",
    "merch_lat", "merch_long", "is_fraud",
])


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legit and fraud row counts and their ratio, the fraud class weight."""
    return profile.imbalance_ratio(load(spark, data_dir))


IMBALANCE_RATIO_SQL = """
SELECT count(*) FILTER (WHERE is_fraud = 0) AS legit_count,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0
            THEN CAST(count(*) FILTER (WHERE is_fraud = 0) AS DOUBLE) / count(*) FILTER (WHERE is_fraud = 1)
       END AS ratio
FROM card_history
"""


def history_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows per label, weight ratio and columns with nulls, in one scan."""
    return profile.history_profile(load(spark, data_dir))


HISTORY_PROFILE_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE is_fraud = 0) AS legit_count,
         count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
  FROM card_history)
SELECT row_count, legit_count, fraud_count,
       CASE WHEN fraud_count > 0 THEN CAST(legit_count AS DOUBLE) / fraud_count END AS ratio,
       CAST((SELECT count(*) FROM ({NULL_PROFILE_SQL})) AS INTEGER) AS null_columns
FROM c
"""


# ----------------------------------------------------------- preparation

def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's training weight: the legit/fraud ratio for fraud rows, 1.0 otherwise."""
    df = load(spark, data_dir)
    ratio = prepare.class_weight_ratio(df, missing=1.0)
    return prepare.add_class_weights(df, ratio).select("_c0", LABEL_COL, "classWeight")


CLASS_WEIGHTS_SQL = """
SELECT _c0, is_fraud,
       CASE WHEN is_fraud = 1
            THEN (SELECT CAST(count(*) FILTER (WHERE is_fraud = 0) AS DOUBLE)
                         / count(*) FILTER (WHERE is_fraud = 1) FROM card_history)
            ELSE 1.0 END AS classWeight
FROM card_history
"""


def class_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total weight per label; both classes weigh the same in total."""
    return class_weights(spark, data_dir).groupBy(LABEL_COL).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("classWeight").alias("total_weight"))


CLASS_WEIGHT_TOTALS_SQL = f"""
SELECT is_fraud, count(*) AS row_count, sum(classWeight) AS total_weight
FROM ({CLASS_WEIGHTS_SQL}) GROUP BY is_fraud
"""


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without identifier and personal columns."""
    return prepare.drop_identifiers(load(spark, data_dir))


DROP_IDENTIFIERS_SQL = """
SELECT trans_date_trans_time, category, amt, gender, state, lat, "long", city_pop, dob, is_fraud
FROM card_history
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns and roles as the schema rule derives them.

    Reads only the schema; no data is scanned.
    """
    reduced = drop_identifiers(spark, data_dir)
    numerics, categorical = prepare.select_features(reduced.schema)
    return spark.createDataFrame(prepare.feature_roles(numerics, categorical),
                                 "feature_name string, role string, ordinal int")


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for each row by a fixed rule on ``_c0`` (about 20% test)."""
    return prepare.with_keyed_split(load(spark, data_dir)).select("_c0", LABEL_COL, "split")


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT _c0, is_fraud,
       CASE WHEN CAST('0x' || substr(md5('split' || CAST(_c0 AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM card_history
"""


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rows per side of the keyed split."""
    return prepare.split_counts(prepare.with_keyed_split(load(spark, data_dir)))


SPLIT_CLASS_COUNTS_SQL = f"""
SELECT split, count(*) AS row_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) GROUP BY split
"""


def feature_drop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, kept and dropped by feature assembly's missing-numeric rule."""
    ok = valid_numerics()
    return load(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(ok).alias("rows_kept"), F.count_if(~ok).alias("rows_dropped"))


KEPT_SQL = ('amt IS NOT NULL AND NOT isnan(amt) AND lat IS NOT NULL AND NOT isnan(lat) '
            'AND "long" IS NOT NULL AND NOT isnan("long") AND city_pop IS NOT NULL')

FEATURE_DROP_COUNT_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE {KEPT_SQL}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {KEPT_SQL}) AS rows_dropped
FROM card_history
"""


def ingest_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route history rows into a typed table and a quarantine table; each row's reason.

    One pass writes good rows (unchanged) and bad rows (with the first
    failing check) under a run folder; the result is read back from the two
    written tables, so it shows exactly what was stored.
    """
    from .workspace import run_folder

    good, bad = history.ingest_history(load(spark, data_dir), run_folder(spark, data_dir, "ingest"))
    return (good.select("_c0", "trans_num", LABEL_COL, F.lit(None).cast("string").alias("reason"))
            .unionByName(bad.select("_c0", "trans_num", LABEL_COL, "reason")))


INGEST_HISTORY_CSV_SQL = """
SELECT _c0, trans_num, is_fraud,
       CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'label_invalid'
            WHEN amt IS NULL OR isnan(amt) THEN 'amt_missing'
            WHEN lat IS NULL OR isnan(lat) THEN 'lat_missing'
            WHEN "long" IS NULL OR isnan("long") THEN 'long_missing'
            WHEN city_pop IS NULL THEN 'city_pop_missing' END AS reason
FROM card_history
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-index vocabulary of category, gender and state, most frequent first."""
    return features.vocabulary(load(spark, data_dir), CATEGORICAL_FEATURES)


CATEGORY_VOCABULARY_SQL = """
WITH p AS (
  SELECT 'category' AS column_name, category AS label FROM card_history
  UNION ALL SELECT 'gender', gender FROM card_history
  UNION ALL SELECT 'state', state FROM card_history),
c AS (SELECT column_name, label, count(*) AS label_count FROM p WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT column_name, label, label_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label_count DESC, label ASC) - 1
            AS INTEGER) AS label_index,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS vector_width
FROM c
"""


# ------------------------------------------------- stand-in score and rules

def standin_scored_history(spark: SparkSession, data_dir: str, rules: RiskRules = RiskRules()) -> DataFrame:
    """Kept history rows with the stand-in score and the rule columns."""
    return scoring.apply_rules(scoring.standin_scores(load(spark, data_dir)), rules)


RULE_OUTPUT = ("_c0", "fraud_probability", "fraud_score", "ml_prediction", "fraud_status", "recommended_action")


def standin_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier and action of every kept history row under the default rules."""
    return standin_scored_history(spark, data_dir).select(*RULE_OUTPUT)


def _rules_sql(threshold: float) -> str:
    return f"""
WITH k AS (SELECT _c0, is_fraud, amt, trans_date_trans_time, least(100.0, greatest(0.0, amt / 10.0)) AS p
           FROM card_history WHERE {KEPT_SQL}),
r AS (SELECT *, CASE WHEN p > {threshold} THEN 1 ELSE 0 END AS pred FROM k)
SELECT _c0, p AS fraud_probability, p AS fraud_score, CAST(pred AS INTEGER) AS ml_prediction,
       CASE WHEN pred = 1 THEN 'HIGH_RISK' WHEN p > 40 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS fraud_status,
       CASE WHEN pred = 1 THEN 'BLOCK' WHEN p > 60 THEN 'HOLD_FOR_REVIEW' WHEN p > 30 THEN 'FLAG'
            ELSE 'APPROVE' END AS recommended_action,
       is_fraud, amt, trans_date_trans_time
FROM r
"""


STANDIN_RULES_BASE_SQL = _rules_sql(50)

STANDIN_RISK_RULES_SQL = f"SELECT {', '.join(RULE_OUTPUT)} FROM ({STANDIN_RULES_BASE_SQL})"


def raised_threshold_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules with the decision threshold raised to 65, so hold-for-review occurs."""
    return standin_scored_history(spark, data_dir, RiskRules(decision_threshold=65.0)).select(*RULE_OUTPUT)


RAISED_THRESHOLD_ACTIONS_SQL = f"SELECT {', '.join(RULE_OUTPUT)} FROM ({_rules_sql(65)})"


def tier_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept history rows per (tier, action) under the default rules."""
    return standin_scored_history(spark, data_dir).groupBy("fraud_status", "recommended_action").agg(
        F.count(F.lit(1)).alias("row_count"))


TIER_ACTION_COUNTS_SQL = f"""
SELECT fraud_status, recommended_action, count(*) AS row_count FROM ({STANDIN_RULES_BASE_SQL}) GROUP BY 1, 2
"""


def hourly_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour and tier: counts, amounts, mean score, predicted frauds."""
    return windows.event_time_metrics(standin_scored_history(spark, data_dir), "1 hour")


def _window_metrics_sql(source: str, width: str, trunc: str) -> str:
    return f"""
WITH t AS (SELECT *, CAST(try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS et
           FROM ({source}))
SELECT date_trunc('{trunc}', et) AS window_start, date_trunc('{trunc}', et) + INTERVAL {width} AS window_end,
       fraud_status, count(*) AS transaction_count, sum(amt) AS total_amount, avg(amt) AS avg_amount,
       max(amt) AS max_amount, min(amt) AS min_amount, avg(fraud_probability) AS avg_fraud_probability,
       count(*) FILTER (WHERE ml_prediction = 1) AS predicted_fraud_count
FROM t WHERE et IS NOT NULL GROUP BY 1, 2, 3
"""


HOURLY_RISK_METRICS_SQL = _window_metrics_sql(STANDIN_RULES_BASE_SQL, "1 HOUR", "hour")


# -------------------------------------------------------------- evaluation

def standin_evaluation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept history rows with label, stand-in score s in [0, 1] and prediction."""
    return standin_scored_history(spark, data_dir).select(
        LABEL_COL, (F.col("fraud_probability") / F.lit(100.0)).alias("s"), "ml_prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the stand-in prediction; always four cells."""
    return evaluate.confusion_counts(standin_evaluation_input(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall of the stand-in prediction."""
    return evaluate.overall_metrics(confusion_matrix(spark, data_dir))


def fraud_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-class precision, recall and F1 of the stand-in prediction."""
    return evaluate.fraud_class_metrics(confusion_matrix(spark, data_dir))


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in score."""
    return evaluate.curve_areas(standin_evaluation_input(spark, data_dir), "s").select("auc_roc")


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve of the stand-in score."""
    return evaluate.curve_areas(standin_evaluation_input(spark, data_dir), "s").select("auc_pr")


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area with the curve thinned to about 1000 points."""
    return evaluate.curve_areas(standin_evaluation_input(spark, data_dir), "s", num_bins=1000).select("auc_roc")


def auc_pr_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall area with the curve thinned to about 1000 points."""
    return evaluate.curve_areas(standin_evaluation_input(spark, data_dir), "s", num_bins=1000).select("auc_pr")


def evaluation_report_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exact areas, confusion counts, overall and fraud-class metrics in one row."""
    return evaluate.evaluation_report(standin_evaluation_input(spark, data_dir), "s")


CONFUSION_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE is_fraud = 0 AND ml_prediction = 0) AS tn,
       count(*) FILTER (WHERE is_fraud = 0 AND ml_prediction = 1) AS fp,
       count(*) FILTER (WHERE is_fraud = 1 AND ml_prediction = 0) AS fn,
       count(*) FILTER (WHERE is_fraud = 1 AND ml_prediction = 1) AS tp
FROM ({STANDIN_RULES_BASE_SQL})
"""

CONFUSION_MATRIX_SQL = CONFUSION_COUNTS_SQL


def _safe(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST(({num}) AS DOUBLE) / ({den}) END)"


_P0, _R0 = _safe("tn", "tn + fn"), _safe("tn", "tn + fp")
_P1, _R1 = _safe("tp", "tp + fp"), _safe("tp", "tp + fn")
_N = "tn + fp + fn + tp"

OVERALL_METRICS_SQL = f"""
SELECT {_safe('tn + tp', _N)} AS accuracy,
       {_safe('tn + fp', _N)} * {_safe(f'2 * {_P0} * {_R0}', f'{_P0} + {_R0}')}
         + {_safe('fn + tp', _N)} * {_safe(f'2 * {_P1} * {_R1}', f'{_P1} + {_R1}')} AS weighted_f1,
       {_safe('tn + fp', _N)} * {_P0} + {_safe('fn + tp', _N)} * {_P1} AS weighted_precision,
       {_safe('tn + fp', _N)} * {_R0} + {_safe('fn + tp', _N)} * {_R1} AS weighted_recall
FROM ({CONFUSION_COUNTS_SQL})
"""

FRAUD_CLASS_METRICS_SQL = f"""
SELECT {_P1} AS fraud_precision, {_R1} AS fraud_recall,
       {_safe(f'2 * {_P1} * {_R1}', f'{_P1} + {_R1}')} AS fraud_f1
FROM ({CONFUSION_COUNTS_SQL})
"""

CURVE_AREAS_SQL = f"""
WITH g AS (SELECT fraud_probability / 100.0 AS s,
                  count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
           FROM ({STANDIN_RULES_BASE_SQL}) GROUP BY 1),
r AS (SELECT *, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
                sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
                sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g),
t AS (SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS prec,
             CASE WHEN tp - pos + fp - neg > 0 THEN CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg)
                  ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS prev FROM r)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(CAST(neg AS DOUBLE) / N * (tp - pos / 2.0) / P) END AS auc_roc,
       CASE WHEN max(P) > 0 THEN sum(CAST(pos AS DOUBLE) / P * (prec + prev) / 2.0) END AS auc_pr
FROM t
"""

AUC_ROC_EXACT_SQL = f"SELECT auc_roc FROM ({CURVE_AREAS_SQL})"

AUC_PR_EXACT_SQL = f"SELECT auc_pr FROM ({CURVE_AREAS_SQL})"

EVALUATION_REPORT_STANDIN_SQL = f"""
SELECT a.auc_roc, a.auc_pr, o.accuracy, o.weighted_f1, o.weighted_precision, o.weighted_recall,
       c.tn, c.fp, c.fn, c.tp, f.fraud_precision, f.fraud_recall, f.fraud_f1
FROM ({CURVE_AREAS_SQL}) a, ({OVERALL_METRICS_SQL}) o, ({CONFUSION_COUNTS_SQL}) c, ({FRAUD_CLASS_METRICS_SQL}) f
"""

