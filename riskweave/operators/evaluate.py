"""Distributed evaluation of a fraud score against the label.

Every metric is an aggregate over the scored rows; nothing row-level is
collected.  The areas under the ROC and precision-recall curves need
running totals of positives and negatives in descending score order.
They are computed without a single-partition window:

1. count positives and negatives per distinct score (partial aggregation);
2. checkpoint those counts (one scan of the input), then cut the distinct
   scores into ranges of about a million scores each at approximate
   quantiles (a bounded list of cut points) and bucket them by binary search;
3. total each range (at most a few thousand rows) and turn those totals
   into offsets with a window over that small table, joined back by
   broadcast;
4. within each range, a window partitioned by range adds the running sums.

So no task ever holds more than about a million distinct scores, whatever
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LABEL_COL

REPORT_COLUMNS = (
    "auc_roc", "auc_pr", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall",
    "tn", "fp", "fn", "tp", "fraud_precision", "fraud_recall", "fraud_f1",
)


def _ratio(num, den):
    """num / den as a double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label_col: str = LABEL_COL, prediction_col: str = "ml_prediction") -> DataFrame:
    """One row: tn, fp, fn, tp.  Rows with another label or prediction count in none."""
    y, p = F.col(label_col), F.col(prediction_col)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def overall_metric_columns() -> dict:
    """Accuracy and class-count-weighted precision, recall and F1 from tn/fp/fn/tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    w0, w1 = _ratio(tn + fp, n), _ratio(fn + tp, n)
    return {
        "accuracy": _ratio(tn + tp, n),
        "weighted_f1": w0 * f0 + w1 * f1,
        "weighted_precision": w0 * p0 + w1 * p1,
        "weighted_recall": w0 * r0 + w1 * r1,
    }


def fraud_metric_columns() -> dict:
    """Precision, recall and F1 of the fraud class; each 0 when its denominator is 0."""
    fp, fn, tp = (F.col(c) for c in ("fp", "fn", "tp"))
    prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return {
        "fraud_precision": prec,
        "fraud_recall": rec,
        "fraud_f1": _ratio(2 * prec * rec, prec + rec),
    }


def overall_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, weighted_f1, weighted_precision, weighted_recall from a confusion row."""
    cols = overall_metric_columns()
    return counts.select(*[v.alias(k) for k, v in cols.items()])


def fraud_class_metrics(counts: DataFrame) -> DataFrame:
    """fraud_precision, fraud_recall, fraud_f1 from a confusion row."""
    cols = fraud_metric_columns()
    return counts.select(*[v.alias(k) for k, v in cols.items()])


def bucket_count(distinct_scores: int, per_bucket: int = 1_000_000, most: int = 4096) -> int:
    """Buckets for the running totals: about ``per_bucket`` distinct scores each, 2 to ``most``.

    At least two, so buckets always come from cut points and the offsets
    join back on a real key.
    """
    return max(2, min(most, -(-distinct_scores // per_bucket)))


def score_running_totals(df: DataFrame, score_col: str, label_col: str = LABEL_COL,
                         buckets: int | None = None, prediction_col: str | None = None) -> DataFrame:
    """Per distinct score: pos, neg, and running totals tp, fp, rank in descending score order.

    Also carries the overall totals P and N and the number of distinct
    scores D.  With ``prediction_col``, each score also carries its share of
    the confusion counts (c_tn, c_fp, c_fn, c_tp), so one later aggregate
    yields both the curve and the counts.  Rows with a null score take part
    in the confusion counts only.

    The per-score counts are computed eagerly and checkpointed to the
    session's checkpoint folder.  ``buckets`` (default: from the number of
    distinct scores, see ``bucket_count``) ranges are cut at approximate
    quantiles of that small table, and a Bucketizer assigns each score its
    range by binary search.
    """
    from pyspark.ml.feature import Bucketizer

    from ..plans.workspace import shared_root

    y = F.col(label_col)
    aggs = [F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")]
    if prediction_col is not None:
        p = F.col(prediction_col)
        aggs += [F.count_if((y == 0) & (p == 0)).alias("c_tn"), F.count_if((y == 0) & (p == 1)).alias("c_fp"),
                 F.count_if((y == 1) & (p == 0)).alias("c_fn"), F.count_if((y == 1) & (p == 1)).alias("c_tp")]
    # One scan of the scored rows: the per-score counts (one row per distinct
    # score) are checkpointed, and the cut points, bucket totals and running
    # sums all read that small table.
    shared_root(df.sparkSession)
    counts = df.groupBy(F.col(score_col).cast("double").alias("s")).agg(*aggs).checkpoint(eager=True)
    scored = counts.where(F.col("s").isNotNull())
    if buckets is None:
        buckets = bucket_count(scored.count())
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(scored.approxQuantile("s", probs, 0.5 / buckets))) if probs else []
    splits = [float("-inf")] + [c for c in cuts if c == c] + [float("inf")]
    if len(splits) > 2:
        scored = Bucketizer(splits=splits, inputCol="s", outputCol="bucket", handleInvalid="keep").transform(scored)
    else:
        scored = scored.withColumn("bucket", F.lit(0.0))
    per_bucket = scored.groupBy("bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_n"))
    higher = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("tp0"),
        F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("fp0"),
        F.coalesce(F.sum("b_n").over(higher), F.lit(0)).alias("rank0"),
        F.sum("b_pos").over(everything).alias("P"),
        F.sum("b_neg").over(everything).alias("N"),
        F.sum("b_n").over(everything).alias("D"),
    )
    within = Window.partitionBy("bucket").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    extra = [c for c in ("c_tn", "c_fp", "c_fn", "c_tp") if c in counts.columns]
    on_curve = (scored.join(F.broadcast(offsets), "bucket")
                .select("s", "pos", "neg", "P", "N", "D", *extra,
                        (F.col("tp0") + F.sum("pos").over(within)).alias("tp"),
                        (F.col("fp0") + F.sum("neg").over(within)).alias("fp"),
                        (F.col("rank0") + F.count(F.lit(1)).over(within)).alias("rank")))
    if not extra:
        return on_curve
    # Rows without a score count only toward the confusion counts.
    off_curve = counts.where(F.col("s").isNull()).select(
        "s", "pos", "neg", *[F.lit(None).cast("long").alias(c) for c in ("P", "N", "D")], *extra,
        *[F.lit(None).cast("long").alias(c) for c in ("tp", "fp", "rank")])
    return on_curve.unionByName(off_curve)


def _curve_terms(group_pos, group_neg, tp, fp, P, N):
    """ROC and PR trapezoid terms of one curve step (a score or a bin)."""
    roc = F.try_divide(group_neg.cast("double"), N.cast("double")) * \
        F.try_divide((tp - group_pos / F.lit(2.0)).cast("double"), P.cast("double"))
    prec = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    tp_prev, fp_prev = tp - group_pos, fp - group_neg
    prev = F.when(tp_prev + fp_prev > 0, F.try_divide(tp_prev.cast("double"), (tp_prev + fp_prev).cast("double"))) \
        .otherwise(prec)
    pr = F.try_divide(group_pos.cast("double"), P.cast("double")) * (prec + prev) / F.lit(2.0)
    return roc, pr


def _areas(steps: DataFrame, extra=()) -> DataFrame:
    """Sum curve terms of steps (pos, neg, tp, fp, P, N) into auc_roc and auc_pr.

    Steps with a null score count only toward the ``extra`` sums.
    """
    roc, pr = _curve_terms(F.col("pos"), F.col("neg"), F.col("tp"), F.col("fp"), F.col("P"), F.col("N"))
    on_curve = F.col("tp").isNotNull()
    return steps.agg(
        F.when(F.max("P") > 0, F.when(F.max("N") > 0, F.coalesce(F.sum(F.when(on_curve, roc)), F.lit(0.0))))
        .alias("auc_roc"),
        F.when(F.max("P") > 0, F.coalesce(F.sum(F.when(on_curve, pr)), F.lit(0.0))).alias("auc_pr"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c[2:]) for c in extra],
    )


def _thin(totals: DataFrame, num_bins: int, extra=()) -> DataFrame:
    """Merge consecutive distinct scores into about ``num_bins`` bins.

    A bin's step ends at its last (lowest) score, so its running totals
    are the largest in the bin.  Fewer than two scores per bin means no
    thinning, as in Spark's binary evaluator.
    """
    grouping = F.greatest(F.lit(1), F.floor(F.col("D") / F.lit(num_bins)))
    return (totals.groupBy(F.floor((F.col("rank") - 1) / grouping).alias("bin"))
            .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("tp").alias("tp"),
                 F.max("fp").alias("fp"), F.max("P").alias("P"), F.max("N").alias("N"),
                 *[F.sum(c).alias(c) for c in extra]))


def curve_areas(df: DataFrame, score_col: str, label_col: str = LABEL_COL, num_bins: int = 0,
                buckets: int | None = None) -> DataFrame:
    """One row: auc_roc and auc_pr of a score against a 0/1 label.

    ``num_bins`` 0 gives the exact areas (tied scores form one step: half
    credit in ROC, one trapezoid in PR).  A positive ``num_bins`` thins
    the curve to about that many points by merging consecutive distinct
    scores, as Spark's binary evaluator does by default.  Null when a
    class is absent (ROC) or there are no positives (PR).
    """
    totals = score_running_totals(df, score_col, label_col, buckets)
    if num_bins and num_bins > 0:
        totals = _thin(totals, num_bins)
    return _areas(totals)


def evaluation_report(df: DataFrame, score_col: str, label_col: str = LABEL_COL,
                      prediction_col: str = "ml_prediction", num_bins: int = 0,
                      buckets: int | None = None) -> DataFrame:
    """One-row report: both areas, confusion counts, overall and fraud-class metrics.

    The confusion counts ride along with the per-score counts, so one
    shuffle of the scored rows feeds every figure.
    """
    extra = ("c_tn", "c_fp", "c_fn", "c_tp")
    totals = score_running_totals(df, score_col, label_col, buckets, prediction_col)
    if num_bins and num_bins > 0:
        totals = _thin(totals, num_bins, extra)
    both = _areas(totals, extra)
    return both.select(
        "auc_roc", "auc_pr",
        *[v.alias(k) for k, v in overall_metric_columns().items()],
        "tn", "fp", "fn", "tp",
        *[v.alias(k) for k, v in fraud_metric_columns().items()],
    )
