"""Training and model jobs: tuning, the fixed forest, scoring and evaluation.

Training is costly (five forest fits), so one run per session and data
folder is kept and shared by every job that needs the model:

* the prepared history (all rows, class weight, random split side) is
  written once under the shared checkpoint folder, so both sides of the
  split are stable however often they are read;
* the tuned model is saved there, and jobs load it back as a deployment
  would.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, LABEL_COL, NUMERIC_FEATURES, WEIGHT_COL, ForestSettings, TuningSettings
from ..functions.rules import valid_numerics
from ..operators import evaluate, features, prepare, scoring, training
from . import history as history_jobs
from . import topic as topic_jobs
from .workspace import dataset_root, materialize, run_folder, spread


@dataclass
class TrainingRun:
    """What one training run left behind for a data folder."""

    root: str
    prepared_path: str
    model_path: str
    grid: list
    best: tuple
    ratio: float
    extra: dict = field(default_factory=dict)


_RUNS: dict = {}

log = logging.getLogger(__name__)


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """The session, the data folder and the state of its history's files: changed data is prepared anew."""
    files = history_jobs.load(spark, data_dir).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("h"))
    state = files.distinct().agg(F.count("*"), F.bit_xor("h")).first()
    return spark.sparkContext.applicationId, os.path.abspath(data_dir), *state


def prepare_frame(hist: DataFrame, path: str, overwrite: bool = False, ratio: float | None = None,
                  categorical=CATEGORICAL_FEATURES) -> tuple[DataFrame, float]:
    """Write row number, label, model inputs, class weight and random split side to ``path``; read them back.

    The weight ratio (computed here unless given) is taken over the whole
    table before the split, and training stops with an error when either
    label is absent.
    """
    if ratio is None:
        ratio = prepare.class_weight_ratio(hist)
    used = [c for c in hist.columns if c in ("_c0", LABEL_COL, *NUMERIC_FEATURES, *categorical)]
    prepared = prepare.with_random_split(prepare.add_class_weights(hist, ratio)).select(*used, WEIGHT_COL, "split")
    return materialize(prepared, path, overwrite), ratio


def prepared_history(spark: SparkSession, data_dir: str,
                     ratio: float | None = None) -> tuple[DataFrame, float]:
    """The data folder's history with class weight and random split side, written once per session."""
    key = _key(spark, data_dir) + ("prepared",)
    if key not in _RUNS:
        path = f"{run_folder(spark, data_dir, 'training')}/prepared_history"
        _, ratio = prepare_frame(history_jobs.load(spark, data_dir), path, overwrite=True, ratio=ratio)
        _RUNS[key] = (path, ratio)
    path, ratio = _RUNS[key]
    return spark.read.parquet(path), ratio


def profile_frame(hist: DataFrame) -> dict:
    """Rows per label and null count per column from one aggregate; logged and returned."""
    y = F.col(LABEL_COL)
    row = hist.agg(
        F.count_if(y == 0).alias("_legit"), F.count_if(y == 1).alias("_fraud"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in hist.columns]).first()
    per_label = {0: row["_legit"], 1: row["_fraud"]}
    nulls = {c: row[c] for c in hist.columns if row[c]}
    for label, n in per_label.items():
        log.info("label %s: %d rows", label, n)
    for c, n in nulls.items():
        log.info("column %s: %d nulls", c, n)
    return {"rows_per_label": per_label, "null_counts": nulls}


def training_inputs(df: DataFrame, categorical=CATEGORICAL_FEATURES, numerics=NUMERIC_FEATURES) -> DataFrame:
    """Only the columns a fit reads, so cached splits stay narrow.

    Rows whose label is not 0 or 1 are left out of fits (the quarantine
    rule of ingest); a stray label value would otherwise make the forest
    a three-class model.
    """
    return df.where(F.col(LABEL_COL).isin(0, 1)).select(*numerics, *categorical, LABEL_COL, WEIGHT_COL)


def training_run(spark: SparkSession, data_dir: str, tuning: TuningSettings = TuningSettings(),
                 settings: ForestSettings = ForestSettings(), again: bool = False) -> TrainingRun:
    """Tune, refit and save the risk model for a data folder.

    A run of this session serves again while the data hasn't changed, unless
    ``again`` asks for a new one.
    """
    key = _key(spark, data_dir)
    run = None if again else _RUNS.get(key)
    if run is not None:
        return run
    root = dataset_root(spark, data_dir)
    report = profile_frame(history_jobs.load(spark, data_dir))
    labels = report["rows_per_label"]
    prepared, ratio = prepared_history(spark, data_dir, prepare.ratio_from_counts(labels[0], labels[1]))
    train = spread(training_inputs(prepared.where(F.col("split") == "train")), settings.partitions, sum(labels.values()))
    best_model, grid = training.tune(train, settings=settings, tuning=tuning)
    for trees, depth, auc in grid:
        log.info("grid point %d trees, depth %d: validation AUC-ROC %.4f", trees, depth, auc)
    model_path = training.save_model(best_model, f"{root}/risk_model", overwrite=True)
    rf = training.forest_of(best_model)
    run = TrainingRun(root=root, prepared_path=_RUNS[key + ("prepared",)][0], model_path=model_path, grid=grid,
                      best=(int(rf.getNumTrees), int(rf.getOrDefault("maxDepth"))), ratio=ratio,
                      extra={"profile": report})
    log.info("best model: %d trees, depth %d; saved to %s", run.best[0], run.best[1], model_path)
    _RUNS[key] = run
    return run


def split_side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """One side ('train' or 'test') of the training run's split."""
    return prepared_history(spark, data_dir)[0].where(F.col("split") == side)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The tuned model of the data folder, loaded from its saved directory once per session."""
    run = training_run(spark, data_dir)
    if "loaded" not in run.extra:
        run.extra["loaded"] = scoring.require_model(run.model_path)
    return run.extra["loaded"]


# ------------------------------------------------------------ split & tuning

def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for each history row, seeded 80/20 random sampling (the training split)."""
    return prepared_history(spark, data_dir)[0].select("_c0", LABEL_COL, "split")


def grid_search_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC-ROC of each tree count and depth on the inner split."""
    run = training_run(spark, data_dir)
    return spark.createDataFrame(run.grid, "num_trees int, max_depth int, validation_auc_roc double")


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning setting and the number of train rows its refit used."""
    run = training_run(spark, data_dir)
    refit_rows = split_side(spark, data_dir, "train").where(valid_numerics()).select(
        F.count(F.lit(1)).alias("refit_rows"))
    return refit_rows.select(F.lit(run.best[0]).cast("int").alias("num_trees"),
                             F.lit(run.best[1]).cast("int").alias("max_depth"), "refit_rows")


def fixed_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest with the fixed settings (50 trees, depth 8) fitted on the train side.

    Reuses the tuned model when tuning chose the same setting, since the
    refit is then the same fit.
    """
    run = training_run(spark, data_dir)
    settings = ForestSettings()
    if run.best == (settings.num_trees, settings.max_depth):
        return saved_model(spark, data_dir)
    if "fixed_forest" not in run.extra:
        pipeline, _ = training.risk_pipeline(settings=settings)
        rows = sum(run.extra["profile"]["rows_per_label"].values())
        model = pipeline.fit(spread(training_inputs(split_side(spark, data_dir, "train")), settings.partitions, rows))
        run.extra["fixed_forest"] = training.save_model(model, f"{run.root}/fixed_forest", overwrite=True)
    return scoring.require_model(run.extra["fixed_forest"])


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-setting forest: its size, feature count and AUC-ROC on its own training rows."""
    model = fixed_forest(spark, data_dir)
    rf = training.forest_of(model)
    scored = scoring.model_probability(model, split_side(spark, data_dir, "train"))
    areas = evaluate.curve_areas(scored.withColumn("s", F.col("fraud_probability") / 100.0), "s")
    return areas.select(F.lit(int(rf.getNumTrees)).cast("int").alias("num_trees"),
                        F.lit(int(rf.getOrDefault("maxDepth"))).cast("int").alias("max_depth"),
                        F.lit(int(rf.numFeatures)).cast("int").alias("num_features"),
                        F.col("auc_roc").alias("train_auc_roc"))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept history row's dense feature vector (vocabulary from all rows)."""
    hist = history_jobs.load(spark, data_dir)
    fitted = features.feature_pipeline().fit(hist)
    return features.encoded_features(fitted, hist)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature-vector slot in the tuned forest, with the slot's name.

    Names come from the assembled vector's attributes (numerics by name,
    one-hot slots as ``<column>_vec_<label>``); importances sum to 1.
    """
    model = saved_model(spark, data_dir)
    assembled = model.transform(split_side(spark, data_dir, "train").limit(0))
    attrs = assembled.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a["name"] for group in attrs.values() for a in group}
    weights = training.forest_of(model).featureImportances.toArray()
    rows = [(i, names.get(i, f"f{i}"), float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "slot int, feature_name string, importance double")


# ------------------------------------------------------------ scoring

def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows that the tuned model can score, with its probability of fraud and predicted class."""
    from pyspark.ml.functions import vector_to_array

    out = saved_model(spark, data_dir).transform(scoring.keep_scorable(split_side(spark, data_dir, "test")))
    return out.withColumn("probability", vector_to_array("probability")[1])


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the tuned model: probability of fraud and predicted class."""
    return scored_test_rows(spark, data_dir).select("_c0", LABEL_COL, "probability", "prediction")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten scored test rows with the smallest row numbers (a top-k report)."""
    return batch_score(spark, data_dir).orderBy("_c0").limit(10).select(
        "_c0", LABEL_COL, "prediction", "probability")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model (overwriting), load it back, and count test rows scored differently.

    Both models score the same rows in one pass, so no join is needed.
    """
    from pyspark.ml.functions import vector_to_array

    original = saved_model(spark, data_dir)
    copy_path = training.save_model(original, f"{training_run(spark, data_dir).root}/risk_model_copy",
                                    overwrite=True)
    reloaded = scoring.require_model(copy_path)
    test = scoring.keep_scorable(split_side(spark, data_dir, "test"))
    first = original.transform(test).select(
        *test.columns, vector_to_array("probability")[1].alias("p_a"), F.col("prediction").alias("y_a"))
    second = reloaded.transform(first).select(
        "p_a", "y_a", vector_to_array("probability")[1].alias("p_b"), F.col("prediction").alias("y_b"))
    differs = ~(F.col("p_a").eqNullSafe(F.col("p_b")) & F.col("y_a").eqNullSafe(F.col("y_b")))
    return second.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("rows_differing"))


def backfill_scores(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """All kept history rows scored by the model, with rules (not yet written)."""
    model = model or saved_model(spark, data_dir)
    hist = history_jobs.load(spark, data_dir)
    return scoring.apply_rules(scoring.model_probability(model, hist))


BACKFILL_COLUMNS = ("_c0", LABEL_COL, "fraud_probability", "ml_prediction", "fraud_status", "recommended_action")


def backfill_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole history with the saved model and write the scored table.

    Returns the written table, so later reads do not score again.
    """
    out = run_folder(spark, data_dir, "backfill")
    return materialize(backfill_scores(spark, data_dir).select(*BACKFILL_COLUMNS), out)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUCs, confusion counts, overall and fraud-class metrics of the saved model on the history."""
    scored = backfill_scores(spark, data_dir).select(
        LABEL_COL, (F.col("fraud_probability") / 100.0).alias("s"), "ml_prediction")
    return evaluate.evaluation_report(scored, "s")


TRAINING_REPORT_COLUMNS = ("train_rows", "test_rows", "num_trees", "max_depth") + evaluate.REPORT_COLUMNS


def training_report(prepared: DataFrame, model: PipelineModel, best: tuple) -> DataFrame:
    """Split sizes, chosen setting and exact test metrics of a trained model, one row."""
    sizes = prepared.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                         F.count_if(F.col("split") == "test").alias("test_rows")).first()
    test = prepared.where(F.col("split") == "test")
    scored = scoring.apply_rules(scoring.model_probability(model, test)).select(
        LABEL_COL, (F.col("fraud_probability") / 100.0).alias("s"), "ml_prediction")
    return evaluate.evaluation_report(scored, "s").select(
        F.lit(sizes["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("bigint").alias("test_rows"),
        F.lit(best[0]).cast("int").alias("num_trees"), F.lit(best[1]).cast("int").alias("max_depth"),
        *evaluate.REPORT_COLUMNS)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate on the test side and save the model; one report row.

    The report has the split sizes, the chosen setting and the test
    metrics (exact AUCs) with the model's fraud probability as score.
    """
    run = training_run(spark, data_dir, again=True)
    return training_report(spark.read.parquet(run.prepared_path), saved_model(spark, data_dir), run.best)


def train_from_history(history: DataFrame, work_dir: str, model_path: str, categorical=CATEGORICAL_FEATURES,
                       tuning: TuningSettings = TuningSettings(), settings: ForestSettings = ForestSettings(),
                       overwrite_model: bool = False) -> DataFrame:
    """The whole training job for any labelled history frame; returns the one-row report.

    Profiles the history (rows per label, nulls per column), weights the
    classes over the whole input, splits 80/20 (seed 42) into a table under
    ``work_dir``, tunes trees and depth on an inner split, refits the winner
    on the train side, saves the pipeline to ``model_path`` (replacing an
    earlier save only with ``overwrite_model``; a failed save raises) and
    evaluates it on the test side.  ``work_dir`` must be a new folder.
    """
    labels = profile_frame(history)["rows_per_label"]
    prepared, _ = prepare_frame(history, f"{work_dir.rstrip('/')}/prepared_history",
                                ratio=prepare.ratio_from_counts(labels[0], labels[1]), categorical=categorical)
    train = spread(training_inputs(prepared.where(F.col("split") == "train"), categorical), settings.partitions, sum(labels.values()))
    best_model, grid = training.tune(train, categorical=categorical, settings=settings, tuning=tuning)
    for trees, depth, auc in grid:
        log.info("grid point %d trees, depth %d: validation AUC-ROC %.4f", trees, depth, auc)
    training.save_model(best_model, model_path, overwrite=overwrite_model)
    rf = training.forest_of(best_model)
    return training_report(prepared, best_model, (int(rf.getNumTrees), int(rf.getOrDefault("maxDepth"))))


def train_from_csv(spark: SparkSession, csv_path: str, work_dir: str, model_path: str,
                   infer_types: bool = False, categorical=CATEGORICAL_FEATURES,
                   overwrite_model: bool = False) -> DataFrame:
    """Train from a header CSV export of the history (declared schema unless ``infer_types``)."""
    from ..sources import history as history_source

    hist = history_source.read_history_csv(spark, csv_path, infer_types=infer_types)
    return train_from_history(hist, work_dir, model_path, categorical, overwrite_model=overwrite_model)


# ------------------------------------------------------------ stump

def stump_run(spark: SparkSession, data_dir: str) -> dict:
    """Fit, save and reload the one-split stump on ``amt > 150``; cached per session."""
    key = _key(spark, data_dir) + ("stump",)
    if key in _RUNS:
        return _RUNS[key]
    hist = history_jobs.load(spark, data_dir)
    ratio = prepare.class_weight_ratio(hist)
    rows = prepare.add_class_weights(hist, ratio).where(F.col("amt").isNotNull() & ~F.isnan("amt"))
    model = training.stump_pipeline().fit(rows.select("amt", LABEL_COL, WEIGHT_COL))
    path = training.save_model(model, f"{dataset_root(spark, data_dir)}/stump_model", overwrite=True)
    run = {"path": path, "ratio": ratio, "fitted": model}
    _RUNS[key] = run
    return run


def stump_fit_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side of ``amt > 150``: label counts and the reloaded stump's fraud probability.

    Raises when the reloaded model's probabilities differ from the fitted
    model's on any row.
    """
    from pyspark.ml.functions import vector_to_array

    run = stump_run(spark, data_dir)
    reloaded = scoring.require_model(run["path"])
    hist = history_jobs.load(spark, data_dir).where(F.col("amt").isNotNull() & ~F.isnan("amt"))
    a = run["fitted"].transform(hist.select("amt", LABEL_COL)).select(
        "amt", LABEL_COL, vector_to_array("probability")[1].alias("p_fit"))
    b = reloaded.transform(a).select(LABEL_COL, (F.col("amt") > 150).alias("high_amount"), "p_fit",
                                     vector_to_array("probability")[1].alias("probability"))
    sides = b.groupBy("high_amount").agg(
        F.count_if(F.col(LABEL_COL) == 0).alias("neg"), F.count_if(F.col(LABEL_COL) == 1).alias("pos"),
        F.max("probability").alias("probability"), F.min("probability").alias("p_min"),
        F.count_if(F.col("p_fit") != F.col("probability")).alias("mismatch"))
    differs = (F.col("mismatch") > 0) | (F.col("p_min") != F.col("probability"))
    checked = F.when(differs, F.raise_error(F.lit("reloaded stump scores differ from the fitted model")).cast(
        "double")).otherwise(F.col("probability"))
    return sides.select("high_amount", "neg", "pos", checked.alias("probability"))


def stump_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic events scored by the saved stump: the 18 published columns, replay clock."""
    model = scoring.require_model(stump_run(spark, data_dir)["path"])
    events = topic_jobs.decoded(spark, data_dir)
    prepared = scoring.prepare_for_scoring(events, topic_jobs.clock_literal(topic_jobs.REPLAY_CLOCK))
    scored = scoring.model_probability(model, prepared, numerics=("amt",))
    out = scoring.stamp(scoring.apply_rules(scored), clock=topic_jobs.clock_literal(topic_jobs.REPLAY_CLOCK))
    return scoring.scored_projection(out)
