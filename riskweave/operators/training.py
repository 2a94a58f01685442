"""Model training: the class-weighted random forest and its tuning.

Training uses Spark ML's distributed tree learner through a Pipeline, so
vocabularies, encoders and the forest are fitted together and saved as
one directory.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Binarizer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame

from ..config import CATEGORICAL_FEATURES, LABEL_COL, NUMERIC_FEATURES, WEIGHT_COL, ForestSettings, TuningSettings
from .features import feature_stages

#: Training rows up to which several forests are fitted at a time.
ROWS_FOR_PARALLEL_FITS = 1_000_000


def fits_at_once(rows: int, most: int) -> int:
    """How many forests to fit at a time, ``most`` at most.

    Each fit keeps its own bagged copy of the rows in memory and reads it once
    per tree level.  One fit over many rows keeps all cores busy; several would
    push each other's copies out to disk.
    """
    return most if rows <= ROWS_FOR_PARALLEL_FITS else 1


def forest(settings: ForestSettings = ForestSettings(), label_col: str = LABEL_COL,
           weight_col: str = WEIGHT_COL) -> RandomForestClassifier:
    """The class-weighted forest with bootstrap and automatic feature subsets."""
    return RandomForestClassifier(
        featuresCol="features", labelCol=label_col, weightCol=weight_col,
        numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        subsamplingRate=settings.subsampling_rate, seed=settings.seed, impurity=settings.impurity,
        maxMemoryInMB=settings.max_memory_mb,
    )


def risk_pipeline(categorical=CATEGORICAL_FEATURES, numerics=NUMERIC_FEATURES,
                  settings: ForestSettings = ForestSettings()) -> tuple[Pipeline, RandomForestClassifier]:
    """Feature stages followed by the forest, unfitted."""
    rf = forest(settings)
    return Pipeline(stages=feature_stages(categorical, numerics) + [rf]), rf


def tune(train: DataFrame, categorical=CATEGORICAL_FEATURES, numerics=NUMERIC_FEATURES,
         settings: ForestSettings = ForestSettings(), tuning: TuningSettings = TuningSettings()):
    """Pick tree count and depth by validation AUC-ROC on one inner split.

    The feature stages are fitted once on the training rows and the
    assembled vectors (with label and weight only) are persisted, so the
    grid's forest fits read a narrow cached table instead of re-learning
    vocabularies on every fit.  Each grid point is fitted on
    ``train_ratio`` of the rows and scored on the rest, up to
    ``parallelism`` fits at once (see ``fits_at_once``); the winner is
    refitted on all training rows and joined to the feature stages in one
    PipelineModel.

    Returns (best PipelineModel, [(num_trees, max_depth, validation_auc_roc)]).
    Ties go to the earlier grid point: fewer trees, then lower depth.
    """
    from pyspark import StorageLevel

    features_model = Pipeline(stages=feature_stages(categorical, numerics)).fit(train)
    vectors = features_model.transform(train).select("features", LABEL_COL, WEIGHT_COL)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rf = forest(settings)
        grid = (ParamGridBuilder().addGrid(rf.numTrees, list(tuning.num_trees))
                .addGrid(rf.maxDepth, list(tuning.max_depth)).build())
        evaluator = BinaryClassificationEvaluator(labelCol=LABEL_COL, rawPredictionCol="rawPrediction",
                                                  metricName="areaUnderROC")
        tvs = TrainValidationSplit(estimator=rf, estimatorParamMaps=grid, evaluator=evaluator,
                                   trainRatio=tuning.train_ratio, seed=tuning.seed,
                                   parallelism=fits_at_once(vectors.count(), tuning.parallelism))
        fitted = tvs.fit(vectors)
    finally:
        vectors.unpersist()
    rows = [(int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(m))
            for pm, m in zip(grid, fitted.validationMetrics)]
    best = PipelineModel(stages=list(features_model.stages) + [fitted.bestModel])
    return best, rows


def forest_of(model: PipelineModel):
    """The fitted forest stage of a pipeline model."""
    return model.stages[-1]


def stump_pipeline(threshold: float = 150.0, amount_col: str = "amt", seed: int = 42) -> Pipeline:
    """A one-split tree on ``amount > threshold``, a model whose output is predictable.

    One tree, depth 1, no resampling, all features; the class weights make
    each side's probability pos * w / (pos * w + neg).
    """
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL_COL, weightCol=WEIGHT_COL,
                                numTrees=1, maxDepth=1, bootstrap=False, subsamplingRate=1.0,
                                featureSubsetStrategy="all", seed=seed)
    return Pipeline(stages=[
        Binarizer(threshold=threshold, inputCol=amount_col, outputCol="high_amount_flag"),
        VectorAssembler(inputCols=["high_amount_flag"], outputCol="features", handleInvalid="skip"),
        rf,
    ])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a fitted pipeline, encoders included; a failure raises.

    With ``overwrite`` an earlier save at ``path`` is replaced; otherwise an
    existing path is an error.
    """
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)
    return path
