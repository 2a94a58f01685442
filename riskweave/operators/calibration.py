"""From a forest's score, inflated by class weights, to a probability of fraud."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LABEL_COL

#: Scores are told apart to one part in so many, which bounds what the curve is fitted to.
STEPS = 10_000


def with_probability(points: DataFrame) -> DataFrame:
    """Scores as the forest gives them: a vector with the probability of fraud in second place."""
    return points.withColumn("probability", array_to_vector(F.array(1 - F.col("score"), "score")))


def isotonic(points: DataFrame) -> IsotonicRegressionModel:
    """Non-decreasing curve of ``rate`` over ``score``, each point weighted by its ``rows``."""
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="rate", weightCol="rows", predictionCol="calibrated_probability")
    return curve.fit(with_probability(points))


def calibrated(model: PipelineModel, labelled: DataFrame) -> PipelineModel:
    """``model`` followed by a curve that gives ``calibrated_probability``, fitted to rows it wasn't trained on.

    Scores are summed up first, so the curve is fitted to ``STEPS`` points at
    most.  Isotonic regression turns ranges of scores into flat steps; a second
    curve joins the middles of these, so that different scores stay different.
    Without any row there is nothing to learn from, which is an error.
    """
    score = vector_to_array("probability")[1]
    points = model.transform(labelled).select(score.alias("score"), F.col(LABEL_COL).cast("double").alias("fraud"))
    points = points.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.avg("score").alias("score"), F.avg("fraud").alias("rate"), F.count(F.lit(1)).cast("double").alias("rows")).cache()
    if points.isEmpty():
        raise ValueError("calibration needs labelled rows with all numeric inputs")
    steps = isotonic(points).transform(with_probability(points))
    middles = steps.groupBy(F.col("calibrated_probability").alias("rate")).agg(
        (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("score"), F.sum("rows").alias("rows"))
    curve = isotonic(middles)
    points.unpersist()
    return PipelineModel(stages=[*model.stages, curve])
