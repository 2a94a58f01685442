"""A fraud model whose probabilities mean what they say."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, LABEL_COL, NUMERIC_FEATURES
from ..operators import calibration, prepare, scoring, training
from . import history as history_jobs
from .model import training_inputs
from .workspace import materialize, run_folder, spread


def part_of_ten(key: str = "_c0", salt: int = 42) -> Column:
    """A number from 0 to 9 that deals each ten consecutive row numbers over ten parts, in a start order of their own."""
    return F.pmod(F.xxhash64(F.floor(F.col(key) / 10), F.lit(salt)) % 10 + F.col(key), F.lit(10))


def calibrate_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of fraud by the forest and after calibration, for payments that neither was fitted to.

    Six tenths of the history train the forest and two tenths its calibration;
    both are saved as one model, loaded back and applied to the rest.
    """
    folder = run_folder(spark, data_dir, "calibration")
    rows = scoring.keep_scorable(history_jobs.load(spark, data_dir)).dropDuplicates(["_c0"])
    rows = materialize(rows.select("_c0", LABEL_COL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, part_of_ten().alias("part")), f"{folder}/rows")
    train = rows.where("part < 6")
    weighted = prepare.add_class_weights(train, prepare.class_weight_ratio(train))
    forest = training.risk_pipeline()[0].fit(spread(training_inputs(weighted), rows=train.count()))
    training.save_model(calibration.calibrated(forest, rows.where("part in (6, 7)")), f"{folder}/model")
    scored = scoring.require_model(f"{folder}/model").transform(rows.where("part > 7"))
    return scored.select("_c0", LABEL_COL, vector_to_array("probability")[1].alias("probability"), "calibrated_probability")
