"""Scoring: model or stand-in score, risk rules and published projections.

The same functions serve batch tables and streams.  A model is a fitted
PipelineModel whose last stage is a probabilistic classifier; its stages
run as JVM code, so scoring needs no Python worker.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, MODEL_VERSION, NUMERIC_FEATURES, WEIGHT_COL, RiskRules
from ..functions.rules import rule_columns, standin_probability, valid_numerics
from ..sources.schemas import MONITOR_COLUMNS, SCORED_COLUMNS

_MODEL_OUTPUTS = ("rawPrediction", "probability", "prediction")


def prepare_for_scoring(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``classWeight`` = 1.0 and ``processing_timestamp``.

    ``clock`` defaults to the current time; pass a literal for replayable
    runs.  The weight is carried for parity with the training table, but
    scoring never reads it.
    """
    return events.withColumns({
        WEIGHT_COL: F.lit(1.0),
        "processing_timestamp": clock if clock is not None else F.current_timestamp(),
    })


def keep_scorable(df: DataFrame, numerics=NUMERIC_FEATURES) -> DataFrame:
    """Rows whose numeric inputs are all present and not NaN, as the model keeps them."""
    return df.where(valid_numerics(numerics))


def model_probability(model, df: DataFrame, scale: float = 100.0, keep_model_columns: bool = False,
                      numerics=NUMERIC_FEATURES) -> DataFrame:
    """Apply a fitted model and add ``fraud_probability`` = P(class 1) x ``scale``.

    Rows with a null or NaN numeric input are removed first, which is the
    assembler's own rule, so what is scored does not depend on the
    assembler's settings.  ``numerics`` names the model's numeric inputs.
    Model working columns are dropped unless ``keep_model_columns``.
    """
    before = df.columns
    out = model.transform(keep_scorable(df, numerics))
    out = out.withColumn("fraud_probability", vector_to_array("probability")[1] * F.lit(scale))
    if keep_model_columns:
        return out
    extra = [c for c in out.columns if c not in before and c not in ("fraud_probability",) + _MODEL_OUTPUTS]
    return out.drop(*extra).drop(*_MODEL_OUTPUTS)


def standin_scores(df: DataFrame) -> DataFrame:
    """Keep scorable rows and add the stand-in ``fraud_probability`` (amt / 10, clipped)."""
    return keep_scorable(df).withColumn("fraud_probability", standin_probability())


def apply_rules(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add ml_prediction, fraud_score, fraud_status and recommended_action in one projection."""
    return scored.withColumns(rule_columns("fraud_probability", rules))


def stamp(scored: DataFrame, model_version: str = MODEL_VERSION, clock: Column | None = None) -> DataFrame:
    """Add ``model_version`` and ``prediction_timestamp`` (``clock`` or the current time)."""
    return scored.withColumns({
        "model_version": F.lit(model_version),
        "prediction_timestamp": clock if clock is not None else F.current_timestamp(),
    })


def score_events(events: DataFrame, model=None, rules: RiskRules = DEFAULT_RULES,
                 model_version: str = MODEL_VERSION, clock: Column | None = None) -> DataFrame:
    """Decoded events to scored events (all input columns plus the derived ones).

    ``model`` None uses the stand-in score.  The returned frame keeps the
    decoded columns so callers can project what they publish.
    """
    prepared = prepare_for_scoring(events, clock)
    scored = model_probability(model, prepared) if model is not None else standin_scores(prepared)
    return stamp(apply_rules(scored, rules), model_version, clock)


def scored_projection(scored: DataFrame, keep=()) -> DataFrame:
    """The 18 published columns of a scored event, after any ``keep`` columns."""
    return scored.select(*keep, *SCORED_COLUMNS)


def monitor_projection(scored: DataFrame) -> DataFrame:
    """The seven-column monitoring view of a scored event."""
    return scored.select(*MONITOR_COLUMNS)


def require_model(model_path: str):
    """Load a saved PipelineModel once; raise a clear error when it cannot be read."""
    from pyspark.ml import PipelineModel

    try:
        return PipelineModel.load(model_path)
    except Exception as exc:
        raise RuntimeError(f"no usable model at {model_path!r}; train and save one first") from exc
