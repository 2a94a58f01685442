"""Column expressions of the risk rules: scores, tiers and actions.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, NUMERIC_FEATURES, RiskRules


def valid_numerics(cols=NUMERIC_FEATURES) -> Column:
    """True when every numeric model input is present and not NaN.

    Feature assembly skips other rows, so this is the filter that decides
    which rows are scored.  Infinity and negative values pass.
    """
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond


def standin_probability(amount: str = "amt") -> Column:
    """Fixed stand-in fraud score on the 0-100 scale: amt / 10 clipped to [0, 100].

    Used where a check needs every scored value to be predictable without
    a trained model.
    """
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col(amount) / F.lit(10.0)))


def predicted_class(probability: Column, rules: RiskRules = DEFAULT_RULES) -> Column:
    """1 when the 0-100 score is above the decision threshold, else 0; null stays null."""
    return F.when(probability > F.lit(rules.decision_threshold), F.lit(1)).when(
        probability.isNotNull(), F.lit(0)
    ).cast("int")


def risk_tier(prediction: Column, probability: Column, rules: RiskRules = DEFAULT_RULES) -> Column:
    """HIGH_RISK for a predicted fraud, MEDIUM_RISK above the medium cut-off, else LOW_RISK."""
    return (
        F.when(prediction == 1, F.lit("HIGH_RISK"))
        .when(probability > F.lit(rules.medium_risk), F.lit("MEDIUM_RISK"))
        .otherwise(F.lit("LOW_RISK"))
    )


def recommended_action(prediction: Column, probability: Column, rules: RiskRules = DEFAULT_RULES) -> Column:
    """BLOCK, HOLD_FOR_REVIEW, FLAG or APPROVE, first match wins."""
    return (
        F.when(prediction == 1, F.lit("BLOCK"))
        .when(probability > F.lit(rules.hold_for_review), F.lit("HOLD_FOR_REVIEW"))
        .when(probability > F.lit(rules.flag), F.lit("FLAG"))
        .otherwise(F.lit("APPROVE"))
    )


def rule_columns(probability_col: str = "fraud_probability", rules: RiskRules = DEFAULT_RULES) -> dict:
    """The derived columns of a scored row, given its 0-100 fraud probability.

    Returns a dict for ``DataFrame.withColumns`` so all rules land in one
    projection.  ``fraud_score`` is an exact copy of the probability.
    """
    p = F.col(probability_col)
    pred = predicted_class(p, rules)
    return {
        "ml_prediction": pred,
        "fraud_score": p,
        "fraud_status": risk_tier(pred, p, rules),
        "recommended_action": recommended_action(pred, p, rules),
    }
