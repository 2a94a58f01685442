"""Defaults shared by the training and scoring jobs.

Every value here is a parameter somewhere; these are only the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Label column of the labelled history.
LABEL_COL = "is_fraud"

# Per-row training weight column produced by class weighting.
WEIGHT_COL = "classWeight"

# Numeric model inputs, in feature-vector order.
NUMERIC_FEATURES = ("amt", "lat", "long", "city_pop")

# Categorical model inputs used by the registered jobs.  The schema rule
# (every remaining string column) would also pick the transaction time and
# date of birth, whose vocabularies grow with the data; see
# operators.prepare.select_features for the rule itself.
CATEGORICAL_FEATURES = ("category", "gender", "state")

# Identifier and personal columns removed before feature selection.
IDENTIFIER_COLUMNS = (
    "_c0", "cc_num", "trans_num", "unix_time", "merchant", "merch_lat",
    "merch_long", "first", "last", "street", "city", "zip", "job",
)

# Topic names and the monitoring query name of the scoring service.
RAW_TOPIC = "raw-transactions"
SCORED_TOPIC = "processed-transactions"
METRICS_TOPIC = "transaction-metrics"
MONITOR_QUERY_NAME = "ml-fraud-detection-console"

# Version tag stamped on every scored event.
MODEL_VERSION = "RandomForest_fraudTest_v1.0"

# Text format of event and history transaction times (UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Stream limits of the scoring service.
MAX_OFFSETS_PER_TRIGGER = 1000
WATERMARK_DELAY = "5 minutes"
METRICS_WINDOW = "1 minute"


@dataclass(frozen=True)
class RiskRules:
    """Cut-offs of the risk tier and recommended action, on the 0-100 scale.

    Rules are applied first match wins:

    * ``fraud_status``: HIGH_RISK when the prediction is 1, else MEDIUM_RISK
      above ``medium_risk``, else LOW_RISK.
    * ``recommended_action``: BLOCK when the prediction is 1, else
      HOLD_FOR_REVIEW above ``hold_for_review``, else FLAG above ``flag``,
      else APPROVE.

    ``decision_threshold`` is the score above which the predicted class is 1.
    With the default 50, HOLD_FOR_REVIEW cannot occur; raise the threshold
    above 60 to bring it into play.
    """

    decision_threshold: float = 50.0
    medium_risk: float = 40.0
    hold_for_review: float = 60.0
    flag: float = 30.0


DEFAULT_RULES = RiskRules()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings of the training job."""

    num_trees: int = 50
    max_depth: int = 8
    max_bins: int = 32
    subsampling_rate: float = 0.8
    seed: int = 42
    impurity: str = "gini"
    # Memory for split statistics per pass; more memory splits more tree
    # nodes per pass over the data, so a deep forest needs fewer passes.
    max_memory_mb: int = 1024
    # Partitions of the training rows, which the bagging samples depend on;
    # None takes the session's spark.sql.shuffle.partitions, or more for many rows.
    partitions: int | None = None


@dataclass(frozen=True)
class TuningSettings:
    """Grid and validation split of the tuning step."""

    num_trees: tuple = (30, 50)
    max_depth: tuple = (6, 8)
    train_ratio: float = 0.8
    parallelism: int = 4
    seed: int = 42
