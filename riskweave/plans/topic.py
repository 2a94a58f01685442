"""Jobs over raw topic records: decoding, parse losses and stand-in scoring.

The records are the envelope a stream source delivers (binary ``value``,
broker ``timestamp``, partition and offset).  Batch jobs here take the
whole archive at once; the streaming forms are in ``riskweave.streaming``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, IDENTIFIER_COLUMNS, NUMERIC_FEATURES
from ..functions.rules import valid_numerics
from ..operators import features, prepare, profile, scoring, windows
from ..sources import sinks, topic
from ..sources.schemas import ENVELOPE_SCHEMA, EVENT_SCHEMA, feeds
from . import history as history_jobs
from .workspace import table_path

MESSAGES = "txn_messages"

# Fixed clock of replay jobs: a rerun over the same records reproduces
# every column, timestamps included.
REPLAY_CLOCK = datetime(2026, 3, 9, 0, 0, 0, tzinfo=timezone.utc)


def clock_literal(clock: datetime | None):
    """A timestamp literal for a fixed clock, or None for the current time."""
    if clock is None:
        return None
    return F.lit(clock).cast("timestamp")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic records of a data folder."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, MESSAGES))


def decoded(spark: SparkSession, data_dir: str, keep=("kafka_timestamp",)) -> DataFrame:
    """Every record decoded into the 20 event fields plus ``keep`` envelope columns."""
    return topic.decode_events(load_records(spark, data_dir), keep)


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 declared event fields of each record plus its broker time."""
    return decoded(spark, data_dir)


def event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each decoded field over all records, zeros included."""
    return profile.null_profile(decoded(spark, data_dir), keep_zero=True)


def scoring_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by fate before scoring: empty, not JSON, missing a numeric input, scored.

    One aggregate over the records.  The scoring stream reports the same
    counts as observed metrics while it runs (see streaming.scoring).
    """
    events = topic.decode_events(load_records(spark, data_dir), keep=("value",))
    classed = events.withColumn("record_class", topic.record_class(decoded=True))
    return drop_counts(classed, "record_class", "total_records", "empty_value")


def drop_counts(events: DataFrame, class_col: str, total_name: str, empty_name: str) -> DataFrame:
    """One-row counts of the four fates, given a pre-decoding class column."""
    fate = fate_column(class_col, empty_name)
    return events.agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(fate == empty_name).alias(empty_name),
        F.count_if(fate == "not_json").alias("not_json"),
        F.count_if(fate == "missing_numeric").alias("missing_numeric"),
        F.count_if(fate == "scored").alias("scored"),
    )


def fate_column(class_col: str, empty_name: str, numerics=NUMERIC_FEATURES):
    """What happens to a decoded row: the pre-decoding class, else missing_numeric or scored."""
    c = F.col(class_col)
    return (F.when(c.isin(empty_name, "empty_value", "empty_line"), F.lit(empty_name))
            .when(c == "not_json", F.lit("not_json"))
            .when(~valid_numerics(numerics), F.lit("missing_numeric"))
            .otherwise(F.lit("scored")))


def prepare_scoring(spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK) -> DataFrame:
    """Decoded records with the constant scoring weight and the processing time."""
    return scoring.prepare_for_scoring(decoded(spark, data_dir), clock_literal(clock))


def standin_scored(spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK,
                   keep=("kafka_timestamp",)) -> DataFrame:
    """Kept records scored with the stand-in score (all decoded columns kept)."""
    return scoring.score_events(decoded(spark, data_dir, keep), model=None, clock=clock_literal(clock))


def standin_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 published columns of each kept record, stand-in score, replay clock."""
    return scoring.scored_projection(standin_scored(spark, data_dir))


def standin_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-column monitoring view of each kept record, stand-in score."""
    return scoring.monitor_projection(standin_scored(spark, data_dir))


def standin_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time minute and tier metrics over the whole archive, stand-in score."""
    return windows.event_time_metrics(standin_scored(spark, data_dir))


def watermark_final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute windows a five-minute watermark has closed by the archive's end."""
    return windows.closed_event_time_metrics(standin_scored(spark, data_dir))


def publish_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stand-in scored event as one JSON message value."""
    return sinks.encode_messages(standin_scored_events(spark, data_dir))


def publish_metrics_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed minute-window metrics row as one JSON message value."""
    return sinks.encode_messages(watermark_final_windows(spark, data_dir))


def unseen_category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event values of category, gender and state missing from the history's vocabulary.

    Null counts as one unseen value.  Only records that are one JSON object
    take part.  The event values are stacked and counted first (partial
    aggregation, so a hot value never crowds one task), and only the
    distinct values are anti-joined with the vocabulary; the join strategy
    is left to the optimizer, which broadcasts a side only when its
    measured size is small.
    """
    events = topic.decode_events(load_records(spark, data_dir), keep=("value",))
    events = events.where(topic.record_class(decoded=True).isNull())
    pairs = events.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES
    ])).alias("p")).select("p.*")
    vocab = features.vocabulary(history_jobs.load(spark, data_dir), CATEGORICAL_FEATURES)
    known = vocab.select("column_name", F.col("label").alias("value"))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.join(known, ["column_name", "value"], "left_anti")


def feature_schema_rows(history_schema, event_schema=EVENT_SCHEMA, categorical=None) -> list[tuple]:
    """(feature, history type, event type, compatible) for each model input.

    Features follow the schema rule over the history without identifiers,
    unless ``categorical`` names them.  Types are Spark's simple type names;
    a feature is compatible when both sides have it with equal types or
    both numeric.
    """
    from pyspark.sql import types as T

    reduced = T.StructType([f for f in history_schema.fields if f.name not in IDENTIFIER_COLUMNS])
    numerics, cats = prepare.select_features(reduced)
    if categorical is not None:
        cats = list(categorical)
    hist = {f.name: f.dataType for f in history_schema.fields}
    ev = {f.name: f.dataType for f in event_schema.fields}
    rows = []
    for name in numerics + cats:
        h, e = hist.get(name), ev.get(name)
        rows.append((name, h.simpleString() if h else None, e.simpleString() if e else None, feeds(e, h)))
    return rows


def check_feature_schema(history_schema, event_schema=EVENT_SCHEMA, categorical=None) -> None:
    """Raise before a stream starts when a model input is missing or mistyped in events."""
    bad = [r for r in feature_schema_rows(history_schema, event_schema, categorical) if not r[3]]
    if bad:
        raise ValueError(f"event schema cannot feed the model: {bad}")


def feature_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model input with its history and event types and compatibility.

    Reads the history's schema only.
    """
    rows = feature_schema_rows(history_jobs.load(spark, data_dir).schema)
    return spark.createDataFrame(rows, "feature_name string, history_type string, event_type string, "
                                       "compatible boolean")

