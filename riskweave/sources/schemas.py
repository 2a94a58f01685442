"""Declared schemas of the history, the transaction event and the envelopes."""

from __future__ import annotations

from pyspark.sql import types as T

# Labelled history as a header CSV export loads (23 columns, table order).
HISTORY_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# One transaction event as JSON (20 fields).  from_json does not enforce
# nullability, so every field is declared nullable.
EVENT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("server_timestamp", T.StringType()),
])


def feeds(event_type: T.DataType | None, model_type: T.DataType | None) -> bool:
    """Whether events of one type can feed a model input of another: both exist and are equal or numeric."""
    numeric = isinstance(event_type, T.NumericType) and isinstance(model_type, T.NumericType)
    return event_type is not None and (event_type == model_type or numeric)


EVENT_FIELDS = tuple(f.name for f in EVENT_SCHEMA.fields)

# Records of a message topic, as a stream source delivers them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Lines of uploaded JSON-lines files, one row per line.
LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The 18 published columns of a scored event, in order.
SCORED_COLUMNS = (
    "transaction_id", "merchant", "category", "amt", "gender", "state",
    "lat", "long", "city_pop", "timestamp", "ml_prediction",
    "fraud_probability", "fraud_score", "fraud_status", "recommended_action",
    "model_version", "prediction_timestamp", "processing_timestamp",
)

# Types of the published columns that scoring adds to an event.
SCORE_TYPES = {
    "ml_prediction": T.IntegerType(), "fraud_probability": T.DoubleType(), "fraud_score": T.DoubleType(),
    "fraud_status": T.StringType(), "recommended_action": T.StringType(), "model_version": T.StringType(),
    "prediction_timestamp": T.TimestampType(), "processing_timestamp": T.TimestampType(),
}

# The narrow monitoring view of a scored event.
MONITOR_COLUMNS = (
    "transaction_id", "merchant", "amt", "fraud_probability", "fraud_status",
    "ml_prediction", "recommended_action",
)

# Per window and tier metrics, in order.
METRICS_COLUMNS = (
    "window_start", "window_end", "fraud_status", "transaction_count",
    "total_amount", "avg_amount", "max_amount", "min_amount",
    "avg_fraud_probability", "predicted_fraud_count",
)
