"""History CSV round trip, ingest routing and the declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskweave.plans import history as history_jobs
from riskweave.sources import history
from riskweave.sources.schemas import HISTORY_SCHEMA


def test_csv_round_trip_is_exact(spark, odd, scratch_dir):
    src = history_jobs.load(spark, odd)
    path = os.path.join(scratch_dir, "csv")
    history.write_history_csv(src, path)
    back = history.read_history_csv(spark, path)
    assert back.schema == HISTORY_SCHEMA
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_inferred_types(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    history.write_history_csv(history_jobs.load(spark, sf001), path)
    inferred = dict(history.read_history_csv(spark, path, infer_types=True).dtypes)
    assert inferred["amt"] == "double" and inferred["is_fraud"] == "int" and inferred["category"] == "string"


def test_ingest_routes_every_row_once(spark, odd):
    tagged = history_jobs.ingest_history_csv(spark, odd)
    src = history_jobs.load(spark, odd)
    assert tagged.count() == src.count()
    reasons = {r["reason"] for r in tagged.select("reason").distinct().collect()}
    assert reasons <= {None, "label_invalid", "amt_missing", "lat_missing", "long_missing", "city_pop_missing"}
    bad = tagged.where(F.col("reason").isNotNull()).count()
    kept = history_jobs.feature_drop_count(spark, odd).first()["rows_kept"]
    assert src.count() - bad == kept


def test_messages_leave_out_nulls_and_use_utc_milliseconds(spark):
    import json
    from datetime import datetime, timezone

    from riskweave.sources.sinks import encode_messages

    # made-up row for the test
    df = spark.createDataFrame([("t1", None, 1.5, datetime(2026, 3, 9, 1, 2, 3, 456000, tzinfo=timezone.utc))],
                               "transaction_id string, merchant string, amt double, prediction_timestamp timestamp")
    value = encode_messages(df).first()["value"]
    assert json.loads(value) == {"transaction_id": "t1", "amt": 1.5,
                                 "prediction_timestamp": "2026-03-09T01:02:03.456Z"}


def test_training_from_csv(spark, sf001, scratch_dir):
    from riskweave.plans import model as model_jobs
    from riskweave.operators.scoring import require_model

    path = os.path.join(scratch_dir, "csv")
    history.write_history_csv(history_jobs.load(spark, sf001), path)
    report = model_jobs.train_from_csv(spark, path, os.path.join(scratch_dir, "work"),
                                       os.path.join(scratch_dir, "model")).first()
    assert report["train_rows"] + report["test_rows"] == history_jobs.load(spark, sf001).count()
    assert (report["num_trees"], report["max_depth"]) in {(30, 6), (30, 8), (50, 6), (50, 8)}
    assert len(require_model(os.path.join(scratch_dir, "model")).stages) == 4  # indexer, encoder, assembler, forest
