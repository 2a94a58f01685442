"""Topic jobs against plain-Python statements over the same decoded records."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from riskweave.plans import history as history_jobs
from riskweave.plans import topic as topic_jobs
from riskweave.sources.schemas import EVENT_FIELDS

import plain_decoder as ref


def _events(spark, data_dir):
    out = []
    for r in topic_jobs.load_records(spark, data_dir).select("value", "timestamp").collect():
        v = r["value"]
        ev = ref.decode(v.decode("utf-8")) if v else None
        out.append((ev, r["timestamp"]))
    return out


def _standin(ev):
    p = min(100.0, max(0.0, ev["amt"] / 10.0))
    pred = 1 if p > 50 else 0
    tier = "HIGH_RISK" if pred else ("MEDIUM_RISK" if p > 40 else "LOW_RISK")
    action = "BLOCK" if pred else ("HOLD_FOR_REVIEW" if p > 60 else ("FLAG" if p > 30 else "APPROVE"))
    return p, pred, tier, action


def _event_time(text):
    try:
        if text is None or len(text) != 19:
            return None
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_event_null_profile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = _events(spark, data_dir)
    want = {f: sum(1 for ev, _ in events if ev is None or ev[f] is None) for f in EVENT_FIELDS}
    want["kafka_timestamp"] = sum(1 for _, t in events if t is None)
    got = {r["column_name"]: r["null_count"] for r in topic_jobs.event_null_profile(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_standin_scored_events(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = Counter()
    for ev, _ in _events(spark, data_dir):
        if ref.scorable(ev):
            p, pred, tier, action = _standin(ev)
            want[(ev["transaction_id"], ev["amt"], p, pred, tier, action)] += 1
    got = Counter()
    for r in topic_jobs.standin_scored_events(spark, data_dir).collect():
        assert r["fraud_score"] == r["fraud_probability"]
        assert r["model_version"] == "RandomForest_fraudTest_v1.0"
        got[(r["transaction_id"], r["amt"], r["fraud_probability"], r["ml_prediction"], r["fraud_status"],
             r["recommended_action"])] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_standin_minute_metrics_and_final_windows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    latest = None
    for ev, _ in _events(spark, data_dir):
        if not ref.scorable(ev):
            continue
        t = _event_time(ev["trans_date_trans_time"])
        if t is None:
            continue
        p, pred, tier, _ = _standin(ev)
        groups[(t.replace(second=0), tier)].append((ev["amt"], p, pred))
        latest = t if latest is None or t > latest else latest
    got = {(r["window_start"], r["fraud_status"]): r for r in topic_jobs.standin_minute_metrics(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        amts = [a for a, _, _ in rows]
        assert r["window_end"] - r["window_start"] == timedelta(minutes=1)
        assert r["transaction_count"] == len(rows)
        assert r["total_amount"] == pytest.approx(math.fsum(amts), rel=1e-9)
        assert r["max_amount"] == max(amts) and r["min_amount"] == min(amts)
        assert r["avg_fraud_probability"] == pytest.approx(math.fsum(p for _, p, _ in rows) / len(rows), rel=1e-9)
        assert r["predicted_fraud_count"] == sum(x for _, _, x in rows)
    closed = {k for k in groups if k[0] + timedelta(minutes=1) <= latest - timedelta(minutes=5)}
    final = {(r["window_start"], r["fraud_status"]) for r in topic_jobs.watermark_final_windows(spark, data_dir).collect()}
    assert final == closed


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_unseen_category_events(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = defaultdict(set)
    for r in history_jobs.load(spark, data_dir).select("category", "gender", "state").collect():
        for c in ("category", "gender", "state"):
            if r[c] is not None:
                labels[c].add(r[c])
    want = Counter()
    for ev, _ in _events(spark, data_dir):
        if ev is None:
            continue
        for c in ("category", "gender", "state"):
            if ev[c] is None or ev[c] not in labels[c]:
                want[(c, ev[c])] += 1
    got = {(r["column_name"], r["value"]): r["event_count"]
           for r in topic_jobs.unseen_category_events(spark, data_dir).collect()}
    assert got == dict(want)


def test_prepare_scoring_keeps_every_record(spark, sf01):
    df = topic_jobs.prepare_scoring(spark, sf01)
    assert df.count() == topic_jobs.load_records(spark, sf01).count()
    row = df.select("classWeight", "processing_timestamp").distinct().collect()
    assert len(row) == 1 and row[0]["classWeight"] == 1.0
    assert row[0]["processing_timestamp"] == datetime(2026, 3, 9)


def test_schema_check_flags_mismatches(spark, sf001):
    from pyspark.sql import types as T

    from riskweave.sources.schemas import EVENT_SCHEMA

    hist = history_jobs.load(spark, sf001).schema
    assert all(r[3] for r in topic_jobs.feature_schema_rows(hist))
    # made-up event schema for the test: amt arrives as text and state is missing
    broken = T.StructType([T.StructField(f.name, T.StringType() if f.name == "amt" else f.dataType)
                           for f in EVENT_SCHEMA.fields if f.name != "state"])
    rows = {r[0]: r for r in topic_jobs.feature_schema_rows(hist, broken)}
    assert rows["amt"][1:] == ("double", "string", False)
    assert rows["state"][1:] == ("string", None, False)
    with pytest.raises(ValueError):
        topic_jobs.check_feature_schema(hist, broken)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_classing_after_decoding_matches_classing_before(spark, request, folder):
    from pyspark.sql import functions as F

    from riskweave.sources import topic

    data_dir = request.getfixturevalue(folder)
    events = topic.decode_events(topic_jobs.load_records(spark, data_dir), keep=("value", "partition", "offset"))
    both = events.select(topic.record_class(decoded=True).alias("a"), topic.record_class().alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
