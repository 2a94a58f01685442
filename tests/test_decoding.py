"""Decoding of topic records and landed lines against the plain-Python rules."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from riskweave.plans import topic as topic_jobs
from riskweave.sources import topic
from riskweave.sources.schemas import EVENT_FIELDS, EVENT_SCHEMA

import plain_decoder as ref


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_topic_decoding_matches_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = topic_jobs.load_records(spark, data_dir)
    got = topic.decode_events(records, keep=("partition", "offset")).collect()
    raw = {(r["partition"], r["offset"]): r["value"] for r in records.select("partition", "offset", "value").collect()}
    assert len(got) == len(raw)
    for row in got:
        value = raw[(row["partition"], row["offset"])]
        want = ref.decode(value.decode("utf-8") if value is not None else None)
        for f in EVENT_FIELDS:
            expect = None if want is None else want[f]
            assert _same(row[f], expect), (f, row[f], expect, value)


def test_made_up_payloads(spark):
    # made-up payloads for the test, one per decoding rule
    payloads = [
        b'{"transaction_id": 12, "amt": "1.5", "city_pop": 1.5, "merchant": "Caf\\u00e9 & Co"}',
        b'{"transaction_id": "a", "amt": NaN, "lat": 1, "device_id": "x"}',
        b'{"transaction_id": "b", "amt": 10.25, "category": " RETAIL_ONLINE"}',
        b'{"transaction_id": "c", "amt": 1',
        b"",
        None,
        b'[{"transaction_id": "d"}]',
    ]
    df = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "value binary, offset long")
    df = df.selectExpr("value", "offset", "0 as partition", "current_timestamp() as timestamp")
    rows = {r["offset"]: r for r in topic.decode_events(df, keep=("offset",)).collect()}
    assert rows[0]["transaction_id"] == "12" and rows[0]["amt"] is None and rows[0]["city_pop"] is None
    assert rows[0]["merchant"] == "Café & Co"
    assert math.isnan(rows[1]["amt"]) and rows[1]["lat"] == 1.0
    assert rows[2]["category"] == " RETAIL_ONLINE"
    for i in (3, 4, 5, 6):
        assert all(rows[i][f] is None for f in EVENT_FIELDS)
    classes = [r["c"] for r in df.select(topic.record_class().alias("c")).orderBy("offset").collect()]
    assert classes == [None, None, None, "not_json", "empty_value", "empty_value", "not_json"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_scoring_drop_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    c = Counter()
    for r in topic_jobs.load_records(spark, data_dir).select("value").collect():
        v = r["value"]
        if v is None or len(v) == 0:
            c["empty_value"] += 1
            continue
        ev = ref.decode(v.decode("utf-8"))
        c["not_json" if ev is None else ("scored" if ref.scorable(ev) else "missing_numeric")] += 1
    row = topic_jobs.scoring_drop_counts(spark, data_dir).first()
    assert row["total_records"] == sum(c.values())
    for k in ("empty_value", "not_json", "missing_numeric", "scored"):
        assert row[k] == c[k]


# made-up payloads for the test: each starts like an event but isn't exactly one object
NOT_ONE_OBJECT = [
    '{"amt":1.5} trailing', '{"amt":1.5}{"amt":2}', '{"amt":1.5},{"amt":2}', '{"amt":1.5}} x', '{"amt":1.5}}', '{"amt":1.5}] x', '{"amt":1.5}]',
    '{"amt":1.5},', '{"amt":1.5},"b":{"amt":2}', '{"amt":1.5}],"end":[]} x', '{"amt":1.5}],[{"amt":2}', '{"amt":1.5}],"x":[', '{"amt":1.5},{"transaction_id":1}] x',
    '[{"amt":1.5}]', '[{"amt":1.5}', '{"amt":1.5', '{"amt":1.5,"x":[{}', '{"amt":1.5,"x":{"amt":2}', '{"amt":1.5,"x":"', "1.5", '"}', "}", "null", "x{}",
]


def test_only_one_whole_object_is_an_event(spark):
    whole = ['{"amt":1.5}', ' {"amt":1.5} ', '{"amt":1.5}\n', '{"amt":1.5,"x":{"amt":2}}', '{"job":"}","amt":1.5}', '{"x":[{}],"amt":1.5}']
    frame = spark.createDataFrame([(text,) for text in NOT_ONE_OBJECT + whole], "text string")
    rows = frame.select("text", topic.parse_object(frame.text, EVENT_SCHEMA)["amt"].alias("amt"), topic.is_json_object(frame.text).alias("object")).collect()
    assert {r.text: (r.amt, r.object) for r in rows} == dict.fromkeys(NOT_ONE_OBJECT, (None, False)) | dict.fromkeys(whole, (1.5, True))
