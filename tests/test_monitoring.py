"""Card behaviour, drift, cut-offs, merged sources and the backtest against independent statements."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from riskweave.plans import history, model, monitoring, topic

from oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_card_behaviour_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare(monitoring.card_behaviour_features(spark, data_dir), duck(data_dir), monitoring.CARD_BEHAVIOUR_SQL, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_drift_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = ["amt", "lat", "long", "city_pop", "category", "gender", "state"]
    past = history.load(spark, data_dir).select(names).collect()
    live = [json.loads(r["value"]) for r in topic.load_records(spark, data_dir).where("octet_length(value) > 0").collect() if is_object(r["value"])]
    decoded = topic.decoded(spark, data_dir, keep=("value",)).select(*names, "value").collect()
    now = [r for r in decoded if r["value"] and is_object(r["value"])]
    assert len(now) == len(live)
    got = {r["feature_name"]: r for r in monitoring.feature_drift_report(spark, data_dir).collect()}
    assert set(got) == set(names)
    for name in names:
        def missing(v):
            return v is None or isinstance(v, float) and math.isnan(v)

        values = sorted(r[name] for r in past if not missing(r[name]))
        edges = [values[math.ceil(len(values) * k / 10) - 1] for k in range(1, 10)]

        def group(v):
            return None if missing(v) else v if isinstance(v, str) else sum(e < v for e in edges)

        p, q = (Counter(group(r[name]) for r in rows) for rows in (past, now))
        psi = 0.0
        for g in set(p) | set(q):
            a, b = p[g] / len(past) or 0.0001, q[g] / len(now) or 0.0001
            psi += (b - a) * math.log(b / a)
        assert got[name]["history_missing"] == pytest.approx(p[None] / len(past))
        assert got[name]["live_missing"] == pytest.approx(q[None] / len(now))
        assert got[name]["psi"] == pytest.approx(psi)


def is_object(value: bytes) -> bool:
    try:
        return isinstance(json.loads(value), dict)
    except ValueError:
        return False


def test_cutoffs_count_the_scored_rows(spark, sf01):
    rows = model.scored_test_rows(spark, sf01).select("is_fraud", "amt", "probability", "prediction").collect()
    got = monitoring.choose_decision_cutoff(spark, sf01).orderBy("cutoff").collect()
    assert [r["cutoff"] for r in got] == list(range(101))
    for r in got:
        stopped = [x for x in rows if x["probability"] * 100 > r["cutoff"]]
        assert r["fraud_stopped"] == sum(x["is_fraud"] == 1 for x in stopped)
        assert r["legit_stopped"] == sum(x["is_fraud"] == 0 for x in stopped)
        assert r["fraud_amount_stopped"] == pytest.approx(sum(x["amt"] for x in stopped if x["is_fraud"] == 1))
        assert r["fraud_amount_stopped"] + r["fraud_amount_missed"] == pytest.approx(sum(x["amt"] for x in rows if x["is_fraud"] == 1))
    best = max(got, key=lambda r: (r["fraud_f1"], -r["cutoff"]))
    assert [r["cutoff"] for r in got if r["best"]] == [best["cutoff"]]
