"""Calibration, spread of the inputs and error rates by group against plain statements."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.operators import groups, spread
from riskweave.plans import calibration, history, model, monitoring


def test_calibrated_probabilities_keep_their_order(spark, sf01):
    rows = calibration.calibrate_fraud_probability(spark, sf01).collect()
    kept = history.load(spark, sf01).where("nvl(amt, 'NaN') != 'NaN' and nvl(lat, 'NaN') != 'NaN' and nvl(long, 'NaN') != 'NaN' and city_pop is not null")
    total = kept.select("_c0").distinct().count()
    assert len({r["_c0"] for r in rows}) == len(rows) and abs(len(rows) / total - 0.2) < 0.01
    ordered = sorted((r["probability"], r["calibrated_probability"]) for r in rows)
    assert all(a[1] <= b[1] and (a[0] < b[0] or a[1] == b[1]) for a, b in zip(ordered, ordered[1:]))
    assert all(0 <= y <= 1 for _, y in ordered)
    fraud = sum(r["is_fraud"] for r in rows)
    assert abs(sum(y for _, y in ordered) - fraud) <= 6 * math.sqrt(fraud)


def test_parts_have_their_shares(spark):
    parts = spark.range(1000).groupBy(calibration.part_of_ten("id")).count().collect()
    assert sorted(tuple(r) for r in parts) == [(i, 100) for i in range(10)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_lie_within_two_points_of_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values, missing = defaultdict(list), Counter()
    for row in monitoring.daily_inputs(spark, data_dir).collect():
        for name in ("amt", "lat", "long", "city_pop"):
            key = row["day"].replace(day=1), name
            values[key], x = values[key], row[name]
            if x is None or math.isnan(x):
                missing[key] += 1
            else:
                values[key].append(x)
    got = monitoring.model_input_spread(spark, data_dir).collect()
    assert {(r["month"], r["feature_name"]) for r in got} == set(values) and len(got) == len(values)
    for r in got:
        key = r["month"], r["feature_name"]
        all_values = values[key]
        assert (r["value_count"], r["missing_count"]) == (len(all_values), missing[key])
        for name, q in spread.QUANTILES.items():
            assert sum(x < r[name] for x in all_values) <= (q + 0.02) * len(all_values)
            assert sum(x <= r[name] for x in all_values) >= (q - 0.02) * len(all_values)


def test_months_without_values_have_no_quantiles(spark):
    rows = spark.createDataFrame([("2026-01-01", None), ("2026-01-02", float("nan")), ("2026-02-01", None), ("2026-02-02", 3.0)], "day string, amt double")
    got = spread.monthly_spread(spread.daily_summaries(rows.withColumn("day", F.to_date("day")), ["amt"])).orderBy("month").collect()
    assert [(r["value_count"], r["missing_count"], r["p05"], r["p95"]) for r in got] == [(0, 2, None, None), (1, 1, 3.0, 3.0)]


def test_customers_fall_into_groups(spark):
    dates = ["1987-05-06", "06/05/1987", "1987-13-01", "31/02/1990", "", None, "87-05-06", "2000-01-01"]
    rows = spark.createDataFrame([(d,) for d in dates], "dob string")
    assert [r[0] for r in rows.select(groups.birth_decade()).collect()] == ["1980", "1980", None, None, None, None, None, "2000"]
    texts = spark.createDataFrame([(" \tf",), ("F ",), (" ",), (None,)], "gender string")
    assert [r[0] for r in texts.select(groups.plain("gender")).collect()] == ["F", "F", None, None]


def test_error_rates_count_the_scored_rows(spark, sf001):
    customers = {r["_c0"]: r for r in history.load(spark, sf001).collect()}
    want = Counter()
    for r in model.batch_score(spark, sf001).collect():
        state = (customers[r["_c0"]]["state"] or "").strip().upper() or None
        want[state, r["is_fraud"], int(r["prediction"])] += 1
    got = monitoring.error_rates_by_group(spark, sf001).collect()
    assert {r["group_value"] for r in got if r["group_column"] == "state"} == {s for s, _, _ in want}
    for r in got:
        if r["group_column"] == "state":
            s = r["group_value"]
            assert (r["legit_stopped"], r["fraud_missed"]) == (want[s, 0, 1], want[s, 1, 0])
            assert (r["legit_count"], r["fraud_count"]) == (want[s, 0, 0] + want[s, 0, 1], want[s, 1, 0] + want[s, 1, 1])
    sums = defaultdict(Counter)
    for r in got:
        sums[r["group_column"]].update({c: r[c] for c in ("legit_count", "fraud_count", "legit_stopped", "fraud_missed")})
    assert sums["gender"] == sums["state"] == sums["birth_decade"]
