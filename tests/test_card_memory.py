"""Cards of live payments, and what a stream remembers of them."""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone

import pytest

import plain_decoder as ref
from riskweave.operators.bursts import payment_bursts
from riskweave.plans import history, topic

MIDNIGHT = "2026-03-05"


def resolved(spark, folder):
    """Card and source of each record, by plain rules."""
    known = {}
    for r in history.load(spark, folder).select("first", "last", "dob", "cc_num").collect():
        if None not in (r.first, r.last, r.dob):
            known.setdefault((r["first"], r["last"], r["dob"]), set()).add(r.cc_num)
    found = {}
    for r in topic.load_records(spark, folder).collect():
        key = r.key.decode() if r.key is not None else ""
        event = ref.decode(r.value.decode() if r.value is not None else None) or {}
        if re.fullmatch("[0-9]{1,18}", key, re.ASCII):
            found[r.partition, r.offset] = (int(key), "key")
            continue
        held = known.get((event.get("first"), event.get("last"), event.get("dob")), set())
        found[r.partition, r.offset] = (*held, "holder") if len(held) == 1 else (None, "ambiguous" if held else "unknown")
    return found


def brute_past(spark, folder):
    """Each payment's past from everything that had arrived before it."""
    past = {}
    for r in history.load(spark, folder).dropDuplicates(["_c0"]).collect():
        past.setdefault(r.cc_num, []).append((r.unix_time, r.amt, r.merchant))
    card, seen, found = resolved(spark, folder), set(), {}
    for r in sorted(topic.load_records(spark, folder).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        event = ref.decode(r.value.decode() if r.value is not None else None)
        text = event and event["trans_date_trans_time"]
        if not event or event["trans_num"] is None or event["trans_num"] in seen or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or ""):
            continue
        seen.add(event["trans_num"])
        number, time = card[r.partition, r.offset][0], int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())
        before = [p for p in past.get(number, []) if p[0] < time] if number is not None else []
        amounts = lambda rows: [a for _, a, _ in rows if a is not None and not math.isnan(a)]
        day = [p for p in before if p[0] >= time - 86400]
        found[event["trans_num"]] = (
            number, time - max(p[0] for p in before) if before else None, len(before), sum(amounts(before)) / len(amounts(before)) if amounts(before) else None,
            len(day), sum(amounts(day)), None if event["merchant"] is None else any(p[2] == event["merchant"] for p in before), ref.scorable(event))
        past.setdefault(number, []).append((time, event["amt"], event["merchant"]))
    return found


def brute_bursts(payments):
    """Runs of payments (card, time, merchant, amount) by their pauses."""
    runs = []
    for row in sorted(payments, key=lambda p: p[:2]):
        if runs and runs[-1][-1][0] == row[0] and row[1] - runs[-1][-1][1] <= 600:
            runs[-1].append(row)
        else:
            runs.append([row])
    found = {}
    for run in (r for r in runs if len(r) > 1):
        amounts = [a for *_, a in run if a is not None and not math.isnan(a)]
        found[run[0][0], run[0][1]] = (run[-1][1], len(run), len({m for _, _, m, _ in run if m is not None}),
                                       pytest.approx(sum(amounts)) if amounts else None, max(amounts, default=None))
    return found


def told(rows):
    return {(r.cc_num, int(r.burst_start.timestamp())): (int(r.burst_end.timestamp()), *r[3:]) for r in rows}


def test_bursts_of_made_up_payments(spark):
    # made-up payments for the test: pauses of just ten minutes, over midnight, over days, one second, and no amounts
    times = [0, 0, 600, 1201, 86000, 86399, 86999, 87599, 300000, 400000, *range(500000, 800000, 599), 900001, 900601]
    rows = [(card, t, "m" if t % 2 else None, None if t < 1000 else float(t)) for card in (1, 2) for t in times[card:]]
    frame = spark.createDataFrame(rows + [(3, 5, "a", float("nan")), (3, 6, "b", float("nan"))], "cc_num long, event_seconds long, merchant string, amt double")
    assert told(payment_bursts(frame).collect()) == brute_bursts([tuple(r) for r in frame.collect()])
