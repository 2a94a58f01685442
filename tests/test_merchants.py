"""Cards shared by merchants and common purchase points against exact counts in SQL."""

from __future__ import annotations

import pytest

from riskweave.operators import merchants as operators
from riskweave.plans import history, merchants

from oracle import compare, duck

SHARED_CARDS_SQL = """
WITH uses AS (SELECT DISTINCT merchant, cc_num FROM card_history WHERE merchant IS NOT NULL),
cards AS (SELECT merchant, count(*) AS n FROM uses GROUP BY merchant),
pairs AS (SELECT a.merchant AS a, b.merchant AS b, count(*) AS n FROM uses a JOIN uses b ON a.cc_num = b.cc_num AND a.merchant < b.merchant GROUP BY ALL)
SELECT x.merchant, y.merchant, x.n, y.n, coalesce(pairs.n, 0)
FROM cards x JOIN cards y ON x.merchant < y.merchant LEFT JOIN pairs ON pairs.a = x.merchant AND pairs.b = y.merchant
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shared_cards_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {(a, b): counts for a, b, *counts in duck(data_dir).execute(SHARED_CARDS_SQL).fetchall()}
    got = merchants.merchant_shared_cards(spark, data_dir).collect()
    assert {(r.merchant_a, r.merchant_b) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        a, b, both = want[r.merchant_a, r.merchant_b]
        assert abs(r.cards_a - a) <= 0.05 * a and abs(r.cards_b - b) <= 0.05 * b
        assert abs(r.shared_cards - both) <= 0.05 * (a + b - both)


def test_sketches_smaller_than_their_cards(spark):
    history = spark.range(60_000).selectExpr("id AS cc_num", "explode(array(if(id < 40000, 'a', null), if(id >= 20000, 'b', null))) AS merchant")
    row = operators.shared_cards(operators.card_sketches(history)).first()
    assert abs(row.cards_a - 40_000) < 2_000 and abs(row.cards_b - 40_000) < 2_000 and abs(row.shared_cards - 20_000) < 3_000


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_purchase_points_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare(merchants.common_purchase_points(spark, data_dir), duck(data_dir), merchants.COMMON_PURCHASE_POINTS_SQL)


def test_purchase_points_over_many_blocks(spark, sf001, monkeypatch):
    for name, size in {"COUNTED": 40, "USES": 500}.items():
        monkeypatch.setattr(operators, name, size)
    compare(merchants.common_purchase_points(spark, sf001), duck(sf001), merchants.COMMON_PURCHASE_POINTS_SQL)


def test_matrices_of_few_cards_add_up(spark, sf001, monkeypatch):
    uses = operators.merchants_before_fraud(history.load(spark, sf001)).where("merchant is not null")
    table = operators.in_group_pairs(uses, 1).toArrow()
    want = operators.count_pairs(table)
    monkeypatch.setattr(operators, "CARDS", 3)
    assert operators.count_pairs(table) == want


def test_no_payments_give_no_points(spark):
    empty = spark.createDataFrame([], "cc_num long, merchant string, unix_time long, is_fraud int")
    assert operators.purchase_points(operators.merchants_before_fraud(empty)).count() == 0
    assert operators.shared_cards(operators.card_sketches(empty)).count() == 0
