"""Cards that merchants have in common.

Merchants are dealt into groups by a hash, and every two groups meet once.  So
each pair of merchants is compared in one place, and no task holds more than
two groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LABEL_COL

#: log2 of the entries that a sketch of a merchant's cards retains; estimates are off by less than 1 % in most cases.
SKETCH_SIZE = 14
#: Merchants in a group, where sketches or exact counts are compared.
SKETCHES, COUNTED = 64, 1024
#: Rows of cards and merchants that are counted in one task.
USES = 1_000_000
#: Cards that one matrix holds.
CARDS = 4096


def in_group_pairs(merchants: DataFrame, groups: int) -> DataFrame:
    """Each row once for every pair of groups (``low``, ``high``) that its merchant's group (``own``) belongs to."""
    own = F.pmod(F.xxhash64("merchant"), F.lit(groups)).cast("int")
    rows = merchants.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")


def card_sketches(history: DataFrame) -> DataFrame:
    """One sketch of bounded size per merchant, from which the number of its cards can be told."""
    sketches = history.where("merchant is not null").groupBy("merchant").agg(F.theta_sketch_agg("cc_num", SKETCH_SIZE).alias("sketch"))
    return sketches.withColumn("cards", F.theta_sketch_estimate("sketch").cast("double"))


def shared_cards(sketches: DataFrame) -> DataFrame:
    """Estimated cards of every two merchants and of both together; ``sketches`` is a written table."""
    rows = in_group_pairs(sketches, max(1, math.ceil(sketches.count() / SKETCHES)))
    a, b = rows.alias("a"), rows.alias("b")
    meet = (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high")) & (F.col("a.merchant") < F.col("b.merchant"))
    here = (F.col("a.low") == F.col("a.high")) | (F.col("a.own") != F.col("b.own"))
    both = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).cast("double")
    return a.join(b, meet & here).select(
        F.col("a.merchant").alias("merchant_a"), F.col("b.merchant").alias("merchant_b"),
        F.col("a.cards").alias("cards_a"), F.col("b.cards").alias("cards_b"), both.alias("shared_cards"))


def merchants_before_fraud(history: DataFrame) -> DataFrame:
    """Each card with each merchant it used, before its first fraud if it had one (``stolen``).

    Cards without such a payment stay with a null merchant.
    """
    fraud = F.min(F.when(F.col(LABEL_COL) == 1, F.col("unix_time")))
    visits = history.groupBy("cc_num", "merchant").agg(F.min("unix_time").alias("first_visit"), fraud.alias("fraud"))
    visits = visits.withColumn("fraud", F.min("fraud").over(Window.partitionBy("cc_num")))
    counts = F.col("fraud").isNull() | (F.col("first_visit") < F.col("fraud"))
    return visits.select("cc_num", F.when(counts, F.col("merchant")).alias("merchant"), F.col("fraud").isNotNull().alias("stolen")).distinct()


def count_pairs(uses: pa.Table) -> pa.Table:
    """How many of a block's stolen and clean cards used each two merchants; a merchant with itself stands for it alone."""
    names, merchant = np.unique(np.array(uses["merchant"].to_pylist(), object), return_inverse=True)
    group = np.empty(len(names), np.int64)
    group[merchant] = uses["own"].to_numpy()
    one_group = uses["low"][0] == uses["high"][0]
    counts = []
    for stolen in (True, False):
        side = uses["stolen"].to_numpy() == stolen
        _, card = np.unique(uses["cc_num"].to_numpy()[side], return_inverse=True)
        order, total = np.argsort(card), np.zeros((len(names), len(names)))
        card, used = card[order], merchant[side][order]
        for start in range(0, int(card.max(initial=-1)) + 1, CARDS):
            first, end = np.searchsorted(card, [start, start + CARDS])
            matrix = np.zeros((CARDS, len(names)), np.float32)
            matrix[card[first:end] - start, used[first:end]] = 1
            total += matrix.T @ matrix
        counts.append(total.astype(np.int64))
    wanted = np.triu(counts[0] + counts[1] > 0)
    if not one_group:
        wanted &= group[:, None] != group[None, :]
    a, b = np.nonzero(wanted)
    return pa.table({"merchant_a": pa.array(names[a], pa.string()), "merchant_b": pa.array(names[b], pa.string()),
                     "stolen_cards": counts[0][a, b], "clean_cards": counts[1][a, b]})


def purchase_points(uses: DataFrame, least: int = 2) -> DataFrame:
    """Merchants and pairs of them that ``least`` stolen cards or more used, with how much oftener than clean cards.

    ``uses`` is a written table from ``merchants_before_fraud``.  A pair can't
    have more cards than either merchant, so only merchants with enough stolen
    cards are paired.  Cards are counted in blocks, and only a block's sums are
    shuffled.
    """
    cards = uses.groupBy("cc_num").agg(F.first("stolen").alias("stolen"))
    all_stolen, all_clean = cards.agg(F.count_if("stolen"), F.count_if(~F.col("stolen"))).first()
    often = uses.where("stolen and merchant is not null").groupBy("merchant").count().where(F.col("count") >= least).select("merchant")
    left = uses.join(often, "merchant", "left_semi")
    rows, merchants = left.agg(F.count(F.lit(1)), F.count_distinct("merchant")).first()
    block = F.pmod(F.xxhash64("cc_num"), F.lit(max(1, math.ceil(rows / USES)))).cast("int")
    pairs = in_group_pairs(left, max(1, math.ceil(merchants / COUNTED))).groupBy("low", "high", block).applyInArrow(
        count_pairs, "merchant_a string, merchant_b string, stolen_cards long, clean_cards long")
    sums = pairs.groupBy("merchant_a", "merchant_b").agg(F.sum("stolen_cards").alias("stolen_cards"), F.sum("clean_cards").alias("clean_cards"))
    lift = F.try_divide(F.col("stolen_cards") / F.lit(float(all_stolen or 1)), F.col("clean_cards") / F.lit(float(all_clean or 1)))
    second = F.when(F.col("merchant_a") != F.col("merchant_b"), F.col("merchant_b"))
    return sums.where(F.col("stolen_cards") >= least).select("merchant_a", second.alias("merchant_b"), "stolen_cards", "clean_cards", lift.alias("lift"))
