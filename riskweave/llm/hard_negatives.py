"""Hard negatives for contrastive training, by exact integer scores.

Vectors become whole numbers, and their inner products are taken modulo several
small primes: residues are so small that float32 matrix products of them are
exact.  The Chinese remainder theorem puts the signed scores together again.

Anchors and rows are cut into parts, and a task multiplies one part of each.  It
returns only the best rows for its anchors, so neither a task nor a shuffle ever
holds all scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import checkpointed

PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: So many products of two centred residues add up to less than 2**24, the range in which float32 holds every integer.
EXACT_TERMS = 64
#: Largest size of a whole-number component; with up to 2**15 components, scores and their multiples fit 64 bits.
LARGEST = (1 << 23) - 1
#: Rows and anchors that meet in one task, and scores that it holds at once.
ROWS, ANCHORS, SCORES = 1 << 13, 1 << 14, 1 << 22
#: Stands for a score that is out of question.
NONE = np.iinfo(np.int64).min
PART = ["size", "anchor_part", "row_part"]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The same residues, as near to zero as can be."""
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


def residues(components: np.ndarray, prime: int) -> np.ndarray:
    return ((components + prime // 2) % prime - prime // 2).astype(np.float32)


def product_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """``left @ right.T`` modulo a prime."""
    a, b = residues(left, prime), residues(right, prime)
    total = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, a.shape[1], EXACT_TERMS):
        total = centred(total + centred(a[:, start : start + EXACT_TERMS] @ b[:, start : start + EXACT_TERMS].T, prime), prime)
    return total


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integers, as 64-bit integers."""
    bound = left.shape[1] * int(np.abs(left).max(initial=1)) * int(np.abs(right).max(initial=1))
    scores, weight, digits = np.zeros((len(left), len(right)), np.int64), 1, []
    for prime in PRIMES:
        digit = product_mod(left, right, prime)
        for other, known in digits:
            inverse = pow(other, -1, prime)
            digit = centred((digit - known) * np.float32(inverse - prime * (2 * inverse > prime)), prime)
        digits.append((prime, digit))
        # Weights beyond 64 bits wrap around, and so do the sums, back to the true score.
        scores += digit.astype(np.int64) * np.array(weight % (1 << 64), np.uint64).astype(np.int64)
        weight *= prime
        if weight > 4 * bound:
            break
    return scores


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's highest scores; of equal ones, the first columns."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count]
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores != NONE))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[kept], columns[kept]


def matrix(table: pa.Table, column: str = "components") -> np.ndarray:
    return np.array(table[column].combine_chunks().flatten(), np.int64).reshape(len(table), -1)


def scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some anchors at a time, with their scores and whether labels agree."""
    right, labels = matrix(rows), np.array(rows["label"])
    step = max(1, SCORES // len(rows))
    for start in range(0, len(anchors), step):
        some = anchors.slice(start, step)
        yield some, exact_scores(matrix(some), right), np.array(some["label"])[:, None] == labels[None, :]


def positives_in_part(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids = np.array(rows["vec_id"])
            for some, scores, same in scored(anchors, rows):
                own = np.array(some["vec_id"])
                r, c = best(np.where(same & (own[:, None] != ids[None, :]), scores, NONE), count)
                found.append(np.stack([own[r], ids[c], scores[r, c]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    return find


def negatives_in_part(count: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids = np.array(rows["vec_id"])
            for some, scores, same in scored(anchors, rows):
                own, wanted = np.array(some["vec_id"]), some["positives"].to_pylist()
                for place in range(max(map(len, wanted))):
                    here = np.array([i for i, p in enumerate(wanted) if place < len(p)])
                    positive, score = (np.array([wanted[i][place][k] for i in here], np.int64) for k in ("positive_id", "positive_score"))
                    lowest, highest = -(-window[0] * score // 100), window[1] * score // 100
                    part = scores[here]
                    inside = ~same[here] & (part >= lowest[:, None]) & (part <= highest[:, None])
                    r, c = best(np.where(inside, part, NONE), count)
                    found.append(np.stack([own[here[r]], positive[r], score[r], ids[c], part[r, c]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, components, size`` of the rows that can be scored, one for each id."""
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(F.floor(x.cast("double") * scale)) <= LARGEST) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), components.cast("array<int>").alias("components")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.components").alias("size"))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells
    which rows to mine for, by ``vec_id`` and ``label``.  Components are rounded
    down to multiples of ``1 / scale``, and a score is the inner product of the
    resulting integers.  Negatives score between ``window`` percent of their
    positive's score: close enough to teach something, but no closer than the
    positive.  Equal scores are ordered by ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ranks from 1.  An anchor without positives, or a
    positive without rows in its window, has no row.

    Rows with a null id or label, an empty or null vector, or a component that
    is null, not finite or beyond ``LARGEST`` after scaling take no part.  Of
    rows with one ``vec_id``, the least counts.  Vectors of different lengths
    are never compared.
    """
    rows = checkpointed(whole_numbers(vectors, scale))
    asked = rows.where(anchors)
    n_rows, n_anchors = rows.count(), asked.count()
    row_parts, anchor_parts = max(1, math.ceil(n_rows / ROWS)), max(1, math.ceil(n_anchors / ANCHORS))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    # Renamed to themselves, these columns are not the anchors' own ones, of which a count would drop what it doesn't need.
    again = [F.col(c).alias(c) for c in rows.columns]
    dealt = rows.select(*again, own(row_parts).alias("row_part"), every(anchor_parts).alias("anchor_part")).groupBy(*PART)

    def meet(asking: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asking = asking.select("*", own(anchor_parts).alias("anchor_part"), every(row_parts).alias("row_part"))
        return asking.groupBy(*PART).cogroup(dealt).applyInArrow(find, schema)

    near = meet(asked, positives_in_part(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    found = meet(
        checkpointed(asked.join(near, "vec_id")),
        negatives_in_part(negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
