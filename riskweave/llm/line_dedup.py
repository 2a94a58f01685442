"""Removing lines that the corpus already has, up to a few edits.

Equal lines are settled first, by counting.  For the rest, a line is cut into one
segment more than edits are allowed, so two lines that are close share a segment
unchanged.  Lines look for each other's segments where their lengths allow it,
and what meets that way is verified by edit distance, with a whole band of the
distance table in one machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskweave.llm.exchange import CHUNK, QUESTION, Keys, answers, in_chunks

#: Insertions, deletions and changes of a character between lines that count as one.
EDITS = 2
#: Shorter lines go as exact repeats only: with so few characters, two edits can turn any into another.
SHORTEST = 24
#: Lines on either side of a block of comparisons.
BLOCK = 1024
#: Characters of pairs whose distance is computed at a time.
CELLS = 1 << 22

_SHARED, _FIRST, _CLOSE = 0, 1, 2
_CANDIDATE = "key long, doc_id long, row_key long, line int, asker int, text string"
#: Column with a hash of a row's text: ids can be missing, or shared by different texts.
_ROW_KEY = "_row_key"
#: What tells a line's place, in the order of the corpus.
_PLACE = ["doc_id", "row_key", "line"]
_NO_ID = (1 << 63) - 1


@lru_cache(1 << 14)
def segment_places(length: int) -> list[tuple[int, int, int]]:
    """Where a line of this length looks for segments: start, end, and a number for the segment's own length and part."""
    places, parts = [], EDITS + 1
    for shorter in range(EDITS + 1):
        other = length - shorter
        for part in range(parts):
            start, end = part * other // parts, (part + 1) * other // parts
            # More shift than edits are left before or after the segment would mean another segment matches.
            low = max(-part, shorter - (EDITS - part))
            high = min(part, shorter + (EDITS - part))
            places += [(start + s, end + s, other * parts + part) for s in range(low, high + 1) if 0 <= start + s and end + s <= length]
    return places


def segment_keys(line: str) -> set[int]:
    """Hashes of the substrings that a line within ``EDITS`` and no longer than this one could hold as a segment."""
    return {xxhash.xxh3_64_intdigest(line[start:end], part) for start, end, part in segment_places(len(line))}


def within(lines: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of lines are at most ``EDITS`` apart?

    Bit ``EDITS + d`` of ``reach[e]`` says that ``e`` edits lead to the table's
    cell on diagonal ``d``; every column moves all cells of all pairs at once.
    """
    used, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    lines, (left, right) = [lines[i] for i in used.tolist()], np.split(place, 2)
    sizes = np.array([len(x) for x in lines], np.int64)
    # Padding differs from every character, and between the sides.
    width = int(sizes.max()) + 2 * EDITS + 1
    padded = np.full((len(lines), width), -1, np.int32)
    for i, line in enumerate(lines):
        padded[i, EDITS : EDITS + len(line)] = line
    band = 2 * EDITS + 1
    full = np.uint8((1 << band) - 1)
    out = np.zeros(len(left), bool)
    alive = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= EDITS)
    reach = [np.full(len(alive), ((1 << EDITS + e + 1) - 1) & ~((1 << EDITS) - 1), np.uint8) for e in range(EDITS + 1)]
    column = 0
    while len(alive):
        a, b = left[alive], right[alive]
        done = sizes[b] == column
        if done.any():
            goal = (EDITS + sizes[a] - sizes[b])[done]
            out[alive[done]] = (reach[-1][done] >> goal.astype(np.uint8)) & 1
            alive, reach = alive[~done], [r[~done] for r in reach]
            continue
        letter = padded[b, EDITS + column]
        same = np.zeros(len(alive), np.uint8)
        for d in range(band):
            same |= (padded[a, column + d] == letter).astype(np.uint8) << np.uint8(d)
        moved = [reach[0] & same]
        for e in range(1, EDITS + 1):
            kept = (reach[e] & same) | reach[e - 1] | (reach[e - 1] >> np.uint8(1))
            moved.append((kept | (moved[-1] << np.uint8(1)) | moved[-1]) & full)
        reach, column = moved, column + 1
        if column % 16 == 0:
            live = reach[-1] != 0
            alive, reach = alive[live], [r[live] for r in reach]
    return out


def close_lines(table: pa.Table) -> pa.Table:
    """Lines for which an earlier line of the same block is close enough."""
    texts = [np.frombuffer(t.encode("utf-32-le"), np.int32) for t in table["text"].to_pylist()]
    size = np.array([len(t) for t in texts], np.int64)
    block, asks = (np.array(table[c]) for c in ("block", "asks"))
    # Places as ranks: equal places, equal ranks.
    order = np.lexsort([np.array(table[c]) for c in reversed(_PLACE)])
    new = np.zeros(len(texts), bool)
    for column in _PLACE:
        values = np.array(table[column])[order]
        new[1:] |= values[1:] != values[:-1]
    place = np.empty(len(texts), np.int64)
    place[order] = np.cumsum(new)
    rows, columns = np.flatnonzero(asks), np.flatnonzero(~asks)
    rows, columns = rows[np.argsort(size[rows], kind="stable")], columns[np.argsort(block[columns], kind="stable")]
    low = np.searchsorted(block[columns], block[rows], "left")
    count = np.searchsorted(block[columns], block[rows], "right") - low
    part = np.cumsum(count * (size[rows] + 1)) // CELLS
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1) != 0)
    found = np.zeros(len(texts), bool)
    for start, end in zip(cuts, cuts[1:]):
        n = count[start:end]
        left = np.repeat(rows[start:end], n)
        right = columns[np.repeat(low[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        earlier = place[right] < place[left]
        left, right = left[earlier], right[earlier]
        if len(left):
            found[left[within(texts, left, right)]] = True
    return table.select(["asker", *_PLACE]).filter(pa.array(found))


def lines_of(table: pa.Table) -> Iterator[tuple[int, tuple[int, int, int], str]]:
    """Row, place and text of each line that is not blank."""
    for row, (doc, key, text) in enumerate(zip(*(table[c].to_pylist() for c in ("doc_id", _ROW_KEY, "text")))):
        for number, line in enumerate((text or "").split("\n")):
            if line.strip():
                yield row, (_NO_ID if doc is None else doc, key, number), line


def places(replies: pa.Table, topic: int) -> set[tuple[int, int, int]]:
    told = replies.filter(pc.equal(replies["topic"], topic))
    return set(zip(*(told[c].to_pylist() for c in _PLACE)))


def without_repeated_lines(docs: DataFrame, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` without the lines that stand earlier in the corpus, give or take ``EDITS`` edits.

    Earlier means a smaller ``doc_id``, or further up in the same document.
    Lines of fewer than ``SHORTEST`` characters go only if they are equal, and
    blank lines stay.  All columns of ``docs`` are kept; ``n_chars``, if it is
    there, follows the new text.  ``counts`` names two columns to add: lines
    before and lines removed.

    Null texts stay null.  A document that loses all its lines keeps an empty
    text.  Of rows with equal id and text only one keeps its lines.  Rows without
    a ``doc_id`` come after all others; different texts with the same id, or
    without one, follow one another in the order of a hash.
    """
    columns = docs.columns
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    chunked, buckets = in_chunks(docs)
    chunked = chunked.withColumn(_ROW_KEY, F.xxhash64("text"))
    by_chunk = chunked.groupBy(CHUNK)

    lines = chunked.select(CHUNK, order.alias("doc_id"), F.col(_ROW_KEY).alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"\S"))
    place = F.struct(*_PLACE, CHUNK)
    first = lines.groupBy(F.xxhash64("text"), F.hash("text")).agg(F.min(place).alias("at")).select("at.*")
    nothing = [F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("shared")]
    first = first.select(F.col(CHUNK).alias("asker"), F.lit(_FIRST).alias("topic"), *nothing, *_PLACE)

    def owned(table: pa.Table, replies: pa.Table) -> list[tuple[int, tuple[int, int, int], str]]:
        """Lines that stand here first."""
        left, out = places(replies, _FIRST), []
        for row, at, line in lines_of(table):
            if at in left:
                left.remove(at)
                out.append((row, at, line))
        return out

    def ask(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        keys = [k for *_, line in owned(table, replies) if len(line) >= SHORTEST for k in segment_keys(line)]
        return Keys(np.array(keys, np.uint64), buckets).questions(key[0].as_py(), _SHARED)

    def meet(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        lines = [x for x in owned(table, replies) if len(x[2]) >= SHORTEST]
        keys = [segment_keys(line) for *_, line in lines]
        flat = np.array([k for own in keys for k in own], np.uint64)
        owner = np.repeat(np.arange(len(lines)), [len(own) for own in keys])
        shared = np.flatnonzero(Keys(flat, buckets).shared(replies, _SHARED))
        picked = [lines[i] for i in owner[shared].tolist()]
        return pa.table(
            {
                "key": pa.array(flat[shared].view(np.int64)),
                "doc_id": pa.array([at[0] for _, at, _ in picked], pa.int64()),
                "row_key": pa.array([at[1] for _, at, _ in picked], pa.int64()),
                "line": pa.array([at[2] for _, at, _ in picked], pa.int32()),
                "asker": pa.array(np.full(len(picked), key[0].as_py()), pa.int32()),
                "text": pa.array([line for *_, line in picked], pa.string()),
            }
        )

    schema = StructType([*docs.schema.fields, *(StructField(name, LongType()) for name in counts or ())])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        close = places(replies, _CLOSE)
        stays = {(row, at[2]) for row, at, _ in owned(table, replies) if at not in close}
        texts, before, gone = [], [], []
        for row, text in enumerate(table["text"].to_pylist()):
            old = [] if text is None else text.split("\n")
            new = [line for number, line in enumerate(old) if not line.strip() or (row, number) in stays]
            texts.append(None if text is None else "\n".join(new))
            before.append(len(old))
            gone.append(len(old) - len(new))
        table = table.select(columns)
        new = {"text": pa.array(texts, pa.string())}
        if "n_chars" in columns:
            new["n_chars"] = pa.array([None if t is None else len(t) for t in texts]).cast(table.schema.field("n_chars").type)
        for name, values in new.items():
            table = table.set_column(columns.index(name), name, values)
        for name, values in zip(counts or (), (before, gone)):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    def cogrouped(replies: DataFrame):
        return by_chunk.cogroup(replies.groupBy("asker"))

    shared = answers(cogrouped(first).applyInArrow(ask, QUESTION))
    shared = shared.select("asker", "topic", "bucket", "shared", *(F.lit(None).cast(kind).alias(c) for c, kind in zip(_PLACE, ("long", "long", "int"))))
    met = cogrouped(first.unionByName(shared)).applyInArrow(meet, _CANDIDATE)
    blocks = met.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    met = met.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64(*_PLACE), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = met.select("*", F.lit(True).alias("asks"), F.col("own").alias("row"), every.alias("column"))
    told = met.select("*", F.lit(False).alias("asks"), every.alias("row"), F.col("own").alias("column"))
    # Most blocks are a few lines: a task takes many of them at a time.
    block = F.xxhash64("key", "row", "column")
    pairs = asks.unionByName(told).select("asker", *_PLACE, "text", "asks", block.alias("block"), F.pmod(block, F.lit(4 * buckets)).alias("part"))
    close = pairs.groupBy("part").applyInArrow(close_lines, "asker int, doc_id long, row_key long, line int").distinct()
    close = close.select("asker", F.lit(_CLOSE).alias("topic"), *nothing, *_PLACE)
    return cogrouped(first.unionByName(close)).applyInArrow(remove, schema)
