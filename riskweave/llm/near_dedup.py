"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch is the ``k`` smallest hashes of its word shingles.  Inverted
lists of the retained values bring documents together, a sketch of the union
estimates how alike two of them are, and their full shingle sets decide.

Documents meet in the lists of their rarer values, and the widest lists are
used only by documents that consist of common passages.  First one central
member of each list is compared with the others, and what is linked counts as
one component.  Then pairs across components follow: one by one in short lists,
in blocks of documents in long ones.  So a group of thousands of copies takes
thousands of comparisons, not millions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.components import components
from riskweave.llm.storage import checkpointed
from riskweave.llm.words import LOWER, Words, shards, texts, windows

#: Values that a sketch retains.
RETAINED = 64
SHINGLE = 5
#: Likeness from which two documents are linked, as a fraction.
LIKE = (75, 100)


#: Lists with more members than this are long.
LONG = 64
#: Documents on either side of a block of comparisons.
BLOCK = 1024
#: Chance of missing a link that these bounds allow for.
MISS = 1e-6
#: Rows in a table of ids that is sent to every executor; larger ones are joined by a shuffle.
MOST_SENT = 200_000


def fewest_shared() -> int:
    """Values that the full sketches of two linked documents have in common, all but surely."""
    p = LIKE[0] / LIKE[1]
    total, count = 0.0, -1
    while total < MISS:
        count += 1
        total += math.comb(RETAINED, count) * p**count * (1 - p) ** (RETAINED - count)
    return count


def most_common_values() -> int:
    """So many common values can a full sketch have and its links still show, all but surely, in the others.

    If ``f`` is their share, linked documents also share at least
    ``(p - f) / (1 - f)`` of the rest.
    """
    p, common = LIKE[0] / LIKE[1], 0
    while common + 1 < p * RETAINED and ((1 - p) / (1 - (common + 1) / RETAINED)) ** (RETAINED - common - 1) <= MISS:
        common += 1
    return common


def shingle_sets(table: pa.Table) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles."""
    words = Words(texts(table["text"]), LOWER)
    names = words.hashes()
    runs, sets = windows(names, SHINGLE), []
    for end, count in zip(words.ends.tolist(), words.counts.tolist()):
        start = end - count
        if count >= SHINGLE:
            sets.append(np.unique(runs[start : end - SHINGLE + 1]))
        else:
            sets.append(windows(names[start:end], count) if count else names[:0])
    return sets


def set_name(values: np.ndarray) -> int:
    """One number for all documents with the same shingles."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in shards(batches):
        sets = shingle_sets(table)
        kept = [s[:RETAINED] for s in sets]
        ends = np.cumsum([0, *map(len, kept)])
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": table["doc_id"].combine_chunks(),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
                "sketch": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64))),
            }
        )


def shingle_sets_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in shards(batches):
        sets = [s for s in shingle_sets(table) if len(s)]
        yield pa.RecordBatch.from_pydict({"node": pa.array(map(set_name, sets), pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are alike enough."""
    for batch in batches:
        alike = []
        for first, second in zip(batch["left"], batch["right"]):
            a, b = np.frombuffer(first.as_buffer(), np.uint64), np.frombuffer(second.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            alike.append(LIKE[1] * shared >= LIKE[0] * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def compare_block(table: pa.Table) -> pa.Table:
    """Links between the documents outside a list's largest component and a block of all its members.

    The links join what belongs together, not each pair that is alike.
    """
    outside = np.array(table["outside"], bool)
    node, component = np.array(table["node"], np.int64), np.array(table["component"], np.int64)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets], np.int64)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    rows, columns = np.flatnonzero(outside), np.flatnonzero(~outside)
    both = np.zeros((2, len(values)), bool)
    both[outside[owner].astype(int), place] = True
    slot = np.where(both.all(axis=0), np.cumsum(both.all(axis=0)) - 1, -1)[place]
    row_of = np.empty(len(sets), np.int64)
    row_of[rows], row_of[columns] = np.arange(len(rows)), np.arange(len(columns))
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(slot.max(initial=-1)) + 1, 2048):
        here = (slot >= start) & (slot < start + 2048)
        left, right = np.zeros((len(rows), 2048), np.float32), np.zeros((len(columns), 2048), np.float32)
        for part, side in ((left, here & outside[owner]), (right, here & ~outside[owner])):
            part[row_of[owner[side]], slot[side] - start] = 1
        shared += left @ right.T
    alike = LIKE[1] * shared >= LIKE[0] * (sizes[rows][:, None] + sizes[columns][None, :] - shared)
    alike &= component[rows][:, None] != component[columns][None, :]
    # What hangs together is told by one link for each document, to the first of its group.
    group = np.arange(len(rows))
    while True:
        told = np.where(alike, group[:, None], len(rows)).min(axis=0, initial=len(rows))
        new = np.minimum(group, np.where(alike, told[None, :], len(rows)).min(axis=1, initial=len(rows)))
        if (new == group).all():
            break
        group = new
    moved, met = np.flatnonzero(group != np.arange(len(rows))), np.flatnonzero(told < len(rows))
    first = np.concatenate([node[rows][moved], node[columns][met]])
    second = np.concatenate([node[rows][group[moved]], node[rows][told[met]]])
    differ = first != second
    return pa.table({"a": pa.array(first[differ], pa.int64()), "b": pa.array(second[differ], pa.int64())})


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """``value``, ``node``, ``n`` and ``centre`` (how common the node's values are) wherever a link can show."""
    posted = nodes.select("node", "n", F.size("sketch").alias("size"), F.posexplode("sketch").alias("place", "value"))
    members = posted.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    own = Window.partitionBy("node")
    # Rarest values first; those that nobody shares come before all that are left here.
    rank = F.row_number().over(own.orderBy("members", "value")) + F.col("size") - F.count("*").over(own)
    # Small sets are their own sketch, and then the likeness itself tells how many values a link shares.
    least = F.ceil(F.col("n") * LIKE[0] / LIKE[1])
    least = F.when(least <= RETAINED * LIKE[0] * LIKE[0] // LIKE[1] ** 2, least).otherwise(fewest_shared())
    # Documents whose links may show in common values alone share one of their smallest values.
    long = F.col("members") > LONG
    common = F.count(F.when(long, 1)).over(own)
    smallest = math.ceil(math.log(MISS) / math.log(1 - LIKE[0] / LIKE[1]))
    used = ~long | ((F.col("place") < smallest) & ((F.col("size") < RETAINED) | (common > most_common_values())))
    ranked = posted.join(members, "value").select("*", rank.alias("rank"), F.sum("members").over(own).alias("centre"), used.alias("used"))
    return ranked.where(F.col("used") & (long | (F.col("rank") <= F.col("size") - least + 1))).select("value", "node", "n", "centre")


def central_pairs(lists: DataFrame) -> DataFrame:
    """The most central member of each list with all others."""
    central = lists.groupBy("value").agg(F.max_by("node", F.struct("centre", "node")).alias("b"))
    return lists.join(central, "value").where("node != b").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def open_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Lists with several components, with each member's own and the largest one."""
    rows = lists.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = rows.groupBy("value", "component").agg(F.count("*").alias("n_own"))
    largest = F.max_by("component", F.struct("n_own", "component")).alias("largest")
    groups = groups.groupBy("value").agg(largest, F.sum("n_own").alias("members"), F.count("*").alias("groups"))
    return rows.join(groups.where("groups > 1"), "value").withColumn("outside", F.col("component") != F.col("largest"))


def pairs_across(short: DataFrame) -> DataFrame:
    """Pairs of different components in short lists."""
    other = short.select("value", F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("component").alias("other"))
    alike = (LIKE[1] * F.col("n") >= LIKE[0] * F.col("other_n")) & (LIKE[1] * F.col("other_n") >= LIKE[0] * F.col("n"))
    return short.join(other, "value").where((F.col("node") < F.col("b")) & (F.col("component") != F.col("other")) & alike).select(F.col("node").alias("a"), "b").distinct()


def links_in_blocks(long: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of different components in long lists, found by comparing blocks of whole sets."""
    rows = long.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = rows.where("outside").select("value", "node", "component", "outside", own.alias("row"), every.alias("column"))
    asking = rows.select("value", "node", "component", F.lit(False).alias("outside"), every.alias("row"), own.alias("column"))
    return asked.unionByName(asking).join(sets, "node").groupBy("value", "row", "column").applyInArrow(compare_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are at least 75 % alike, links of links included.

    ``docs`` has ``doc_id`` and ``text``.  Words stand between ASCII white
    space, A-Z in lower case; a text of fewer than five words is one shingle.
    Returns, for each input row, ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (whether that is its own).

    Texts without words are linked with nothing.  Rows with the same shingles
    are one document to the search, so repeated rows cost no comparisons.
    """
    docs = docs.select("doc_id", "text")
    sketches = checkpointed(docs.mapInArrow(sketch, "doc_id long, n_shingles long, node long, sketch array<long>"))
    nodes = sketches.where("node is not null").groupBy("node")
    nodes = checkpointed(nodes.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    lists = checkpointed(inverted_lists(nodes))

    involved = checkpointed(nodes.join(lists.select("node").distinct(), "node", "left_semi"))
    ids = involved.select("doc_id").distinct()
    ids = F.broadcast(ids) if involved.count() <= MOST_SENT else ids
    sets = docs.join(ids, "doc_id", "left_semi").select("text").mapInArrow(shingle_sets_by_node, "node long, shingles binary")
    sets = checkpointed(sets.groupBy("node").agg(F.first("shingles").alias("shingles")))

    union = F.slice(F.array_sort(F.array_union("left", "right")), 1, RETAINED)
    likeness = F.size(F.array_intersect(union, F.array_intersect("left", "right"))) / F.size(union)
    p = LIKE[0] / LIKE[1]
    least = p - 5 * math.sqrt(p * (1 - p) / RETAINED)

    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        left = table.select(F.col("node").alias("a"), F.col(column).alias("left"))
        return pairs.join(left, "a").join(table.select(F.col("node").alias("b"), F.col(column).alias("right")), "b").select("a", "b", "left", "right")

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = both(pairs, involved, "sketch").where(likeness >= least).select("a", "b")
        return both(likely, sets, "shingles").mapInArrow(confirm, "a long, b long")

    links = checkpointed(confirmed(central_pairs(lists)))
    left = checkpointed(open_lists(lists, components(links)))
    across = confirmed(pairs_across(left.where(F.col("members") <= LONG)))
    labels = components(links.unionByName(across).unionByName(links_in_blocks(left.where(F.col("members") > LONG), sets)))

    groups = nodes.select("node", "doc_id").join(labels, "node", "left")
    least_id = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    groups = groups.join(least_id, "component", "left").select("node", F.coalesce("least_id", "doc_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-duplicates, with all their columns.

    One row of each group stays; of rows with the same ``doc_id`` and text, one
    stays.  Where an id has several texts, all stay unless none of them stands
    for its group.  Texts without words all stay.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.when(F.col("n_shingles") > 0, 1)).alias("n"))
    # Few ids are left out or stand in several rows, and only these are looked up.
    odd = checkpointed(groups.where("not kept or n > 1").select(F.col("doc_id").alias("_id"), F.col("kept").alias("_kept")))
    marked = docs.join(F.broadcast(odd) if odd.count() <= MOST_SENT else odd, F.col("doc_id") == F.col("_id"), "left")
    once, repeated = marked.where("_id is null"), marked.where("_kept").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)
