"""The trie of conversation beginnings, built as a burst trie.

A conversation is the path of its turns' hashes, and equal conversations are one
path.  All paths start in one container.  A container with too many turns bursts:
what all its paths have in common becomes trie heads, and the paths move into
containers by their next turn.  What is left is small enough for a task to sort
and sweep into nodes, and heads add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.storage import checkpointed

#: Turns that a container may hold before it bursts.
CONTAINER = 10_000
#: Bytes of a turn's hash.
STEP = 16
#: Bytes of comma-separated ids that are sent as one piece.
PIECE = 1 << 16
#: Heads that are sent to every executor; more are joined by a shuffle.
MOST_SENT = 10_000

PIECES = "path binary, chars array<long>, first long, n long, ids binary"
ENDS = "path binary, chars array<long>, conv_id long, n long, ends_sha256 string"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of equal paths, joined to pieces of bounded size."""
    piece, size = None, 0
    done: list[dict] = []
    for batch in batches:
        for path, chars, conv in zip(*(batch[c] for c in ("path", "chars", "conv_id"))):
            path, text = path.as_py(), b"%d" % conv.as_py()
            if piece is None or piece["path"] != path or size > PIECE:
                done += [piece | {"ids": b",".join(piece["ids"])}] if piece else []
                piece, size = {"path": path, "chars": chars.as_py(), "first": conv.as_py(), "n": 0, "ids": []}, 0
            piece["n"] += 1
            piece["ids"].append(text)
            size += len(text) + 1
        if done:
            yield record(done, PIECES)
            done = []
    if piece:
        yield record([piece | {"ids": b",".join(piece["ids"])}], PIECES)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted pieces, which are hashed as they come."""
    open_row, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if open_row and open_row["path"] == piece["path"]:
                open_row["n"] += piece["n"]
                digest.update(b"," + piece["ids"])
                continue
            done += [open_row | {"ends_sha256": digest.hexdigest()}] if open_row else []
            open_row, digest = {"path": piece["path"], "chars": piece["chars"], "conv_id": piece["first"], "n": piece["n"]}, hashlib.sha256(piece["ids"])
        if done:
            yield record(done, ENDS)
    if open_row:
        yield record([open_row | {"ends_sha256": digest.hexdigest()}], ENDS)


TYPES = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}


def record(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], TYPES[kind]) for name, kind in fields], [name for name, _ in fields])


def shared_turns(path: bytes, other: bytes) -> int:
    """How many turns two paths have in common from their start."""
    count = 0
    while path[count * STEP : (count + 1) * STEP] == other[count * STEP : (count + 1) * STEP] != b"":
        count += 1
    return count


def sweep(paths: list[dict]) -> list[dict]:
    """The nodes of one container, from its paths in order."""
    top, last = paths[0]["depth"], b""
    nodes: list[dict] = []
    trail: list[int] = []
    for row in paths:
        del trail[max(0, shared_turns(row["path"], last) - top + 1) :]
        for depth in range(top + len(trail), len(row["path"]) // STEP + 1):
            parent = trail[-1] if trail else None
            trail.append(len(nodes))
            nodes.append({"depth": depth, "parent": parent, "chars": row["chars"][depth], "conv_id": row["conv_id"], "ends_sha256": NO_ENDS} | dict.fromkeys(TOTALS, 0))
        # A path comes before those that go on from it, so its last node is always new.
        nodes[-1] |= {"n_convs": row["n"], "ends_sha256": row["ends_sha256"]}
        last = row["path"]
    # Nodes come after their parents, so going backwards adds up whole subtrees.
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                parent[total] += node[total]
    for node in nodes:
        top = node["parent"] is None
        node["parent_conv_id"] = paths[0]["parent_conv_id"] if top else nodes[node["parent"]]["conv_id"]
        node["heads"] = paths[0]["heads"] if top else None
    return nodes


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    done: list[dict] = []
    for _, paths in groupby(rows, key=lambda row: row["container"]):
        done += sweep(list(paths))
        if len(done) >= CONTAINER:
            yield record(done, f"{NODES}, heads array<binary>")
            done = []
    if done:
        yield record(done, f"{NODES}, heads array<binary>")


def paths_of(conversations: DataFrame) -> DataFrame:
    """Distinct conversations: ``path, chars`` (code points by depth, 0 for the root), the smallest ``conv_id``, their number and their ids' digest."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array())
    named = F.transform(turns, lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    chars = F.concat(F.array(F.lit(0)), F.transform(turns, lambda t: F.char_length(text(t)))).cast("array<long>")
    paths = checkpointed(conversations.select(F.unhex(F.array_join(named, "")).alias("path"), chars.alias("chars"), F.col("conv_id").cast("long")))
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges of ids cut a conversation that a third of all rows repeat into many tasks; only its joined ids meet again.
    pieces = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(in_pieces, PIECES)
    return pieces.repartition(parts, "path").sortWithinPartitions("path", "first").mapInArrow(digests, ENDS)


def burst(paths: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """All paths in containers that are small enough, and the containers that burst on the way."""
    common = F.udf(lambda first, last: shared_turns(first, last), "long")
    no_heads, n_turns = F.array().cast("array<binary>"), F.size("chars") - 1
    active = paths.select(
        "*", F.lit(0).cast("long").alias("depth"), F.substring("path", 1, 0).alias("container"), F.lit(None).cast("long").alias("parent_conv_id"), no_heads.alias("heads")
    )
    settled, heads = [], []
    while True:
        sizes = active.groupBy("container").agg(
            F.sum(n_turns - F.col("depth") + 1).alias("turns"),
            F.min(F.struct("path", "chars", "ends_sha256")).alias("first"),
            F.max("path").alias("last"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n").alias("n_convs"),
            *(F.first(c).alias(c) for c in ("depth", "parent_conv_id", "heads")),
        )
        full = checkpointed(sizes.where(F.col("turns") > CONTAINER).withColumn("bottom", common("first.path", "last")))
        count = full.count()
        if not count:
            break
        heads.append(full)
        marks = full.select("container", "bottom", F.col("conv_id").alias("head_conv_id"))
        marked = checkpointed(active.join(F.broadcast(marks) if count <= MOST_SENT else marks, "container", "left"))
        settled.append(marked.where("bottom is null").select(*active.columns))
        below = F.col("bottom") + 1
        active = marked.where(n_turns >= below).select(
            *paths.columns,
            below.alias("depth"),
            F.unhex(F.md5(F.substring("path", F.lit(1), (below * STEP).cast("int")))).alias("container"),
            F.col("head_conv_id").alias("parent_conv_id"),
            F.concat("heads", F.array("container")).alias("heads"),
        )
    return reduce(DataFrame.unionByName, [*settled, active]), reduce(DataFrame.unionByName, heads) if heads else None


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above the containers: for each one that burst, the turns that its paths have in common, one below the other."""
    total = lambda chars: F.aggregate(chars, F.lit(0).cast("long"), lambda a, b: a + b)
    repeats = F.col("n_convs") - 1
    chain = F.slice("first.chars", F.col("depth").cast("int") + 1, (F.col("bottom") - F.col("depth") + 1).cast("int"))
    # If a single path fills a container, it ends in a leaf.
    alone = (F.col("first.path") == F.col("last")).cast("long")
    heads = heads.withColumn("chain", chain)
    own = heads.select("heads", (repeats * total("chain")).alias("saved_tokens"), alone.alias("n_leaves"))
    parts = own.unionByName(tops.select("heads", "saved_tokens", "n_leaves"))
    # Each part counts for all heads above it, and is a child of the last.
    parts = parts.select(F.size("heads").alias("above"), F.posexplode("heads").alias("place", "container"), "saved_tokens", "n_leaves")
    below = parts.groupBy("container").agg(
        F.sum("saved_tokens").alias("below"), F.sum("n_leaves").alias("n_leaves"), F.count(F.when(F.col("place") == F.col("above") - 1, 1)).alias("n_children")
    )
    last, ends = F.col("place") == F.size("chain") - 1, F.size("first.chars") - 1 == F.col("bottom")
    return heads.join(below, "container", "left").select("*", F.posexplode("chain").alias("place", "chars")).select(
        "conv_id",
        (F.col("depth") + F.col("place")).alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.coalesce("n_children", F.lit(0))).otherwise(1).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("below", F.lit(0)) + repeats * total(F.slice("chain", F.col("place") + 1, F.size("chain")))).alias("saved_tokens"),
        F.when(last & ends, F.col("first.ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"),
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``conversations`` has ``conv_id`` (a long) and ``turns``, an array of structs
    with ``role`` and ``text``, one row each.  Nulls in them are empty texts, and
    a null or empty array is a conversation without turns.

    A conversation belongs to the nodes of all its beginnings.  Returns ``conv_id``
    (the smallest of a node's conversations), ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (code points that need not be processed again if each node
    of its subtree is processed once) and ``ends_sha256`` (hash of the sorted,
    comma-separated ids of the conversations that end here).

    A repeated row counts as one more conversation with that id.  An empty table
    has no nodes.
    """
    columns = [field.split()[0] for field in NODES.split(", ")]
    contained, heads = burst(checkpointed(paths_of(conversations)))
    parts = int(contained.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = contained.repartition(parts, "container").sortWithinPartitions("container", "path")
    nodes = checkpointed(dealt.mapInArrow(sweep_containers, f"{NODES}, heads array<binary>"))
    if heads is None:
        return nodes.select(columns)
    return nodes.select(columns).unionByName(head_nodes(heads, nodes.where("heads is not null")).select(columns))
