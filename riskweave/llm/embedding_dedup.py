"""Near-duplicate vectors by cosine, found with one small-world graph for each shard.

Every vector is searched for in every shard.  A shard's graph is audited with
made-up vectors that lie just within the limit of known members; beams widen
until these are found.  A search that ends with nothing but linked vectors
hasn't seen them all, so it goes on with a wider beam, and at last compares the
vector with the whole shard.

Tasks return how many links a vector has and what hangs together, never the
links themselves: a group of a million near copies gives a million rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm import small_world
from riskweave.llm.components import components
from riskweave.llm.storage import checkpointed

#: Bytes of vectors in one shard, and the fewest shards, so that small tables are searched in parallel too.
SHARD_BYTES, SHARDS = 1 << 24, 4
#: Vectors that search a shard in one task.
QUERIES = 1 << 14
#: Narrowest beam, and how much wider a search goes on; from this share of the shard on it is cheaper to compare all of it.
WIDTH, WIDER, WHOLE = 8, 4, 1 / 256
#: A beam is too narrow if one in so many of its places holds a linked vector; members of crowded groups can hide behind each other.
CROWDED = 4
#: Made-up vectors in an audit, and the share of them that a beam has to find.
AUDITED, RECALL = 512, 0.97
#: float32 cosines may be off by less than this; what comes this close is computed again in double precision.
ROUNDING = 1e-5
#: Cosines that a task holds at once.
COSINES = 1 << 21

GRAPH = "size int, shard int, width int, nodes binary, copies binary, vectors binary, graph array<binary>"
FOUND = "node long, links long, root long"


def matrix(table: pa.Table) -> np.ndarray:
    return np.array(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(table), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; very long and very short ones are scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def beam_width(vectors: np.ndarray, graph: list[np.ndarray], limit: float) -> int:
    """The first beam that finds members from vectors whose cosine with them is just ``limit``."""
    dice = np.random.default_rng(0)
    wanted = np.linspace(0, len(vectors) - 1, min(AUDITED, len(vectors))).astype(int)
    member = vectors[wanted]
    aside = dice.standard_normal(member.shape, np.float32)
    aside -= (aside * member).sum(axis=1, keepdims=True) * member
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), np.float32(1e-6))
    queries = limit * member + math.sqrt(1 - limit**2) * aside
    width = WIDTH
    while width < len(vectors):
        near, _ = small_world.search(vectors, graph, queries.astype(np.float32), width)
        if (near == wanted[:, None]).any(axis=1).mean() >= RECALL:
            break
        width += width // 2
    return width


def build_shard(limit: float) -> Callable[[pa.Table], pa.Table]:
    def build(table: pa.Table) -> pa.Table:
        # Sorted by a hash of the vector, nodes are in an order that is random but always the same.
        table = table.sort_by([("order", "ascending"), ("node", "ascending")])
        vectors = unit(matrix(table))
        short = vectors.astype(np.float32)
        graph = small_world.build(short)
        row = {
            "size": table["size"][0].as_py(),
            "shard": table["shard"][0].as_py(),
            "width": beam_width(short, graph, limit),
            "nodes": np.array(table["node"], np.int64).tobytes(),
            "copies": np.array(table["copies"], np.int64).tobytes(),
            "vectors": vectors.tobytes(),
            "graph": [links.tobytes() for links in graph],
        }
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        return pa.table({k: pa.array([v], t) for (k, v), t in zip(row.items(), types)})

    return build


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest place of its group) after linking places ``a`` with ``b``."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return labels
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked(vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries and members whose cosine is at least ``limit``."""
    short, asked, left = vectors.astype(np.float32), queries.astype(np.float32), np.arange(len(queries))
    while len(left):
        wider = []
        for start in range(0, len(left), max(1, COSINES // width)):
            some = left[start : start + max(1, COSINES // width)]
            near, like = small_world.search(short, graph, asked[some], width)
            more = like[:, width // CROWDED] >= limit - ROUNDING
            wider.append(some[more])
            row, place = np.nonzero((like >= limit - ROUNDING) & ~more[:, None])
            query, member = some[row], near[row, place]
            sure = np.einsum("ij,ij->i", queries[query], vectors[member]) >= limit
            yield query[sure], member[sure]
        left, width = np.concatenate(wider), width * WIDER
        if width >= WHOLE * len(vectors):
            break
    for start in range(0, len(left), max(1, COSINES // len(vectors))):
        some = left[start : start + max(1, COSINES // len(vectors))]
        row, member = np.nonzero(queries[some] @ vectors.T >= limit)
        yield some[row], member


def search_shard(limit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(shard: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(shard) or not len(asking):
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
        row = shard.to_pylist()[0]
        members, copies = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(members), -1)
        graph = [np.frombuffer(x, np.int32).reshape(-1, small_world.LINKS) for x in row["graph"]]
        nodes = np.array(asking["node"], np.int64)
        links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes) + len(members))
        for query, member in linked(vectors, graph, unit(matrix(asking)), row["width"], limit):
            other = nodes[query] != members[member]
            query, member = query[other], member[other]
            np.add.at(links, query, copies[member])
            labels = joined(labels, query, len(nodes) + member)
        both = np.concatenate([nodes, members])
        told = np.flatnonzero((labels != np.arange(len(both))) | (np.append(links, np.zeros(len(members), np.int64)) > 0))
        count = np.where(told < len(nodes), np.append(links, 0)[np.minimum(told, len(nodes))], 0)
        return pa.table({"node": both[told], "links": count, "root": both[labels[told]]})

    return search


def embedding_groups(vectors: DataFrame, limit: float = 0.9) -> DataFrame:
    """Groups of vectors whose cosine is at least ``limit``, links of links included.

    ``vectors`` has ``vec_id`` (a long) and ``embedding``.  Returns, for each
    input row, ``vec_id, n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` of its group) and ``kept`` (whether that is its own).

    Cosines are decided in double precision.  The search is approximate: no pair
    below the limit is ever linked, and of those at the limit at least
    ``RECALL`` are found in an audit of each shard.  Equal vectors are one node
    to the search.  Vectors that are null, empty or zero, or hold a null or a
    number that isn't finite, are linked with nothing; vectors of different
    lengths aren't linked with each other.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    name = F.when(usable, F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y")))
    rows = checkpointed(vectors.select("vec_id", "embedding", name.alias("name")))
    nodes = rows.where("name is not null").groupBy("name")
    nodes = nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
    nodes = checkpointed(nodes.select("*", F.size("vector").alias("size"), F.col("name.x").alias("order")))

    total = nodes.agg(F.count("*").alias("nodes"), F.sum("size").alias("numbers")).first()
    shards = max(SHARDS, math.ceil(8 * (total["numbers"] or 0) / SHARD_BYTES))
    parts = max(1, math.ceil(total["nodes"] / QUERIES))
    own = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    graphs = checkpointed(nodes.withColumn("shard", own(shards, 2)).groupBy("size", "shard").applyInArrow(build_shard(limit), GRAPH))
    asking = nodes.select("node", "vector", "size", own(parts, 3).alias("part"), every(shards).alias("shard"))
    meeting = graphs.withColumn("part", every(parts)).groupBy("size", "shard", "part").cogroup(asking.groupBy("size", "shard", "part"))
    found = checkpointed(meeting.applyInArrow(search_shard(limit), FOUND))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = nodes.select("name", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    out = rows.select("vec_id", "name").join(nodes, "name", "left")
    component = F.coalesce("component", "node", "vec_id")
    return out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
