"""Mixing sources to target weights by budgeting down a tree.

The total budget runs down the levels of a tree (say domain, language,
source).  At each node the children share it by weight; a child that can't use
its share, even when its texts are repeated for ``epochs`` rounds, passes the
rest to its siblings.  Only what a whole subtree can't use reaches the siblings
of its parent.  Every leaf then takes whole epochs of its documents and a
prefix of one more, in an order that the seed and the epoch fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import checkpointed

#: Leaves in a table that is sent to every executor; with more, rows are joined by a shuffle.
MOST_SENT = 50_000
#: The shuffled order is narrowed down by so many bits at a time, before any rows are sorted.
BITS, STEPS = 8, 2

_PATH, _TOKENS, _ROW, _PLACE = "_mix_path", "_mix_tokens", "_mix_row", "_mix_place"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def budgets(leaves: DataFrame, depth: int, weights: dict[tuple, float], budget: Column) -> DataFrame:
    """Tokens that each leaf may give: ``leaves`` has ``_mix_path`` (array) and ``capacity``.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to the
    node's weight among its siblings; nodes that it doesn't name weigh 1.
    """
    named = {p: float(w) for p, w in weights.items()}
    path = F.col(_PATH)
    nodes = leaves.withColumn("budget", budget)
    for level in range(1, depth + 1):
        parent, node = F.slice(path, 1, level - 1), F.slice(path, 1, level)
        children = nodes.groupBy(parent.alias("parent"), node.alias("node")).agg(F.sum("capacity").alias("room"), F.max("budget").alias("budget"))
        weight = F.lit(1.0)
        for names, value in named.items():
            if len(names) == level:
                weight = F.when(F.col("node") == F.array(*map(F.lit, names)), value).otherwise(weight)
        children = children.withColumn("weight", weight)
        # Children fill up in the order of room by weight. One is full if the level at which it fills is reached.
        order = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf")), "node")
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        siblings = Window.partitionBy("parent")
        children = (
            children.withColumn("used", F.coalesce(F.sum("room").over(before), F.lit(0)))
            .withColumn("open", F.sum("weight").over(after))
            .withColumn("full", (F.col("weight") > 0) & (F.col("used") + F.col("room") / F.col("weight") * F.col("open") <= F.col("budget")))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0)))
            .withColumn("sharing", F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
            .withColumn("share", F.when(F.col("full"), F.col("room")).when(F.col("weight") > 0, F.col("left") * F.col("weight") / F.col("sharing")).otherwise(0.0))
        )
        share = children.select(F.col("node").alias("of"), F.col("share").cast("double").alias("budget"))
        nodes = nodes.drop("budget").join(share, F.slice(path, 1, level) == F.col("of")).drop("of")
    return nodes


def mix_sources(
    docs: DataFrame, levels: dict[str, Column], weights: dict[tuple, float] | None = None, share: float = 0.5, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Pick documents so that the tokens of each node of the tree follow its weight.

    ``levels`` names the tree's levels from the root down and how to get each
    from a row; a null stands for a group of its own, ``""``.  The result has
    ``share`` times the tokens of ``docs`` where the leaves allow for it (a leaf
    gives each document at most ``epochs`` times; a weight of 0 leaves a node
    out).  A leaf's last document may be cut off by its budget: it is left out.

    Returns the columns of ``docs``, ``epoch`` (0, 1, ...) and ``n_tokens``
    (words), one row for each time that a document is taken; columns of that
    name in ``docs`` are replaced.  Documents without words take no budget and
    come along when their turn comes up.  An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("epoch", "n_tokens")]
    path = F.array(*(F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()))
    keyed = [path.alias(_PATH), word_count(F.col("text")).alias(_TOKENS), F.xxhash64("doc_id", "text").alias(_ROW)]
    rows = checkpointed(docs.select(*keyed))

    sizes = rows.groupBy(_PATH).agg(F.sum(_TOKENS).alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    leaves = budgets(sizes.withColumn("capacity", F.col("tokens") * epochs), len(levels), weights or {}, F.lit(float(total) * share))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1))
    leaves = checkpointed(
        leaves.select(_PATH, F.least(whole, F.lit(epochs)).cast("int").alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"), "tokens", "budget")
    )
    sent = F.broadcast if leaves.count() <= MOST_SENT else lambda table: table

    def place(row: str) -> Column:
        """A row's place in the order of the leaf's last epoch: 63 bits."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", row), 1)

    # Where in that order does the budget end?  Sum ranges of places, then ranges in that range, then rows.
    last = rows.join(sent(leaves.where("whole < %d and budget > 0 and tokens > 0" % epochs)), _PATH).select(_PATH, _TOKENS, "rest", place(_ROW).alias(_PLACE))
    ends = None
    for step in range(1, STEPS + 2):
        at = F.shiftright(_PLACE, 63 - BITS * step) if step <= STEPS else F.col(_PLACE)
        inside = last.withColumn("used", F.lit(0)) if ends is None else last.join(sent(ends), _PATH).where(F.shiftright(_PLACE, 63 - BITS * (step - 1)) == F.col("end")).drop("end")
        ranges = inside.groupBy(_PATH, at.alias("end")).agg(F.sum(_TOKENS).alias("n"), F.first("rest").alias("rest"), F.first("used").alias("used"))
        until = F.col("used") + F.sum("n").over(Window.partitionBy(_PATH).orderBy("end"))
        ends = ranges.withColumn("until", until).where("until > rest").groupBy(_PATH).agg(F.min_by(F.struct("end", (F.col("until") - F.col("n")).alias("used")), "end").alias("at")).select(_PATH, "at.*")

    taken = leaves.join(ends.select(_PATH, F.col("end").alias("stop")), _PATH, "left")
    in_prefix = (F.col("whole") < epochs) & (F.col("budget") > 0) & (F.col("tokens") > 0) & (F.col("stop").isNull() | (place(_ROW) < F.col("stop")))
    out = docs.select(*columns, *keyed).join(sent(taken), _PATH)
    times = F.col("whole") + in_prefix.cast("int")
    return out.where(times > 0).select(
        *(out[c] for c in columns), F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"), F.col(_TOKENS).alias("n_tokens")
    )
