"""Finding benchmark passages in training texts with suffix arrays.

Every shard of training text gets a suffix array of its words, limited to the
suffixes that a benchmark could match.  Each suffix of each benchmark item is
looked up by binary search, which yields all its places in the shard.
Neighbouring finds join to the longest verbatim matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.words import LOWER, Words, send, shards, text_test, texts

#: A-Z becomes a-z; what is neither an ASCII letter or digit nor beyond ASCII parts words.
PARTS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
#: Benchmark text is sent to the executors in blocks of at most so many bytes.
BLOCK_BYTES = 16 << 20
#: A document is contaminated if at least one in so many of its words is hit.
ONE_IN = 20

_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])
_FOUND_DDL = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


class Suffixes:
    """The suffixes of a block of benchmark items, by the length of their windows."""

    def __init__(self, rows: list, width: int):
        self.ids = [str(row.item_id) for row in rows]
        words = Words([(row.text or "").encode() for row in rows], PARTS)
        self.vocabulary, names = np.unique(words.hashes(), return_inverse=True)
        self.by_width = []
        lengths = np.minimum(words.counts, width)
        for size in np.unique(lengths[lengths > 0]).tolist():
            left = words.ends[words.text] - np.arange(len(words))
            at = np.flatnonzero((lengths[words.text] == size) & (left >= size))
            first = words.ends - words.counts
            self.by_width.append((size, keys(names + 1, size)[at], words.text[at], at - first[words.text[at]]))


def keys(names: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each place on, as bytes that sort like the words' numbers."""
    data = np.append(names, np.zeros(size)).astype(">u4").tobytes()
    return np.ndarray((len(names),), f"S{4 * size}", data, 0, (4,))


def find(words: Words, suffixes: Suffixes) -> list[np.ndarray]:
    """Longest matches in a shard: text, item, word of the item, word of the text, length."""
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(suffixes.vocabulary, hashes), len(suffixes.vocabulary) - 1)
    known = suffixes.vocabulary[place] == hashes
    names = np.where(known, place + 1, 0)
    # Words up to the next one that no benchmark has, or the text's end.
    stops = np.append(np.flatnonzero(~known), len(words))
    run = np.minimum(stops[np.searchsorted(stops, np.arange(len(words)))], words.ends[words.text]) - np.arange(len(words))
    found = []
    for size, wanted, item, item_word in suffixes.by_width:
        at = np.flatnonzero(run >= size)
        own = keys(names, size)[at]
        order = np.argsort(own, kind="stable")
        suffix_array, own = at[order], own[order]
        low, high = np.searchsorted(own, wanted, "left"), np.searchsorted(own, wanted, "right")
        hits = np.repeat(np.arange(len(wanted)), high - low)
        step = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        word = suffix_array[np.repeat(low, high - low) + step]
        order = np.lexsort((word, word - item_word[hits], item[hits]))
        hits, word = hits[order], word[order]
        item_at, word_at = item[hits], item_word[hits]
        if not len(hits):
            continue
        starts = np.flatnonzero(
            np.append(True, (np.diff(word) != 1) | (np.diff(word_at) != 1) | (np.diff(item_at) != 0) | (np.diff(words.text[word]) != 0))
        )
        length = np.diff(np.append(starts, len(hits))) + size - 1
        found.append(np.stack([words.text[word[starts]], item_at[starts], word_at[starts], word[starts], length]))
    if not found:
        return [np.empty(0, np.int64)] * 5
    return list(np.concatenate(found, axis=1))


def matches_in(table: pa.Table, blocks: list[Suffixes]) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Number of words, number of words hit, and longest matches of each text."""
    words = Words(texts(table["text"]), PARTS)
    first = words.ends - words.counts
    matches: list[list[dict]] = [[] for _ in range(table.num_rows)]
    # Where matches begin and end, so that running sums tell which words are inside one.
    edges = np.zeros(len(words) + 1, np.int64)
    for suffixes in blocks:
        text, item, item_word, word, length = find(words, suffixes)
        np.add.at(edges, word, 1)
        np.add.at(edges, word + length, -1)
        for t, i, a, b, n in zip(*(x.tolist() for x in (text, item, item_word, word - first[text], length))):
            matches[t].append({"item_id": suffixes.ids[i], "item_word": a, "doc_word": b, "n_words": n})
    hits = np.append(0, np.cumsum(np.cumsum(edges)[:-1] > 0))
    return words.counts, hits[words.ends] - hits[first], matches


def contaminated(words: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return (hits > 0) & (ONE_IN * hits >= words)


def with_matches(batches: Iterator[pa.RecordBatch], blocks: list[Suffixes]) -> Iterator[pa.RecordBatch]:
    for table in shards(batches):
        words, hits, matches = matches_in(table, blocks)
        columns = [table["doc_id"], pa.array(words, pa.int64()), pa.array(hits, pa.int64()), pa.array(matches, pa.list_(_MATCH)), pa.array(contaminated(words, hits))]
        yield from send(pa.table(columns, ["doc_id", "n_words", "n_hit", "matches", "contaminated"]))


def suffix_blocks(benchmark: DataFrame, width: int) -> list[Suffixes]:
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(1.2 * size / BLOCK_BYTES))
    dealt = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() for block in range(blocks))
    return [suffixes for rows in dealt if (suffixes := Suffixes(rows, width)).by_width]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Verbatim benchmark passages in each document, and whether they contaminate it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of ASCII letters and digits and of characters
    beyond ASCII, in lower case (A-Z only).  A match has at least ``width``
    words, or the whole item where that is shorter.  Returns, for each input
    row, ``doc_id, n_words, n_hit`` (words inside a match), ``items`` (ids as
    strings, sorted), ``matches`` (the longest ones, with their places) and
    ``contaminated``: at least one word in twenty is hit.

    Null and empty texts have no words and no matches; items without words or
    without an id match nothing; an id with several texts counts as one item.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, n_words long, n_hit long, matches {_FOUND_DDL}, contaminated boolean"
    found = docs.select("doc_id", "text").mapInArrow(partial(with_matches, blocks=suffix_blocks(benchmark, width)), schema)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", items.alias("items"), "matches", "contaminated")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The rows of ``docs`` that the benchmark doesn't contaminate, with all their columns."""
    blocks = suffix_blocks(benchmark, width)
    return docs.where(text_test(lambda table: ~contaminated(*matches_in(table, blocks)[:2]))("text"))
