"""Removing word sequences that the corpus repeats verbatim, by recompression.

Texts are parsed bottom-up with names that depend on content alone: first
runs of one word get a name, then in each round adjacent pairs of symbols get
one.  Which pairs join depends only on the two names, so equal passages get
equal symbols in their interior wherever they stand.  A symbol that the corpus
holds once proves that every window around it is unique; only the windows that
no such symbol rules out are compared, by their whole word sequence.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.exchange import CHUNK, QUESTION, Keys, answers, in_chunks
from riskweave.llm.words import Words, mix, texts, windows

ROUNDS = 7
#: Symbols of so many words and more aren't paired any further.
FULL = 7
_RUN = np.uint64(0xD6E8FEB86659FD93)
_SYMBOLS, _WINDOWS = 0, 1

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def parse(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name the words' symbols: (name, low, high) of each.

    ``low`` to ``high`` are the words that settle the symbol: wherever these
    words stand, the same symbol comes out.  Where the edge of a document
    plays a part, the range reaches beyond the document.
    """
    edge = np.ones(len(names) + 1, bool)
    edge[1:-1] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    bounds = np.flatnonzero(edge)
    start, end = bounds[:-1], bounds[1:]
    name, length, doc = names[start], end - start, doc[start]
    name = np.where(length > 1, mix(name, length.astype(np.uint64) * _RUN), name)
    low, high = start - 1, end + 1
    for turn in range(ROUNDS):
        right = (mix(name, np.full(1, turn, np.uint64)) >> np.uint64(63)).astype(bool)
        open_ = length < FULL
        left, right = open_ & ~right, open_ & right
        joins = left[:-1] & right[1:] & (doc[:-1] == doc[1:])
        first = np.append(joins, False)
        second = np.append(False, joins)
        # An unpaired symbol depends on the neighbour that it could have joined.
        alone, alone_right = left & ~first, right & ~second
        new_high, new_low = high.copy(), low.copy()
        new_high[:-1] = np.where(alone[:-1], np.maximum(high[:-1], high[1:]), high[:-1])
        new_low[1:] = np.where(alone_right[1:], np.minimum(low[1:], low[:-1]), low[1:])
        at = np.flatnonzero(first)
        name[at] = mix(name[at], name[at + 1])
        length[at] += length[at + 1]
        new_high[at] = np.maximum(high[at], high[at + 1])
        new_low[at] = np.minimum(low[at], low[at + 1])
        keep = ~second
        name, length, doc, low, high = name[keep], length[keep], doc[keep], new_low[keep], new_high[keep]
    return name, low, high


class Chunk:
    """The words of a chunk's documents and their hashes."""

    def __init__(self, docs: pa.Table, width: int):
        self.texts = texts(docs["text"])
        self.words = Words(self.texts)
        self.names, self.doc, self.width = self.words.hashes(), self.words.text, width

    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols that some window holds together with all that settles them."""
        if not len(self.names):
            return self.names, self.doc, self.doc
        name, low, high = parse(self.names, self.doc)
        held = (high - low <= self.width) & (low >= 0) & (high <= len(self.names))
        name, low, high = name[held], low[held], high[held]
        inside = self.doc[low] == self.doc[high - 1]
        return name[inside], low[inside], high[inside]

    def open_windows(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold none of the ranges."""
        count = len(self.names) - self.width + 1
        if count <= 0:
            return np.empty(0, np.int64)
        ruled_out = np.zeros(count + 1, np.int64)
        np.add.at(ruled_out, np.maximum(high - self.width, 0), 1)
        np.add.at(ruled_out, np.minimum(low, count - 1) + 1, -1)
        within = self.doc[:count] == self.doc[self.width - 1 :]
        return np.flatnonzero(within & (np.cumsum(ruled_out[:-1]) == 0))


def repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Documents without the words that lie in a repeated window of ``width`` words.

    ``docs`` has ``doc_id`` and ``text``.  Words are what stands between ASCII
    white space.  A window counts as repeated if its word sequence also starts
    anywhere else, in the same document too; all its occurrences go.  Returns
    one row per input row: ``doc_id, n_words, n_removed, kept_text`` (kept
    words joined by one space) and ``kept_sha256`` of that text.

    A null or empty text has no words.  Repeated rows repeat each other's
    windows.  Further columns of ``docs`` are ignored.
    """
    chunked, buckets = in_chunks(docs.select("doc_id", "text"))
    by_chunk = chunked.groupBy(CHUNK)

    def name_symbols(key: tuple, table: pa.Table) -> pa.Table:
        name, _, _ = Chunk(table, width).symbols()
        return Keys(name, buckets).questions(key[0].as_py(), _SYMBOLS)

    def left_open(chunk: Chunk, replies: pa.Table) -> tuple[np.ndarray, Keys]:
        name, low, high = chunk.symbols()
        once = ~Keys(name, buckets).shared(replies, _SYMBOLS)
        starts = chunk.open_windows(low[once], high[once])
        return starts, Keys(windows(chunk.names, width)[starts], buckets)

    def compare_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        return left_open(Chunk(table, width), replies)[1].questions(key[0].as_py(), _WINDOWS)

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, width)
        starts, keys = left_open(chunk, replies)
        starts = starts[keys.shared(replies, _WINDOWS)]
        cover = np.zeros(len(chunk.names) + 1, np.int64)
        cover[starts] += 1
        cover[starts + width] -= 1
        kept = np.cumsum(cover[:-1]) == 0
        gone = np.bincount(chunk.doc[~kept], minlength=len(chunk.texts))
        texts_kept, at = [], 0
        for text, end, changed in zip(chunk.texts, chunk.words.ends.tolist(), gone.tolist()):
            words = text.split()
            texts_kept.append(b" ".join(compress(words, kept[at:end].tolist()) if changed else words))
            at = end
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(chunk.words.counts, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "kept_text": pa.array(texts_kept, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts_kept], pa.string()),
            }
        )

    symbols = answers(by_chunk.applyInArrow(name_symbols, QUESTION))
    repeated = answers(by_chunk.cogroup(symbols.groupBy("asker")).applyInArrow(compare_windows, QUESTION))
    replies = symbols.unionByName(repeated)
    return by_chunk.cogroup(replies.groupBy("asker")).applyInArrow(remove, RESULT)
