"""Splitting texts into words and hashing word sequences, a chunk of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import functions as F

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_SOLID = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF, _THIRD = np.uint64(32), np.uint64(29)


def texts(column: pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit hash of two columns of hashes."""
    out = second * _ODD
    out ^= out >> _HALF
    out = out + first
    out *= _MIX
    out ^= out >> _THIRD
    out *= _ODD
    out ^= out >> _HALF
    return out


class Words:
    """The words of many texts, one text after another: what stands between ASCII white space.

    ``table`` translates the bytes first (``LOWER``, or one that turns further
    characters into spaces).
    """

    def __init__(self, texts: list[bytes], table: bytes | None = None):
        joined = b"\n" + b"\n".join(texts) + b"\n" * 9
        self.data = joined.translate(table) if table else joined
        solid = _SOLID[np.frombuffer(self.data, np.uint8)]
        change = np.flatnonzero(solid[1:] != solid[:-1]) + 1
        self.start, self.end = change[::2], change[1::2]
        after = np.cumsum([1 + len(text) for text in texts])
        #: Index just after the last word of each text.
        self.ends = np.searchsorted(self.start, after)
        self.counts = np.diff(self.ends, prepend=0)
        #: Index of each word's text.
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.start)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from eight bytes at a time."""
        eights = np.ndarray((len(self.data) - 7,), "<u8", self.data, 0, (1,))
        size = self.end - self.start
        out = mix(eights[self.start] & _BYTES[np.minimum(size, 8)], size.astype(np.uint64))
        rest = np.flatnonzero(size > 8)
        for done in range(8, _LONG_WORD, 8):
            if not len(rest):
                break
            block = eights[self.start[rest] + done] & _BYTES[np.minimum(size[rest] - done, 8)]
            out[rest] = mix(out[rest], block)
            rest = rest[size[rest] > done + 8]
        for i in rest.tolist():
            out[i] = xxhash.xxh3_64_intdigest(self.word(i))
        return out


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries.

    Runs of 1, 2, 4, ... entries are hashed by doubling and joined, so the
    work per entry grows with the logarithm of the width.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if width & size:
            part = power[done : done + count]
            out = part if out is None else mix(out, part)
            done += size
        if done == width:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def shards(batches: Iterator[pa.RecordBatch], limit: int = 2 << 20) -> Iterator[pa.Table]:
    """Cut record batches so that each part holds about ``limit`` bytes of text, one row at least.

    A row counts for 4 KB more than its text, so short texts don't gather by the thousand.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array(pc.fill_null(pc.binary_length(batch["text"]), 0), np.int64)
        part = np.cumsum(sizes + 4096) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        table = pa.Table.from_batches([batch])
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)


def send(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A table as the record batches that ``mapInArrow`` takes."""
    return iter(table.combine_chunks().to_batches())


def text_test(test: Callable[[pa.Table], np.ndarray]) -> Callable:
    """A function of a text column that tells which texts pass ``test``.

    ``test`` gets tables with the column ``text``.  Only texts go to Python and
    only answers come back, so it is the lighter way to drop whole rows.
    """

    def answers(column: pa.Array) -> pa.Array:
        parts = [test(table) for table in shards(iter([pa.RecordBatch.from_arrays([column], ["text"])]))]
        return pa.array(np.concatenate(parts) if parts else [], pa.bool_())

    answers.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(answers, "boolean")
