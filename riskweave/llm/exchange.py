"""Asking the whole corpus which hashed keys repeat, without moving the rows that hold them.

Documents are dealt into chunks of two megabytes by a hash, so that no
source or popular text gathers in one task.  A chunk sends each of its
distinct keys once, packed by bucket; a bucket sees all chunks that hold a
key and answers with one bit per key.  A key held by a third of all rows
costs its bucket one entry per chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTION = "bucket int, asker int, topic int, keys binary, repeated binary"
ANSWER = "asker int, topic int, bucket int, shared binary"
#: Column that names a document's chunk.
CHUNK = "_chunk_no"
CHUNK_BYTES = 2 << 20
#: Text whose keys go to one bucket.
BUCKET_BYTES = 8 * CHUNK_BYTES


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Add ``CHUNK`` to ``docs``; also the number of buckets for their keys.

    Chunks hold about ``chunk_bytes`` of text, and there are at least as many as
    shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(partitions, math.ceil(size / chunk_bytes))
    buckets = max(partitions, math.ceil(size / BUCKET_BYTES))
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")), buckets


class Keys:
    """The distinct keys of one chunk, in the order in which they are sent."""

    def __init__(self, keys: np.ndarray, buckets: int):
        values, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        bucket = (values % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.values, self.repeated, self.bucket = values[order], counts[order] > 1, bucket[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.inverse = place[inverse]
        self.buckets, self.starts = np.unique(self.bucket, return_index=True)
        self.ends = np.append(self.starts[1:], len(values))

    def questions(self, asker: int, topic: int = 0) -> pa.Table:
        spans = list(zip(self.starts.tolist(), self.ends.tolist()))
        return pa.table(
            {
                "bucket": pa.array(self.buckets, pa.int32()),
                "asker": pa.array(np.full(len(spans), asker), pa.int32()),
                "topic": pa.array(np.full(len(spans), topic), pa.int32()),
                "keys": pa.array([self.values[a:b].tobytes() for a, b in spans], pa.binary()),
                "repeated": pa.array([np.packbits(self.repeated[a:b]).tobytes() for a, b in spans], pa.binary()),
            }
        )

    def shared(self, answers: pa.Table, topic: int = 0) -> np.ndarray:
        """For each key given to the constructor: does it occur anywhere else?"""
        found = np.zeros(len(self.values), bool)
        spans = {b: (x, y) for b, x, y in zip(self.buckets.tolist(), self.starts.tolist(), self.ends.tolist())}
        for about, bucket, bits in zip(*(answers[c].to_pylist() for c in ("topic", "bucket", "shared"))):
            if about == topic:
                start, end = spans[bucket]
                found[start:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start)
        return found[self.inverse]


def answer(questions: pa.Table) -> pa.Table:
    """All questions to one bucket: which keys are held by two chunks, or twice by one?"""
    keys = [np.frombuffer(x, np.uint64) for x in questions["keys"].to_pylist()]
    repeated = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(questions["repeated"].to_pylist(), keys)]
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    shared = (np.bincount(inverse) + np.bincount(inverse, np.concatenate(repeated)) > 1)[inverse]
    ends = np.cumsum([len(k) for k in keys])
    return pa.table(
        {
            "asker": questions["asker"],
            "topic": questions["topic"],
            "bucket": questions["bucket"],
            "shared": pa.array([np.packbits(shared[e - len(k) : e]).tobytes() for e, k in zip(ends.tolist(), keys)], pa.binary()),
        }
    )


def answers(questions: DataFrame) -> DataFrame:
    return questions.groupBy("bucket").applyInArrow(answer, ANSWER)
