"""Scoring texts with a probabilistic suffix tree of words.

The tree predicts the next word from the longest run of preceding words that it
keeps.  A context is kept if it is seen often enough and if it predicts what
follows it better than its own suffix does.  Words and contexts count from a
fixed number of occurrences on, so the tree grows with the corpus.  It is never
in one place: chunks of texts ask the buckets that hold its parts, one depth
after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.exchange import CHUNK, CHUNK_BYTES, QUESTION, Keys, in_chunks
from riskweave.llm.storage import checkpointed
from riskweave.llm.words import LOWER, Words, mix, shards, texts

#: Most words in a context.
DEPTH = 2
#: Occurrences from which the tree knows a word or a context. All rarer words are one symbol to it.
LEAST = 64
#: Bits that a context has to save in training, each occurrence predicted by the others.
LEAST_GAIN = 8.0
#: Contexts seen more often have what follows them spread over all buckets, which then add up what the context saves.
SPREAD = 200_000

#: Text that is read at a time. What it repeats is sent once, so more means fewer bytes and more memory.
TEXT_BYTES = 4 * CHUNK_BYTES

#: Symbols other than the hashes of words: a rare or new word, a text's start and its end.
_RARE, _START, _END = np.uint64(2), np.uint64(4), np.uint64(6)
_ONE = np.uint64(1)
_VOCABULARY = "bucket int, keys binary, counts binary"
_SEQUENCES = "bucket int, asker int, contexts binary, sizes binary, totals binary, keys binary, counts binary, bits binary"
_REPLY = "asker int, depth int, bucket int, counts binary"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Corpus(NamedTuple):
    """Totals of the training texts."""

    buckets: int
    tokens: int
    texts: int
    #: Distinct tokens, and tokens that are rare words.
    kinds: int
    rare: int
    #: Probability of all new words together, and of all rare and new ones.
    new: float
    rare_chance: float
    #: Occurrences from which words and contexts are known.
    least: int
    #: Contexts seen more often have what follows them spread over all buckets.
    spread: int


def weight_of_suffix(seen: np.ndarray) -> np.ndarray:
    """So many occurrences does the prediction by a context's suffix count for, next to those of the context."""
    return 2 * np.sqrt(seen)


def in_eighths(chance: np.ndarray) -> np.ndarray:
    """Bits that an event of this probability takes, in eighths and at most 255 of them."""
    return np.minimum(np.rint(-8 * np.log2(chance)), 255).astype(np.uint8)


def by_place(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then the next ones and so on: small numbers compress far better so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_places(parts: list[bytes], kind: type) -> np.ndarray:
    """The numbers of all parts written by ``by_place``, one after another."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind), *(np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(size, -1).T).view(kind).ravel() for part in parts)])


class Tokens:
    """A chunk's texts, each with a start and an end, and how probable the tree of a growing depth finds each token."""

    def __init__(self, table: pa.Table, replies: pa.Table, corpus: Corpus):
        words, rows = Words(texts(table["text"]), LOWER), table.num_rows
        hashes = words.hashes()
        self.corpus, self.depth, self.replies = corpus, 0, replies
        word_at = np.arange(len(words)) + 2 * words.text + 1
        end_at = words.ends + 2 * np.arange(rows) + 1
        self.text = np.repeat(np.arange(rows), words.counts + 2)
        #: Tokens before each in its text.
        self.before = np.arange(len(self.text)) - np.repeat(end_at - words.counts - 1, words.counts + 2)
        self.counts = np.full(len(self.text), corpus.texts)
        self.counts[word_at] = self.told()[Keys(hashes, corpus.buckets).inverse]
        self.symbol = np.full(len(self.text), _START)
        self.symbol[word_at], self.symbol[end_at] = np.where(self.counts[word_at] >= corpus.least, hashes, _RARE), _END
        rare = self.symbol == _RARE
        single = np.where(self.counts > 0, self.counts * (1 - corpus.new) / max(corpus.tokens, 1), corpus.new)
        self.chance = np.where(rare, corpus.rare_chance, single)
        #: Share of each token in its symbol.
        self.share = np.where(rare, single / corpus.rare_chance, 1)
        #: Name of the sequence that ends at each token and has ``depth`` tokens before it, and its number in training.
        self.sequence, self.seen = self.symbol, np.where(rare, corpus.rare, self.counts)

    def told(self) -> np.ndarray:
        """Answers to all questions of this depth, in their order."""
        rows = self.replies.filter(pc.equal(self.replies["depth"], self.depth)).sort_by("bucket")
        return from_places(rows["counts"].to_pylist(), np.uint32 if self.depth else np.int64)

    def dropped(self) -> np.ndarray:
        """Spread contexts of this depth that aren't worth keeping."""
        rows = self.replies.filter(pc.equal(self.replies["depth"], self.depth))
        return np.array(rows["dropped"][0].as_py() if rows.num_rows else [], np.int64).view(np.uint64)

    def deepen(self) -> None:
        """Find the contexts of the next depth and the distinct sequences that they make with what follows."""
        self.depth += 1
        context, self.context_seen = np.roll(self.sequence, 1), np.roll(self.seen, 1)
        self.sequence = mix(context, self.symbol)
        self.asked = np.flatnonzero((self.before >= self.depth) & (self.context_seen >= self.corpus.least))
        keys, first, inverse = np.unique(self.sequence[self.asked], return_index=True, return_inverse=True)
        at = self.asked[first]
        spread = self.context_seen[at] > self.corpus.spread
        bucket = (np.where(spread, keys, context[at]) % np.uint64(self.corpus.buckets)).astype(np.int64)
        # The lowest bit of a context's name tells whether it is spread.
        contexts = context[at] >> _ONE << _ONE | spread.astype(np.uint64)
        order = np.lexsort((keys, contexts, bucket))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.place = self.place[inverse]
        self.keys, self.bucket, self.contexts = keys[order], bucket[order], contexts[order]
        self.often, self.bits = self.context_seen[at][order], in_eighths(self.chance[at][order])

    def questions(self, asker: int, trains: np.ndarray) -> pa.Table:
        """How often do the sequences occur, and are their contexts worth keeping?

        Within a context, what follows is told apart by 32 bits.  A bucket sees only
        part of a spread context, so it is told how often the context occurs.
        """
        counts = np.bincount(self.place, trains[self.text[self.asked]], len(self.keys)).astype(np.uint32)
        keys = (self.keys >> np.uint64(32)).astype(np.uint32)
        buckets, starts = np.unique(self.bucket, return_index=True)
        rows = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            contexts, first, sizes = np.unique(self.contexts[start:end], return_index=True, return_counts=True)
            totals = self.often[start:end][first][contexts & _ONE == 1].astype(float)
            rows.append([contexts, sizes.astype(np.uint32), totals, keys[start:end], counts[start:end], self.bits[start:end]])
        packed = {name: pa.array([by_place(row[i]) for row in rows], pa.binary()) for i, name in enumerate(("contexts", "sizes", "totals", "keys", "counts", "bits"))}
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "asker": pa.array(np.full(len(rows), asker), pa.int32()), **packed})

    def learn(self) -> None:
        """Take in the answers: predict by the new contexts where they are kept."""
        told = self.told()[self.place]
        seen, often, usual = (told // 2).astype(float), self.context_seen[self.asked], self.chance[self.asked]
        weight = weight_of_suffix(often)
        unkept = (told % 2 == 1) | np.isin(self.contexts, self.dropped())[self.place]
        self.chance[self.asked] = np.where(unkept, usual, (seen + weight * usual) / (often + weight))
        self.seen = np.zeros(len(self.text))
        self.seen[self.asked] = seen


def count_sequences(depth: int) -> Callable:
    """Twice the number of each sequence in training, and one more if the context isn't kept.

    Of spread contexts, one more row with the depth's negative tells what they save in this bucket.
    """

    def count(questions: pa.Table) -> pa.Table:
        joined = {c: from_places(questions[c].to_pylist(), kind) for c, kind in (("contexts", np.uint64), ("sizes", np.uint32), ("totals", float), ("keys", np.uint32), ("counts", np.uint32), ("bits", np.uint8))}
        contexts, place = np.unique(joined["contexts"], return_inverse=True)
        spread = contexts & _ONE == 1
        followed = np.repeat(place, joined["sizes"]).astype(np.uint64) << np.uint64(32) | joined["keys"]
        keys, first, inverse = np.unique(followed, return_index=True, return_inverse=True)
        n, group = np.bincount(inverse, joined["counts"], len(keys)), (keys >> np.uint64(32)).astype(np.int64)
        often = np.bincount(group, n, len(contexts))
        often[place[spread[place]]] = joined["totals"]
        seen = often[group]
        weight, bits = weight_of_suffix(seen), joined["bits"][first] / 8
        some = n > 0
        gain = np.zeros(len(keys))
        gain[some] = n[some] * (np.log2((n[some] - 1 + weight[some] * 2 ** -bits[some]) / (seen[some] - 1 + weight[some])) + bits[some])
        gains = np.bincount(group, gain, len(contexts))
        kept = (gains >= LEAST_GAIN) | spread
        told = np.where(kept[group], 2 * n, 2 * n + 1).astype(np.uint32)[inverse]
        parts = np.split(told, np.cumsum([len(k) // 4 for k in questions["keys"].to_pylist()])[:-1])
        told_all = pa.table({"asker": questions["asker"], "depth": pa.array(np.full(len(parts), depth), pa.int32()), "bucket": questions["bucket"],
                             "counts": pa.array([by_place(part) for part in parts], pa.binary())})
        if not spread.any():
            return told_all
        bucket = questions["bucket"][0].as_py()
        saved = contexts[spread].tobytes() + gains[spread].tobytes()
        return pa.concat_tables([told_all, pa.table([[-1 - bucket], [-depth], [bucket], [saved]], schema=told_all.schema)])

    return count


def with_dropped(replies: DataFrame, depth: int) -> DataFrame:
    """Add the spread contexts of this depth that save too little over all buckets.

    They are few: at most one for every ``SPREAD`` tokens is spread, and one seen so often is nearly always kept.
    """

    def saved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.filter(pc.equal(batch["depth"], -depth))["counts"].to_pylist():
                half = len(packed) // 2
                yield pa.RecordBatch.from_pydict({"context": np.frombuffer(packed[:half], np.int64), "gain": np.frombuffer(packed[half:], float)})

    gains = replies.mapInArrow(saved, "context long, gain double").groupBy("context").agg(F.sum("gain").alias("gain"))
    return replies.crossJoin(F.broadcast(gains.where(F.col("gain") < LEAST_GAIN).agg(F.collect_list("context").alias("dropped"))))


def count_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of each shard, by bucket, with their number in training texts."""
    for table in shards(batches, TEXT_BYTES):
        words = Words(texts(table["text"]), LOWER)
        if not len(words):
            continue
        keys, inverse = np.unique(words.hashes(), return_inverse=True)
        counts = np.bincount(inverse, np.array(table["trains"], bool)[words.text], len(keys)).astype(np.int64)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array([int(bucket[p[0]]) for p in parts], pa.int32()),
                "keys": pa.array([by_place(keys[p]) for p in parts], pa.binary()),
                "counts": pa.array([by_place(counts[p]) for p in parts], pa.binary()),
            }
        )


def merge_words(table: pa.Table) -> pa.Table:
    """One bucket's words from all shards."""
    keys, inverse = np.unique(from_places(table["keys"].to_pylist(), np.uint64), return_inverse=True)
    counts = np.bincount(inverse, from_places(table["counts"].to_pylist(), np.int64), len(keys)).astype(np.int64)
    return pa.table({"bucket": table["bucket"][:1], "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})


def totals(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.frombuffer(c, np.int64) for c in batch["counts"].to_pylist()]
        sums = {"n": [c.sum() for c in counts], "kinds": [(c > 0).sum() for c in counts], "once": [(c == 1).sum() for c in counts], "rare": [c[c < least].sum() for c in counts]}
        yield pa.RecordBatch.from_pydict({k: pa.array(map(int, v), pa.int64()) for k, v in sums.items()})


def corpus_totals(vocabulary: DataFrame, ends: int, buckets: int, least: int, spread: int) -> Corpus:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return totals(batches, least)

    sums = vocabulary.mapInArrow(add, "n long, kinds long, once long, rare long").agg(*map(F.sum, ("n", "kinds", "once", "rare"))).first()
    n, kinds, once, rare = (x or 0 for x in sums)
    new = (once + 1) / (n + ends + once + 2)
    return Corpus(buckets, n + ends, ends, kinds + (ends > 0), rare, new, new + rare * (1 - new) / max(n + ends, 1), least, spread)


def score_texts(docs: DataFrame, least: int = LEAST, spread: int = SPREAD) -> DataFrame:
    """Score every text with a model of those rows of ``docs`` that train it.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  Tokens are the words
    between ASCII white space, A-Z in lower case, and one end.  Returns, for each
    input row, ``doc_id, held_out, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts
    with one added to each) and ``score`` (log10 probability by the suffix tree;
    a word that is new to it counts as one of all new words).
    ``doc_id`` is a long.  Words and contexts with fewer than ``least``
    occurrences in training are unknown to the tree.  ``spread`` only says from
    where on a context's counts are shared out; scores don't depend on it.

    Null and empty texts consist of their end; without training rows every
    token is new.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    chunked, buckets = in_chunks(docs, TEXT_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_words(batches, buckets)

    shard_words = docs.select("text", (~F.col("held_out")).alias("trains")).mapInArrow(count, _VOCABULARY)
    vocabulary = checkpointed(shard_words.groupBy("bucket").applyInArrow(merge_words, _VOCABULARY))
    corpus = corpus_totals(vocabulary, docs.where("not held_out").count(), buckets, least, spread)

    def ask_words(key: tuple, table: pa.Table) -> pa.Table:
        return Keys(Words(texts(table["text"]), LOWER).hashes(), buckets).questions(key[0].as_py())

    def count_asked(questions: pa.Table, words: pa.Table) -> pa.Table:
        keys, counts = np.frombuffer(words["keys"][0].as_py(), np.uint64), np.frombuffer(words["counts"][0].as_py(), np.int64)
        found = [by_place(counts[np.searchsorted(keys, np.frombuffer(asked, np.uint64))]) for asked in questions["keys"].to_pylist()]
        return pa.table({"asker": questions["asker"], "depth": pa.array(np.zeros(len(found)), pa.int32()), "bucket": questions["bucket"], "counts": pa.array(found, pa.binary())})

    def read(table: pa.Table, replies: pa.Table, depth: int) -> Tokens:
        tokens = Tokens(table, replies, corpus)
        for _ in range(depth):
            tokens.deepen()
            tokens.learn()
        return tokens

    def ask_sequences(depth: int) -> Callable:
        def ask(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
            tokens = read(table, replies, depth - 1)
            tokens.deepen()
            return tokens.questions(key[0].as_py(), ~np.array(table["held_out"], bool))

        return ask

    def add_up(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, rows = read(table, replies, DEPTH), table.num_rows
        scored = tokens.symbol != _START
        add = lambda values: np.bincount(tokens.text[scored], values[scored], rows)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(np.bincount(tokens.text[scored], minlength=rows), pa.int64()),
                "n_known": pa.array(add(tokens.counts > 0).astype(np.int64), pa.int64()),
                "train_tokens": pa.array(np.full(rows, corpus.tokens), pa.int64()),
                "base_score": pa.array(add(np.log10((tokens.counts + 1) / (corpus.tokens + corpus.kinds + 1))), pa.float64()),
                "score": pa.array(add(np.log10(tokens.chance * tokens.share)), pa.float64()),
            }
        )

    # All answers are dealt alike, so each set of them is shuffled once however often it is read.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_chunk = chunked.groupBy(CHUNK)
    replies = by_chunk.applyInArrow(ask_words, QUESTION).groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(count_asked, _REPLY).repartition(partitions, "asker")
    replies = replies.withColumn("dropped", F.array().cast("array<long>"))
    for depth in range(1, DEPTH + 1):
        asked = by_chunk.cogroup(replies.groupBy("asker")).applyInArrow(ask_sequences(depth), _SEQUENCES)
        counted = asked.groupBy("bucket").applyInArrow(count_sequences(depth), _REPLY).repartition(partitions, "asker")
        replies = replies.union(with_dropped(counted, depth))
    return by_chunk.cogroup(replies.groupBy("asker")).applyInArrow(add_up, RESULT)
