"""Naming a text's language by its nearest centroid.

A text becomes a normalised TF-IDF vector of hashed byte n-grams.  The texts of
each language are clustered, so that one language can have several centroids;
a new text gets the language of the centroid at the smallest cosine distance,
and is rejected if even that one is further away than nearly all texts of the
language that are as long.  Short texts share few n-grams with any centroid, so
the limit depends on length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from riskweave.llm.words import LOWER, send, shards, text_test, texts

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
SLOTS = 4096
#: Lengths (bytes of letters and single blanks) for which limits are learned.
LENGTHS = 2 ** np.arange(4, 15)

#: Digits and ASCII punctuation say little about a language: they become spaces.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in LOWER)


def letters(text: bytes) -> bytes:
    """Words in lower case, so that a text in capitals keeps its language."""
    return b" ".join(text.decode("utf-8", "replace").lower().encode().translate(_LETTERS).split())


def grams(texts: list[bytes]) -> np.ndarray:
    """One row of n-gram counts for each text."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(b" " + letters(text) + b" ", np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for size in range(1, max(GRAMS) + 1):
            code = code[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :] + np.uint32(1)
            if size in GRAMS and len(code):
                slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
                out[row] += np.bincount(slot, minlength=SLOTS)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    return unit(np.log1p(grams(texts)) * idf)


def has_letter(text: bytes) -> bool:
    kept = text.translate(_LETTERS)
    return not kept.isspace() and bool(kept) and (
        any(97 <= c < 123 for c in kept[:200]) or any(c.isalpha() for c in kept.decode("utf-8", "replace"))
    )


def gram_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each n-gram, summed over a task's rows; slot -1 counts the texts."""
    total, count = np.zeros(SLOTS, np.int64), 0
    for table in shards(batches):
        counts = grams(texts(table["text"]))
        total += np.count_nonzero(counts, axis=0)
        count += len(counts)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(np.arange(-1, SLOTS), pa.int32()), "n": pa.array([count, *total.tolist()], pa.int64())})


def k_means(rows: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, from rows spread over all of them."""
    centres = rows[np.linspace(0, len(rows) - 1, min(clusters, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


def least_cosines(sample: list[bytes], rows: np.ndarray, idf: np.ndarray, clusters: int, reject: float, folds: int = 5) -> np.ndarray:
    """For each of ``LENGTHS``, the cosine that all but a share ``reject`` of the sample's texts reach when cut to it.

    Texts are compared with centroids fitted without them.  Lengths that fewer
    than ``1 / reject`` texts have get the limit of the next shorter one, or NaN.
    """
    sample, fold = [letters(text) for text in sample], np.arange(len(sample)) % folds
    centres = [k_means(rows[fold != k], clusters) for k in range(folds)] if len(sample) * reject >= 1 else []
    limits = np.full(len(LENGTHS), np.nan)
    for i, length in enumerate(LENGTHS.tolist()):
        near = [(vectors(cut, idf) @ centre.T).max(axis=1) for k, centre in enumerate(centres) if (cut := [t[:length] for t in sample[k::folds] if len(t) >= length])]
        if sum(map(len, near)) * reject >= 1:
            limits[i] = np.quantile(np.concatenate(near), reject)
        elif i:
            limits[i] = limits[i - 1]
    return limits


def cluster(table: pa.Table, idf: np.ndarray, clusters: int, reject: float) -> pa.Table:
    """Centroids of one language's sample, each with the language's limits."""
    sample = sorted(texts(table["text"]))
    rows = vectors(sample, idf)
    centres, limits = k_means(rows, clusters), least_cosines(sample, rows, idf, clusters, reject)
    return pa.table(
        {
            "lang": pa.array([table["lang"][0].as_py()] * len(centres), pa.string()),
            "centre": pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary()),
            "limits": pa.array([limits.tobytes()] * len(centres), pa.binary()),
        }
    )


class LanguageModel:
    """Centroids of each language; ``limits`` has the least cosine to each that names a language, by ``LENGTHS``."""

    def __init__(self, langs: list[str], centres: np.ndarray, idf: np.ndarray, limits: np.ndarray):
        self.langs, self.centres, self.idf = langs, centres, idf
        # Languages with too few texts for a limit of their own get the lowest of the others.
        self.limits = np.where(np.isnan(limits), np.min(limits, axis=0, initial=1, where=~np.isnan(limits)), limits) if not np.isnan(limits).all() else np.zeros(limits.shape)

    def least(self, rows: list[bytes], best: np.ndarray) -> np.ndarray:
        """The limit for each text at its length, between those learned for the lengths around it."""
        place = np.interp(np.log2([max(len(letters(row)), 1) for row in rows]), np.log2(LENGTHS), np.arange(len(LENGTHS)))
        low = np.minimum(place.astype(int), len(LENGTHS) - 2)
        return self.limits[best, low] * (low + 1 - place) + self.limits[best, low + 1] * (place - low)

    def judge(self, rows: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and whether it is rejected."""
        lang, score, least = [UNDETERMINED] * len(rows), np.zeros(len(rows)), np.zeros(len(rows))
        if self.langs and rows:
            near = vectors(rows, self.idf) @ self.centres.T
            best = np.argmax(near, axis=1)
            named = [has_letter(row) for row in rows]
            lang = [self.langs[k] if n else UNDETERMINED for k, n in zip(best.tolist(), named)]
            score = np.where(named, np.clip(near.max(axis=1), 0, 1), 0.0)
            least = self.least(rows, best)
        return lang, score, (score < least) | np.array([x == UNDETERMINED for x in lang], bool)

    def label(self, batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            judged = self.judge(texts(table["text"]))
            for name, values, kind in zip(names, judged, (pa.string(), pa.float64(), pa.bool_())):
                table = table.append_column(name, pa.array(values, kind))
            yield from send(table)


def fit_languages(labelled: DataFrame, sample: int = 1000, clusters: int = 4, reject: float = 0.01) -> LanguageModel:
    """Learn centroids from ``labelled`` (``text``, ``lang``).

    N-gram frequencies cover all rows; the clusters are fitted on about
    ``sample`` texts of each language, picked by a hash of the text.  A text
    is rejected if it is further from its language than all but a share
    ``reject`` of the language's own texts of that length; if no language has
    ``1 / reject`` texts to learn this from, only texts without a letter are.
    Rows without a text or a language are left out.  Without any rows the model
    rejects every text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = labelled.select("text").mapInArrow(gram_frequency, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(SLOTS + 1)
    for row in counted:
        frequency[row.slot] = row.n
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.05).astype(np.float32)
    shares = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # The model itself holds every language, so the table of their shares is no larger matter.
    picked = labelled.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")

    def of_language(table: pa.Table) -> pa.Table:
        return cluster(table, idf, clusters, reject)

    found = picked.groupBy("lang").applyInArrow(of_language, "lang string, centre binary, limits binary").collect()
    found.sort()
    centres = np.stack([np.frombuffer(row.centre, np.float32) for row in found]) if found else np.empty((0, SLOTS), np.float32)
    return LanguageModel([row.lang for row in found], centres, idf, np.array([np.frombuffer(row.limits) for row in found]))


def label_languages(docs: DataFrame, model: LanguageModel, names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add each row's predicted language, its cosine similarity (0 to 1) and whether it is rejected.

    Only ``text`` is looked at.  A null text, or one without a letter, is
    ``und`` with score 0 and rejected.  ``names`` are the new columns' names;
    columns of ``docs`` that have one of them already are replaced.
    """
    docs = docs.drop(*names)
    kinds = (StringType(), DoubleType(), BooleanType())
    schema = StructType([*docs.schema.fields, *(StructField(n, k) for n, k in zip(names, kinds))])
    return docs.mapInArrow(partial(model.label, names=list(names)), schema)


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text ``label_languages`` would not reject, with all their columns."""
    return docs.where(text_test(lambda table: ~model.judge(texts(table["text"]))[2])("text"))
