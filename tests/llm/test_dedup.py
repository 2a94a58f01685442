"""Deduplication against plain statements of the rules."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

from riskweave.llm import near_dedup
from riskweave.llm.line_dedup import EDITS, SHORTEST, without_repeated_lines
from riskweave.llm.near_dedup import near_duplicates, without_near_duplicates
from riskweave.llm.substring_dedup import repeated_passages
from riskweave.llm.words import LOWER


def test_repeated_windows_go(corpus, empty):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in corpus.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, w in rows:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages(corpus).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sum(x[2] for x in want) > 0
    assert sorted(map(tuple, got)) == sorted(want)
    assert repeated_passages(empty).count() == 0


def groups(rows):
    """Likeness of all pairs, and what it joins."""
    sets = []
    for r in rows:
        w = (r.text or "").encode().translate(LOWER).split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    return Counter((r.doc_id, len(sets[i]), least[root(i)], least[root(i)] == r.doc_id) for i, r in enumerate(rows))


def test_near_duplicates_form_groups(corpus, empty, monkeypatch):
    want = groups(corpus.collect())
    assert Counter(map(tuple, near_duplicates(corpus).collect())) == want
    # With every list a long one, whole blocks are compared instead of pairs.
    monkeypatch.setattr(near_dedup, "LONG", 1)
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    assert Counter(map(tuple, near_duplicates(corpus).collect())) == want
    assert near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(corpus):
    kept = without_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    ids = {doc for doc, _, _, stays in groups(corpus.collect()) if stays}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lines_close_to_an_earlier_one_go(spark, empty):
    # Lines made up for the test, some with typing errors on purpose.
    line = "the quick brown fox jumps over the lazy dog"
    lines = [line, "x" + line, line[:-2], line[3:], line.replace("o", "0"), "short", "short", "shore", " ", " ", line.replace("quick", "qick") + "é", line.upper()]
    docs = spark.createDataFrame([(i // 2, "\n".join(lines[i : i + 2]), 7) for i in range(0, len(lines), 2)] + [(90, None, 1), (91, "", 1)], "doc_id long, text string, line int")
    seen, want = [], {90: None, 91: ""}
    for i in range(0, len(lines), 2):
        stays = []
        for x in lines[i : i + 2]:
            if not x.strip() or all(x != y and (min(len(x), len(y)) < SHORTEST or distance(x, y) > EDITS) for y in seen):
                stays.append(x)
            seen.append(x)
        want[i // 2] = "\n".join(stays)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == want
    assert without_repeated_lines(empty).count() == 0


def test_unique_lines_stay_where_ids_are_missing_or_shared(spark):
    texts = [f"{name} is a line of its own in the corpus\n{name * 9} is another one" for name in ("apple", "birch", "cedar", "daisy", "elder", "fern")]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # One chunk holds them all.
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        docs = spark.createDataFrame([(None if i < 4 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
        assert sorted(r.text for r in without_repeated_lines(docs).collect()) == texts
        close = spark.createDataFrame([(None, texts[0]), (None, texts[0].replace("corpus", "korpus"))], "doc_id long, text string")
        assert sorted(len(r.text.split("\n")) for r in without_repeated_lines(close).collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
