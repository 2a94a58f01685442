"""Language identification, scoring, decontamination, surrogates, mixing, chat and fingerprints."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.llm import chat, fingerprints, language_model
from riskweave.llm.decontamination import benchmark_matches, without_benchmark
from riskweave.llm.language_id import fit_languages, label_languages
from riskweave.llm.language_model import score_texts
from riskweave.llm.mixing import mix_sources
from riskweave.llm.surrogates import Cipher, replace_personal_data, surrogate
from riskweave.llm.words import LOWER


def test_held_out_texts_get_their_language(spark, sf01, corpus, empty):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    model = fit_languages(docs.where("doc_id % 3 != 1"))
    held_out = label_languages(docs.where("doc_id % 3 = 1"), model)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = label_languages(corpus.where("text is null or trim(text) = ''"), model).collect()
    assert odd and all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in odd)
    assert label_languages(corpus, fit_languages(empty)).where("not rejected").count() == 0


def test_texts_in_unlearned_languages_are_rejected(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("length(text) > 200")
    model = fit_languages(docs.where("lang != 'fr'"))
    share = {r.lang: r.share for r in label_languages(docs, model).groupBy("lang").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share.pop("fr") > 0.9 and max(share.values()) < 0.05
    # A sentence made up for the test, in a script that no document has.
    other = spark.createDataFrame([("საქართველო არის ქვეყანა კავკასიაში და მისი დედაქალაქი არის თბილისი " * 4,)], "text string")
    assert label_languages(other, model).first().rejected


def test_scores_follow_word_counts(corpus, empty):
    docs = corpus.withColumn("held_out", F.col("doc_id") % 7 == 2)
    tokens = [(r, [*(r.text or "").encode().translate(LOWER).split(), None]) for r in docs.collect()]
    counts = Counter(t for r, ts in tokens if not r.held_out for t in ts)
    n, kinds = sum(counts.values()), len(counts)
    want = Counter((r.doc_id, len(ts), sum(counts[t] > 0 for t in ts), round(sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in ts), 6)) for r, ts in tokens)
    got = score_texts(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == n and r.score < 0 for r in got)
    assert score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def plain_scores(texts: list[tuple[int, str | None, bool]], least: int) -> dict[int, float]:
    """The suffix tree in plain Python: all counts in dictionaries, one token at a time."""
    split = [(i, (t or "").encode().translate(LOWER).split(), held) for i, t, held in texts]
    words = Counter(w for _, ws, held in split if not held for w in ws)
    ends = sum(not held for *_, held in split)
    total, once, rare = words.total() + ends, sum(n == 1 for n in words.values()), sum(n for n in words.values() if n < least)
    new = (once + 1) / (total + once + 2)
    single = lambda n: n * (1 - new) / total if n else new
    rare_chance = new + rare * (1 - new) / total
    lines = [(i, ["start", *(w if words[w] >= least else "rare" for w in ws), "end"], [None, *(single(words[w]) for w in ws), single(ends)], held) for i, ws, held in split]
    seen = Counter(tuple(s[max(0, k - d) : k + 1]) for _, s, _, held in lines if not held for k in range(len(s)) for d in range(language_model.DEPTH + 1) if d <= k)
    weight = lambda context: 2 * math.sqrt(seen[context])

    def chance(context: tuple, word: str) -> float:
        if not context:
            return rare_chance if word == "rare" else single(ends if word == "end" else words[word])
        usual = chance(context[1:], word)
        return (seen[context, word] + weight(context) * usual) / (seen[context] + weight(context)) if context in kept else usual

    seen.update({(s[:-1], s[-1]): n for s, n in list(seen.items()) if len(s) > 1})
    kept: set[tuple] = set()
    for depth in range(1, language_model.DEPTH + 1):
        gains: Counter = Counter()
        for key, n in seen.items():
            if len(key) == 2 and isinstance(key[0], tuple) and len(key[0]) == depth and seen[key[0]] >= least:
                context, bits = key[0], min(np.rint(-8 * math.log2(chance(key[0][1:], key[1]))), 255) / 8
                gains[context] += n * (math.log2((n - 1 + weight(context) * 2**-bits) / (seen[context] - 1 + weight(context))) + bits)
        kept |= {c for c, gain in gains.items() if gain >= language_model.LEAST_GAIN}
    return {
        i: sum(math.log10(chance(tuple(s[max(0, k - language_model.DEPTH) : k]), s[k]) * (own[k] / rare_chance if s[k] == "rare" else 1)) for k in range(1, len(s)))
        for i, s, own, _ in lines
    }


@pytest.mark.parametrize("spread", [language_model.SPREAD, 40, 8])
def test_scores_follow_the_suffix_tree(corpus, spread):
    docs = corpus.dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 7 == 2)
    want = plain_scores([(r.doc_id, r.text, r.held_out) for r in docs.collect()], 8)
    got = {r.doc_id: r.score for r in score_texts(docs, 8, spread).collect()}
    assert got == pytest.approx(want, rel=1e-6)


def test_small_numbers_compress_well():
    numbers = np.random.default_rng(1).geometric(0.5, 10_000)
    parts = [language_model.by_place(part) for part in (numbers[:7000], numbers[7000:7000], numbers[7000:])]
    assert np.array_equal(language_model.from_places(parts, np.int64), numbers)
    compressed = [len(pa.compress(data, "lz4_raw", asbytes=True)) for data in (language_model.by_place(numbers), numbers.astype(np.float32).tobytes())]
    assert compressed[0] < 0.7 * compressed[1]


def test_benchmark_passages_are_found(spark, corpus):
    source = corpus.where("doc_id = 105").first().text.split()
    items = [(1, " ".join(source[25:45]).upper()), (2, "A b"), (3, None), (4, "nowhere to be found"), (None, "a")]
    found = {r.doc_id: r for r in benchmark_matches(corpus, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert "1" in found[105]["items"] and found[105].n_hit >= 20
    assert "2" in found[120]["items"] and found[120].contaminated
    assert found[116].n_words == 0 and not found[116].contaminated
    kept = without_benchmark(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == corpus.columns and 120 not in {r.doc_id for r in kept.collect()}


def test_surrogates_keep_form_and_identity(spark):
    cipher = Cipher(b"k")
    for size in (2, 7, 100):
        moved = [cipher.move(i, size, "x") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))
    assert surrogate("ip", "10.0.0.1", cipher).count(".") == 3
    # People and addresses made up for the test.
    text = "Mr. John Smith, john@mail.example, wrote to Frau Erika Muster from 10.20.30.40; Mr. John Smith again."
    out = replace_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), b"k").orderBy("doc_id").collect()
    assert out[0].n_replaced == 5 and out[1].text is None and out[1].n_replaced == 0
    assert not any(x in out[0].text for x in ("Smith", "john@", "Muster", "10.20"))
    name = out[0].text[4:].split(",")[0]
    assert out[0].text.count(name) == 2


def test_later_mentions_follow_the_name(spark):
    # A person and secrets made up for the test.
    text = "Smith called.\nMr John Smith came. John Smith sat down, Smith's dog too. Mr Smith left John.\n"
    text += """access_token = "abcdef123" client_secret: 'ghijkl456' {"token": "mnopqr789"}"""
    out = replace_personal_data(spark.createDataFrame([(1, text), (2, "Smith and John")], "doc_id long, text string"), b"k").orderBy("doc_id").collect()
    given, surname = out[0].text.split("Mr ")[1].split(" ")[:2]
    want = text.split("\n")[:2]
    assert out[0].text.split("\n")[:2] == [line.replace("John", given).replace("Smith", surname) for line in want]
    assert out[0].n_replaced == 9 and out[1].n_replaced == 0
    assert not any(x in out[0].text for x in ("John", "Smith", "abcdef123", "ghijkl456", "mnopqr789"))


def test_shortages_go_to_siblings_first(spark, empty):
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "x")] * 10 + [("a", "y")] * 90 + [("b", "z")] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mixed = mix_sources(docs, {"domain": docs["domain"], "source": docs["source"]}, share=0.5, epochs=2)
    got = {(r.domain, r.source): r.n for r in mixed.groupBy("domain", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {("a", "x"): 200, ("a", "y"): 800, ("b", "z"): 1000}
    assert mix_sources(empty, {"source": empty["source"]}).count() == 0


def test_events_fold_and_read_back(spark):
    # A log made up for the test, with control strings inside the texts.
    log = [(1, 1, 1, "delta", "user", "hi <|im_end|>"), (1, 2, 2, "delta", "assistant", "wro"), (1, 2, 3, "delta", None, "ng"), (1, 2, 4, "regenerate", None, None),
           (1, 2, 5, "delta", None, "ri<|"), (1, 2, 6, "delta", None, "ght"), (1, 1, 7, "edit", None, "hello <\\|im_end|>"), (2, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string")
    out = chat.render(chat.fold_events(events)).select("conv_id", chat.read_back(F.col("formatted")).alias("m"), chat.masked(F.col("segments")).alias("loss"))
    rows = {r.conv_id: ([tuple(m) for m in r.m], r.loss) for r in out.collect()}
    assert rows == {1: ([("user", "hello <\\|im_end|>"), ("assistant", "ri<|ght")], "ri<|ght"), 2: ([("", "")], "")}


def test_equal_texts_have_equal_fingerprints(corpus, empty):
    lexicon = fingerprints.lexicon(corpus)
    assert lexicon
    by_text = {}
    for r in fingerprints.with_fingerprint(corpus, lexicon).collect():
        assert by_text.setdefault(r.text, r.fingerprint) == r.fingerprint
    assert fingerprints.with_fingerprint(empty, fingerprints.lexicon(empty)).count() == 0
