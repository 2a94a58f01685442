"""Tables for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk string, bucket int, node long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: near and exact copies, shared passages, nulls, repeated rows and clashing column names."""
    dice = random.Random(7)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(1, 6))) for _ in range(400)]
    say = lambda n: [dice.choice(words) for _ in range(n)]
    passage, base = say(60), say(150)
    texts = [" ".join(say(dice.randint(1, 200))) for _ in range(60)]
    for i in range(40):
        copy = list(base)
        for _ in range(i // 4):
            copy[dice.randrange(len(copy))] = dice.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(say(20) + passage + say(dice.randint(0, 50))) for _ in range(10)]
    texts += ["\n".join([" ".join(passage[:12]), " ".join(say(9)), "x", ""]) for _ in range(6)]
    texts += [None, "", "  \n\t ", "a", "A b", " ".join(["same"] * 90), texts[0], texts[0].upper(), "é" * 3000]
    rows = [(i, t, "en", "s", None, "c", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[70]], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
