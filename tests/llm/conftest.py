"""Small document tables, made up for the tests, with the odd rows every text operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, id string, block int"
WORDS = "the of and river stone light under water old new house road green field over small great bridge winter sound".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def table(spark, rows):
    """Documents from (id, text, source); the last three columns are extra ones whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "w", "x", 7) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark):
    """Null and empty texts, a null id, repeated rows, repeated ids, copies, near copies and one long text."""
    base, long = prose(1, 200).split(), prose(2, 6000)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150)]
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, " ".join(base), "a"), (5, "\n".join(base), "b"),
            (6, near[0], "b"), (7, near[1], "a"), (8, near[2], None), (9, long, "c"), (9, long, "c"), (10, "one", "c"),
            (10, "two words", "c"), (None, "no id", "a"), (11, "<|endoftext|> <|startoftext|>x É́ß   Σ", "a"),
            *[(20 + k, prose(100 + k, 60), "abc"[k % 3]) for k in range(30)]]
    return table(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
