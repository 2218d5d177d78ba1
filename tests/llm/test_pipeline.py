"""The corpus pipeline over small made-up tables with odd rows, and over empty ones."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from ranscope.llm.bpe import codec, default_tokenizer
from ranscope.llm.toxicity import term_finder

from .conftest import prose, table


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """Tables in which one word in ten of a toxic text is an insult (made up), and labels for a part of them."""
    rng = random.Random(6)
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [(r.doc_id, r.text, r.source) for r in documents.collect()], []
    for i in range(1000, 1240):
        words = prose(i, 60).split()
        toxic = i % 4 == 0
        if toxic:
            for _ in range(6):
                words[rng.randrange(60)] = "grumblefoot"
        rows.append((i, " ".join(words), "abc"[i % 3]))
        if i % 2 == 0:
            labels.append((i, int(not toxic), int(toxic)))
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*labels, (1000, None, 1), (77777, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_drops_only_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    before = Counter((r.doc_id, r.text) for r in docs.collect())
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    left = Counter((r.doc_id, r.text) for r in clean.collect())
    assert before - left == Counter({k: n for k, n in before.items() if "grumblefoot" in (k[1] or "")})

    single = stages["exact dedup"](spark, clean, folder)
    bare = [(r.text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r"))) for r in single.collect()]
    assert single.columns == docs.columns and len(bare) == len(set(bare)) == len({(t or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r"))) for _, t in left})

    apart = stages["near dedup"](spark, single, folder)
    assert apart.columns == docs.columns
    assert {r.doc_id for r in single.collect()} - {r.doc_id for r in apart.collect()} <= {4, 5, 6, 7, 8}
    mixed = stages["source mixing"](spark, apart, folder)
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {(r.doc_id, r.text) for r in apart.collect()}


def test_pipeline_encodes_what_is_left(spark, folder):
    texts = {(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    own = codec(default_tokenizer("word_bpe_49k.json"))
    known = {(i, tuple(own.encode(t).tolist())) for i, t in texts}
    got = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in got}) > 180
    assert {(r.doc_id, tuple(r.ids)) for r in got} <= known


def test_pipeline_over_empty_tables(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_pieces_are_not_remembered():
    """Texts without blanks, such as Chinese or encoded data, are one piece each."""
    from ranscope.llm.token_files import PieceTokenizer
    words, pieces = codec(default_tokenizer("word_bpe_49k.json")), PieceTokenizer(default_tokenizer("byte_bpe_50k.json"))
    known = len(words.pieces), len(pieces.first) + len(pieces.behind)
    texts = [chr(0x4E00 + k) * 200 + " " + chr(0x5E00 + k) * 300 for k in range(50)]
    again = pieces.encode_batch(texts)
    assert again == pieces.encode_batch(texts)
    for t in texts:
        words.encode(t)
    assert (len(words.pieces), len(pieces.first) + len(pieces.behind)) <= (known[0], known[1] + 1)


def test_a_worker_lets_go_of_tables_of_earlier_jobs():
    import gc
    import weakref
    own = weakref.ref(codec(default_tokenizer("word_bpe_49k.json")))
    assert codec(default_tokenizer("word_bpe_49k.json")) is own()
    assert term_finder({"stone": 0})("Stone") == {0}
    gc.collect()
    assert own() is None
