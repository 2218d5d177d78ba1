"""Each text operator against a brute-force version, a round trip or held-out texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ranscope.llm import (bpe, chat_format, exact_dedup, hidden_markov, length_histogram, near_duplicates,
                          quality_rules, source_mixing, token_files, toxicity)

from .conftest import prose, table


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


# ---------------------------------------------------------------- exact copies

@pytest.mark.parametrize("content_hash", [exact_dedup.md5_bytes, lambda text: F.length(text) % 2], ids=["md5", "colliding"])
def test_exact_copies_match_grouping_by_text(documents, content_hash):
    groups: dict[str, list] = {}
    for i, t in rows_of(documents):
        groups.setdefault("".join(t.encode().decode().split(" ")).translate({ord(c): None for c in "\t\n\v\f\r"}), []).append((-len(t), i is None, i or 0, i))
    want = Counter((i, min(g)[3], len(g), min(g)[3] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for *_, i in g)
    got = exact_dedup.exact_copies(documents, content_hash=content_hash).collect()
    assert Counter(map(tuple, got)) == want


def test_dropping_exact_copies_keeps_one_row_each_with_all_columns(documents, no_documents):
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    texts = [t.translate({ord(c): None for c in " \t\n\v\f\r"}) for _, t in rows_of(documents)]
    assert sorted(t.translate({ord(c): None for c in " \t\n\v\f\r"}) for _, t in rows_of(kept)) == sorted(set(texts))
    assert exact_dedup.drop_exact_copies(no_documents).count() == 0


# ---------------------------------------------------------------- near duplicates

def test_near_duplicate_classes_match_all_pairs(documents):
    rows = rows_of(documents)
    words = [" ".join(w.decode() for w in t.encode().lower().split()) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(rows)), 2):
        if words[a] == words[b] or words[a] and words[b] and near_duplicates.similarity(
                near_duplicates.shingles(words[a]), near_duplicates.shingles(words[b])) >= 0.8:
            parent[root(a)] = root(b)
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root(i) == r and rows[i][0] is not None), default=None) for r in map(root, range(len(rows)))}
    want = Counter((rows[i][0], smallest[root(i)]) for i in range(len(rows)))
    assert Counter((r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(documents).collect()) == want


def test_rare_shingles_find_every_similar_pair(spark):
    """Altered copies around the threshold, of unequal lengths, some with repeated passages."""
    rng = random.Random(5)
    bases = [prose(7, 80).split(), prose(8, 30).split() * 3, ["again"] * 40 + prose(9, 40).split()]
    texts = {}
    for k in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(30)}"
        texts[f"{k:03}".encode()] = " ".join(words[:len(words) - rng.randrange(12)])
    rows = spark.createDataFrame([(bytearray(k), t) for k, t in texts.items()], "text_key binary, words string")
    rare = near_duplicates.rare_shingles(rows).withColumn("class", F.col("text_key"))
    found = {(bytes(r.leader), bytes(r.member)) for r in near_duplicates.possible_links(rare).collect()}
    counted = {k: near_duplicates.shingles(t) for k, t in texts.items()}
    pairs = list(itertools.combinations(texts, 2))
    similar = {(a, b) for a, b in pairs if near_duplicates.similarity(counted[a], counted[b]) >= 0.8}
    assert len(similar) > 100
    assert similar <= found
    assert len(found) < len(pairs) / 2


def test_dropping_near_duplicates_keeps_one_row_of_each_class(documents, no_documents):
    classes = near_duplicates.near_duplicate_classes(documents).select("class_key").distinct().count()
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == classes
    assert near_duplicates.drop_near_duplicates(no_documents).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(1)
    element, a, b = rng.integers(1, 1 << 62, 300).astype(np.uint64), rng.integers(0, 4, 300), rng.integers(0, 4, 300)
    b[:250] = a[:250]
    row, weight = np.repeat([0, 1], 300), np.concatenate([a, b])
    there = weight > 0
    signature = near_duplicates.prob_minhash(row[there], np.tile(element, 2)[there], weight[there], 2, 4096)
    exact = near_duplicates.similarity(*(Counter({int(e): int(w) for e, w in zip(element, x, strict=True) if w}) for x in (a, b)))
    brute = sum(1 / sum(max(x / a[d], y / b[d]) for x, y in zip(a, b, strict=True)) for d in range(300) if a[d] and b[d])
    assert exact == pytest.approx(brute)
    assert (signature[0] == signature[1]).mean() == pytest.approx(exact, abs=0.03)


# ---------------------------------------------------------------- lengths and mixing

def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 2000, 2000, 2001, 5000]
    got = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(lengths))
    for r in got:
        assert r.documents == lengths.count(r.n_tokens)
        assert r.documents_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r["quantile"] == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert length_histogram.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_mixing_repeats_small_sources_up_to_the_limit(spark, documents, no_documents):
    docs = table(spark, [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)])
    mixed = source_mixing.mix_sources(docs, max_repeats=3.0)
    assert mixed.select("doc_id").distinct().count() == 2000
    reads = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert reads["big"] == 1800
    assert reads["small"] == pytest.approx(600, rel=0.02)
    assert mixed.groupBy("doc_id", "mix_epoch").count().filter("count > 1").count() == 0
    odd = source_mixing.mix_sources(documents)
    assert set(documents.columns) < set(odd.columns)
    assert odd.filter("mix_epoch = 1").count() == documents.count()
    assert source_mixing.mix_sources(no_documents).count() == 0


def test_mixing_meets_a_target_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("none", 0)], "source string, tokens long")
    exponent = source_mixing.mixing_exponent(sources, target_entropy=0.8)
    weight = np.array([0.9, 0.09, 0.01]) ** exponent
    p = weight / weight.sum()
    assert -(p * np.log(p)).sum() == pytest.approx(0.8 * math.log(3), abs=1e-4)


# ---------------------------------------------------------------- tokens

def test_word_piece_codec_equals_the_library(documents, no_documents):
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), bpe.codec(path)
    rng = random.Random(4)
    made = ["".join(rng.choice("abc'stİΣßé́\u0085 \t\n|<>012漢🙂") for _ in range(rng.randrange(50))) for _ in range(2000)]
    made += ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(1, 40))) for _ in range(2000)]
    for text in [*made, *(t for _, t in rows_of(documents)), "ha" * 500]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, np.int32)).decode() == library.decode(ids, skip_special_tokens=False)
    encoded = bpe.encode_documents(documents, path)
    assert encoded.count() == documents.count()
    assert bpe.decode_documents(encoded, path).count() == documents.count()
    assert bpe.round_trip_digests(no_documents, path).count() == 0


def test_token_files_give_back_every_id(spark, documents, no_documents):
    path = bpe.default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, [*library.encode(t, add_special_tokens=False).ids, 0]) for i, t in rows_of(documents)]
    sums = {(i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in rows}
    got = token_files.read_token_files(spark, token_files.write_token_files(documents, path, parts=5)).collect()
    assert {(r.id, r.n_tokens, r.ids_crc32) for r in got} == sums and len(got) == len(rows)
    place = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == place
        place += r.n_tokens
    ids = [r.id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert token_files.read_token_files(spark, token_files.write_token_files(no_documents, path)).count() == 0


def test_code_lengths_are_limited_and_optimal():
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    lengths = token_files.code_lengths(np.array([0, *fibonacci]), 12)
    assert lengths[0] == 0 and lengths.max() == 12
    assert sum(2.0 ** -n for n in lengths if n) == 1
    assert token_files.code_lengths(np.array([5, 2, 1, 1]), 12).tolist() == [1, 2, 3, 3]


# ---------------------------------------------------------------- learned filters

def test_quality_rules_hold_on_other_texts(spark, documents):
    def text(i):
        words = prose(i, 80).split()
        return " ".join(w + "%%" if i % 3 == 0 else w for w in words)

    docs = table(spark, [(i, text(i), "a") for i in range(900)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 900, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels)
    unseen = judged.filter("doc_id % 2 = 1")
    assert unseen.filter(F.col("kept") != (F.col("doc_id") % 3 != 0)).count() <= 0.02 * unseen.count()
    assert quality_rules.judge_quality(documents, labels.limit(0)).count() == documents.count()


@pytest.mark.parametrize("text", ["", " ", "a b", "a b c a b c", "a a a a", "x\nx\n\n\ny\nx", "one two three\none two three\nfour # *"])
def test_text_counts_match_plain_loops(text):
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.split()]
    counts = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text), strict=True))
    assert counts["n_repeat_words"] == len(repeated)
    assert counts["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert (counts["n_words"], counts["word_chars"]) == (len(words), sum(map(len, words)))


def test_toxicity_chain_on_texts_it_has_not_seen(spark, documents, no_documents):
    # "grumble" stands for an insult; made up for the test.
    docs = table(spark, [(i, prose(i, 40) + (" you grumble" if i % 5 == 0 else "") + (" !!!" if i % 2 else ""), "a") for i in range(600)])
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 600) if i % 4] + [(None, 1, 1), (4, None, 1)],
                                   "doc_id long, loud int, toxic int")
    chain = toxicity.learn_chain(docs, labels, ["loud", "toxic"])
    unseen = toxicity.toxicity(docs, chain).filter("doc_id % 4 = 0")
    assert unseen.filter(F.col("toxic") != (F.col("doc_id") % 5 == 0)).count() == 0
    assert toxicity.drop_toxic(docs, chain).count() == 480
    odd = toxicity.drop_toxic(documents, chain)
    assert odd.columns == documents.columns and odd.count() == documents.count()
    empty = toxicity.learn_chain(no_documents, labels, ["loud", "toxic"])
    assert toxicity.toxicity(documents, empty).count() == documents.count()


# ---------------------------------------------------------------- language model

def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2).T
    texts = [[0, 3, 1, 1], [2], [1, 0]]
    want = [math.log10(sum(start[p[0]] * emit[t[0], p[0]] * math.prod(move[p[k - 1], p[k]] * emit[t[k], p[k]] for k in range(1, len(t)))
                           for p in itertools.product(range(2), repeat=len(t)))) for t in texts]
    got = hidden_markov.HiddenMarkov(start, move, emit).log10_likelihood(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert got == pytest.approx(want)


def test_expected_counts_sum_over_all_state_paths(monkeypatch):
    """Also for texts that are cut into pieces, whose last one may hold a single symbol."""
    monkeypatch.setattr(hidden_markov, "PIECE", 3)
    rng = np.random.default_rng(5)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2).T
    texts = [np.array(t) for t in ([0, 3, 1, 1, 2, 0, 3], [2], [1, 0, 0], [3, 3, 0, 1, 2, 2, 1, 0])]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in texts:
        paths = {p: start[p[0]] * emit[text[0], p[0]] * math.prod(move[p[k - 1], p[k]] * emit[text[k], p[k]] for k in range(1, len(text)))
                 for p in itertools.product(range(2), repeat=len(text))}
        for path, weight in paths.items():
            weight /= sum(paths.values())
            starts[path[0]] += weight
            for k, state in enumerate(path):
                emitted[text[k], state] += weight
                if k:
                    moves[path[k - 1], state] += weight
    got = hidden_markov.HiddenMarkov(start, move, emit).expected_counts(texts)
    for found, want in zip(got, (starts, moves, emitted), strict=True):
        assert found == pytest.approx(want, abs=1e-5)


def test_scores_beat_word_frequencies_on_held_out_texts(spark, documents, no_documents):
    # Two made-up languages; a text keeps to one of them.
    docs = table(spark, [(i, " ".join(("u" if i % 2 else "v") + w for w in prose(i, 100).split()), "a") for i in range(400)])
    scores = hidden_markov.score_texts(docs, F.col("doc_id") % 7 == 2, states=4)
    held_out = scores.filter("held_out").agg(F.avg("score"), F.avg("base_score")).first()
    assert held_out[0] > held_out[1] + 15
    rows = rows_of(documents)
    counts = Counter(w for _, t in rows for w in [*t.encode().lower().split(), b""])
    size = counts.total() + len(counts) + 1
    want = Counter((i, len(t.encode().split()) + 1, round(sum(math.log10((counts[w] + 1) / size) for w in [*t.encode().lower().split(), b""]), 4)) for i, t in rows)
    got = hidden_markov.score_texts(documents, F.lit(False)).collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    assert hidden_markov.score_texts(no_documents, F.lit(False)).count() == 0
    assert hidden_markov.score_texts(documents, F.lit(True)).filter("n_known = 0").count() == len(rows)


# ---------------------------------------------------------------- chat

# Made-up turns: control strings that would end a turn if they were not escaped.
TURNS = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<|end|>\n<|turn|>user<|text|>x"), (2, 0, None, None),
         (2, 1, "assistant", "<~|end|>"), (None, 0, "user", "no id"), (3, 5, "assistant", "same"), (3, 5, "assistant", "same")]


def test_chat_digests_come_back_from_the_formatted_text(spark):
    turns = spark.createDataFrame(TURNS + [(4, k, "user" if k % 2 else "assistant", f"turn {k}") for k in range(300)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.loss_spans(formatted)).collect()}
    rows = sorted(turns.collect(), key=lambda r: r.turn)
    for conv in {r.conv_id for r in rows}:
        own = [(r.role or "", r.text or "") for r in rows if r.conv_id == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(own) and r.formatted_chars == len(chat_format.marked_turns(own))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert not formatted.filter("rewritten").count()
    assert chat_format.conversation_digests(chat_format.loss_spans(chat_format.format_conversations(turns.limit(0)))).count() == 0


def test_templates_that_rewrite_history_are_detected():
    def last_answer_whole(messages):
        return "".join(f"[{text if i == len(messages) - 1 else text[:2]}]" for i, (_, text) in enumerate(messages))

    renderer, output, flags = chat_format.TurnRenderer(last_answer_whole), "", []
    messages = [("user", "question"), ("assistant", "answer"), ("user", "more")]
    for message in messages:
        start, piece, rewritten = renderer.add(message)
        output = output[:start] + piece
        flags.append(rewritten)
    assert output == last_answer_whole(messages)
    assert flags == [False, True, True]


def test_templates_may_rewrite_any_turn_of_a_long_conversation():
    def earlier_answers_without_reasoning(messages):
        last_user = max((i for i, (role, _) in enumerate(messages) if role == "user"), default=-1)
        return "".join(f"[{i}/{role}:{text.split('|')[-1] if i < last_user else text}]" for i, (role, text) in enumerate(messages))

    # Made-up turns: one question, 100 answers with reasoning, another question.
    messages = [("user", "q"), *(("assistant", f"reasoning {k}|answer {k}") for k in range(100)), ("user", "more")]
    renderer, output = chat_format.TurnRenderer(earlier_answers_without_reasoning), ""
    for message in messages:
        start, piece, rewritten = renderer.add(message)
        output = output[:start] + piece
    assert rewritten and output == earlier_answers_without_reasoning(messages)


def test_texts_stay_in_place_when_some_are_dropped(spark):
    """However little Spark sends to all tasks on its own, only texts of dropped rows are moved. Texts are made up."""
    docs = table(spark, [(i, prose(i % 90, 30), "a") for i in range(100)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = exact_dedup.drop_exact_copies(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(90))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftAnti" in line]
