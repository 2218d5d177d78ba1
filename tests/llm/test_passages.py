"""Repeated passages against a scan of all windows in order."""

from __future__ import annotations

import random

from ranscope.llm import passages

from .conftest import prose, table


def plain_cut(rows, window=passages.WINDOW):
    """Words kept of (id, text) rows; equal rows count as one document."""
    seen, kept = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        gone = set()
        for j in range(len(words) - window + 1):
            this = tuple(words[j:j + window])
            if this in seen:
                gone.update(range(j, j + window))
            seen.add(this)
        kept[i, text] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    return kept


def test_cut_texts_equal_a_scan_of_all_windows(spark, documents, no_documents):
    rng = random.Random(3)
    shared = [prose(50 + k, n).split() for k, n in enumerate((19, 20, 21, 33, 70, 400))]
    rows = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    for i in range(100, 220):
        words = prose(i, rng.randrange(5, 80)).split()
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            begin = rng.randrange(max(1, len(passage) - 20))
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[begin:begin + rng.choice((20, 25, 400))]
        rows.append((i, "  ".join(words), "a"))
    # Texts that repeat themselves at short and long distances.
    rows += [(300, "a " * 60, "a"), (301, "x " + "a b " * 30, "a"), (302, " ".join(["one two three four five six seven"] * 9), "a"),
             (303, "a " * 20, "b"), (304, prose(9, 100) + " " + prose(9, 100), "b"), (305, " a b " * 12, "b")]
    want = plain_cut([(i, t or "") for i, t, _ in rows])
    by_id = {i: v for (i, _), v in want.items()}
    got = passages.cut_repeats(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert sum(r.n_removed > 0 for r in got) > 60
    for r in got:
        if r.doc_id != 10:
            assert (r.n_words, r.n_removed, r.text) == by_id[r.doc_id], r.doc_id
    assert passages.cut_repeats(no_documents).count() == 0


def test_a_hot_passage_is_matched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(passages, "SLICE", 50)
    monkeypatch.setattr(passages, "SHARD", 2)
    common = prose(1, 60)
    rows = [(i, f"{prose(1000 + i, 12)} {common} {prose(5000 + i, 12)}", "a") for i in range(300)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.cut_repeats(table(spark, rows)).collect()}
    assert got == {i: v for (i, _), v in plain_cut([(i, t) for i, t, _ in rows]).items()}


def test_words_of_a_long_repeat_are_moved_once(spark, monkeypatch):
    moved, stream_past = [], passages.stream_past

    def counted(pieces, key):
        moved.append(sum(len(r.words.split()) for r in pieces.select("words").collect()))
        return stream_past(pieces, key)

    monkeypatch.setattr(passages, "stream_past", counted)
    common = prose(1, 2000)
    got = {r.doc_id: r.n_removed for r in passages.cut_repeats(table(spark, [(i, common, "a") for i in range(4)])).collect()}
    assert got == {0: 0, 1: 2000, 2: 2000, 3: 2000}
    assert moved[0] < 2 * 4 * 2000


def test_automaton_gives_the_longest_match_at_every_word():
    rng = random.Random(8)
    for _ in range(60):
        known = [[rng.choice("abc") for _ in range(rng.randrange(1, 14))] for _ in range(rng.randrange(1, 5))]
        automaton = passages.SuffixAutomaton()
        for words in known:
            automaton.add(words)
        parts = {tuple(w[i:j]) for w in known for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        text = [rng.choice("abcd") for _ in range(40)]
        want = [max((n for n in range(1, e + 2) if tuple(text[e + 1 - n:e + 1]) in parts), default=0) for e in range(len(text))]
        assert list(automaton.matches(text)) == want
