"""The Merkle manifest against a tree built level by level, and its addresses against a recursive layout."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranscope.llm import merkle

from .conftest import table


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def test_addresses_follow_the_recursive_layout():
    def layout(depth, index, levels):
        """Nodes of a subtree in stored order."""
        if levels == 1:
            return [(depth, index)]
        upper = levels // 2
        below = range(index * 8 ** upper, (index + 1) * 8 ** upper)
        return layout(depth, index, upper) + [n for i in below for n in layout(depth + upper, i, levels - upper)]

    stored = layout(0, 0, merkle.HEIGHT + 1)
    assert len(stored) == merkle.subtree_size(merkle.HEIGHT + 1)
    for depth in range(merkle.HEIGHT + 1):
        assert [stored[a] for a in merkle.addresses(depth)] == [(depth, i) for i in range(8 ** depth)]


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 4096])
def test_proofs_of_a_block_lead_to_its_root(size):
    leaves = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(size)), np.uint8).reshape(-1, 32)
    nodes, depth = merkle.build_block(leaves, whole_tree=True)
    root = levels_over([row.tobytes().hex() for row in leaves])[-1][0]
    assert nodes[:32].hex() == root
    for leaf, proof in zip(leaves, merkle.Block(nodes, size, depth).proofs(), strict=True):
        assert merkle.fold(leaf.tobytes(), proof).hex() == root


def test_manifest_equals_trees_built_level_by_level(spark):
    """One tree has several blocks; rows have null languages, null ids and repeats."""
    rows = [(i, None if i % 7 == 0 else f"Text {i}", None if i % 11 == 0 else "ab"[i % 50 == 0]) for i in range(5000)]
    rows += [(None, "no id", "a"), (3, "Text 3", "a"), (3, "other", "a"), (9000, "alone", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = merkle.tamper_check(docs, ["doc_id", "lang", "text"], "lang", "doc_id", F.col("doc_id") % 3 == 0).collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for i, text, lang in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, leaf((i, lang, text))))
    subroots = [levels_over([d for *_, d in sorted(trees[lang])])[-1][0] for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode()))]
    root = levels_over(subroots)[-1][0]
    lower = {leaf((3, "a", "other")), leaf((9000, "é", "alone"))}
    assert len(got) == len(rows)
    assert {r.root for r in got} == {root} and {r.subroot for r in got} == set(subroots)
    assert sorted(r.leaf for r in got) == sorted(d for t in trees.values() for *_, d in t)
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id % 7 != 0 and r.leaf not in lower
        assert r.verified == (r.folded_root == root) == (not changed)


def test_manifest_of_no_rows(spark):
    docs = table(spark, [])
    assert merkle.tamper_check(docs, ["doc_id", "text"], "lang", "doc_id", F.lit(True)).count() == 0
    proofs = merkle.document_proofs(merkle.build_manifest(docs.select("doc_id", "lang", merkle.row_digest(["text"]).alias("leaf")), "lang", "doc_id"), "doc_id")
    assert proofs.count() == 0
