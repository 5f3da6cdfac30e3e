"""The Merkle manifest against a tree built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketmill.llm import merkle
from tests.llm.rows import documents


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of ``leaves`` and each one's siblings."""
    nodes, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 2)
        for i in runs:
            for k in range(i, min(i + 2, len(nodes))):
                for leaf in under[k]:
                    proofs[leaf] += nodes[i:k] + nodes[k + 1 : i + 2]
        under = [sum(under[i : i + 2], []) for i in runs]
        nodes = [hashed(*nodes[i : i + 2]) for i in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """doc_id → leaf, subroot, root and hash of the siblings, of ``(doc_id, lang, text)`` rows."""
    trees = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        leaf = hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        trees.setdefault(lang, []).append((doc_id, leaf))
    langs = sorted(trees, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    built = {lang: plain_tree([leaf for _, leaf in trees[lang]]) for lang in langs}
    root, upper = plain_tree([built[lang][0] for lang in langs])
    return {
        doc_id: (leaf, built[lang][0], root, hashed(*built[lang][1][i], *upper[at]))
        for at, lang in enumerate(langs) for i, (doc_id, leaf) in enumerate(trees[lang])
    }


def manifest(docs, **layout):
    leaves = docs.select("doc_id", "lang", merkle.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    return merkle.prove(leaves, "lang", "doc_id", ["doc_id"], **layout)


@pytest.mark.parametrize("size,partners", [(2, 2), (2, 4), (512, 32)])
def test_proofs_equal_those_of_a_tree_built_at_once(spark, size, partners):
    """Trees of many sizes: one leaf, full partitions, and a last subtree smaller than the others."""
    sizes = {None: 1, "": 5, "de": 37, "en": 64, "é": 8, "fr": 23}
    rows = [(lang, k) for lang, count in sizes.items() for k in range(count)]
    rows = [(i * 7919 % 1009, lang, None if k == 3 else f"text {k}" * k) for i, (lang, k) in enumerate(rows)]
    rows[5] = (None, *rows[5][1:])
    proved = manifest(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5), size=size, partners=partners)
    found = proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof"))
    ).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == plain_manifest(rows)
    assert len(found) == len(rows) and all(r[5] == r[3] for r in found)


def test_an_altered_row_or_a_foreign_proof_fails(spark):
    proved = manifest(documents(spark, ["a", "b", "c", "c"])).orderBy("doc_id").collect()
    rows = [(hashed("other"), proved[0].proof, proved[0].root), (proved[0].leaf, proved[2].proof, proved[0].root)]
    checked = spark.createDataFrame(rows, f"leaf string, proof {merkle.STEPS}, root string")
    assert checked.where(merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 0


def test_repeated_rows_are_leaves_and_an_empty_table_has_none(spark):
    assert manifest(documents(spark, [(1, "a"), (1, "a"), (1, "b")])).count() == 3
    assert manifest(documents(spark, [])).count() == 0
