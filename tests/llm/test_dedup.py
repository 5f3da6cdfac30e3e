"""Substring, exact and near-duplicate dedup against plain versions of their definitions."""

import hashlib
import re

import pytest

from marketmill.llm import exact_dedup, jaccard_join, substring_dedup
from tests.llm.rows import documents, prose

SHARED = prose(1, 60)
TEXTS = [
    prose(2, 80), prose(3, 30) + " " + SHARED + " " + prose(4, 25), SHARED, SHARED.replace(" ", " \n\t"),
    prose(5, 10) + " " + SHARED[20:] + " " + SHARED, "same five words again and " * 30, None, "", "   ", "one two", "one two",
    prose(6, 3000), prose(6, 3000) + " changed", prose(7, 19), prose(7, 19), "é" * 9000, "é" * 9000, "é" * 8999 + "e",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("shard_documents", [3, 1000])
def test_repeated_passages_are_removed_like_a_plain_scan(spark, shard_documents):
    seen, expected = set(), {}
    for doc_id, text in enumerate(TEXTS):
        words = words_of(text)
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = substring_dedup.remove_repeated_passages(documents(spark, TEXTS), shard_documents)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected


def test_exact_groups_compare_whole_texts(spark):
    groups = {}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for doc_id, text in enumerate(normal):
        groups.setdefault(text, []).append(doc_id)
    expected = {
        i: (groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)
    }
    found = exact_dedup.exact_groups(documents(spark, TEXTS), block_chars=1000)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == expected


def test_copies_go_and_other_columns_stay(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c"), (None, "c"), (None, "d")])
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "d"), (1, "a b"), (3, "c")]


def near_duplicates_by_all_pairs(texts):
    """Class and number of similar different texts of each text."""
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root, links = list(range(len(texts))), [set() for _ in texts]
    for b, two in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and two and len(one & two) >= 0.8 * len(one | two):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
                if words_of(texts[a]) != words_of(texts[b]):
                    links[a].add(" ".join(words_of(texts[b])))
                    links[b].add(" ".join(words_of(texts[a])))
    return [(r, root.count(r), len(n)) for r, n in zip(root, links, strict=True)]


@pytest.mark.parametrize("block_texts", [7, 2048])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_texts):
    """One group has a text that all others are similar to, while they are not similar to each other."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    base, middle = prose(8, 300).split(), prose(9, 200).split()
    edited = [" ".join(base[:k] + ["edited"] + base[k + 1 :]) for k in range(10, 290, 7)]
    spokes = [" ".join("new" + str(k) if i % 50 == k else w for i, w in enumerate(middle)) for k in range(5, 45)]
    texts = TEXTS + [" ".join(base), *edited, " ".join(base[:150]), *spokes[:20], " ".join(middle), *spokes[20:]]
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    assert [(found[i].class_id, found[i].class_size, found[i].n_links) for i in range(len(texts))] == near_duplicates_by_all_pairs(texts)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert exact_dedup.exact_groups(none).count() == exact_dedup.without_copies(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == jaccard_join.one_of_each(none).count() == 0
