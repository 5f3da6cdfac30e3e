"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marketmill.llm import collocations


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    result = []
    for lang, uses in counts.items():
        found = []
        for phrase, a in uses.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [f for p, f in uses.items() if len(p) > len(phrase) and f >= least and phrase in (p[:2], p[1:])]
            if any(100 * f >= 50 * a for f in longer):
                continue
            cuts = [(1_000_000 * a * a // (uses[phrase[:k]] * uses[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), uses[phrase[:k]], uses[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    """Texts of few words, so that phrases recur; with odd spacing, capitals and missing values."""
    chosen = random.Random(5)
    words = ["new", "York", "city", "the", "of", "é", "ÉE", "a's", "x y", "z"]
    rows = [(chosen.choice(["en", "fr", None, ""]), "".join(
        chosen.choice(words) + chosen.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", " \v"]) for _ in range(chosen.randint(0, 90))
    )) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, None), ("en", "the the the " * 300), ("de", "once")]


@pytest.mark.parametrize("run_bytes,top", [(200, 2000), (1 << 23, 7)])
def test_phrases_match_plain_counts(spark, run_bytes, top):
    docs = spark.createDataFrame([(*r, "x") for r in made_up_rows()], "lang string, text string, phrase string").repartition(3)
    found = collocations.collocations(docs, top=top, run_bytes=run_bytes)
    assert sorted(map(tuple, found.collect())) == plain_collocations(made_up_rows(), 10, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
