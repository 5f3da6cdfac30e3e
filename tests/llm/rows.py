"""Small document tables for the corpus tests. All texts are made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 int, identity string"


def documents(spark, texts):
    """Documents numbered from 0 (or ``(id, text)`` pairs), with columns whose names may clash."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, None, None, 1, "x") for i, t in pairs], DOCUMENTS)


def prose(seed, count, words=None):
    """``count`` invented words."""
    chosen = random.Random(seed)
    words = words or ["".join(chosen.choice("aeioubcdrlmnst") for _ in range(chosen.randint(2, 9))) for _ in range(400)]
    return " ".join(chosen.choice(words) for _ in range(count))
