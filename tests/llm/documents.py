"""Made-up documents for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Null, empty and blank texts, white space of all kinds, and letters beyond ASCII and the basic plane.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "A", "a b", "a  b", "a\nb", " a b ", "ÄÖ ä\u00a0b", "😀 x 😀", "\x00 nul",
             "word " * 3000, "x" * 20_000]


def table(spark, texts, sources=("web",)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, n: int, vocabulary: int = 300) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))
