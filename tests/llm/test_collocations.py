import random
import re
from collections import Counter

import numpy as np
import pytest
from documents import ODD_TEXTS, table
from gazetteer.llm import collocations
from gazetteer.llm.collocations import find_collocations


def pieces(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0a-\x0d]", lower)]


def plain_collocations(rows, top, least, longest):
    """Every phrase counted, cut in every way and looked for in every longer one."""
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        f = Counter()
        for text, own in rows:
            if (own or "und") == lang:
                f.update(tuple(p[i:i + k]) for p in pieces(text) for k in range(1, longest + 1) for i in range(len(p) - k + 1))
        n = sum(a for q, a in f.items() if len(q) == 1)
        found = {q: a for q, a in f.items() if len(q) > 1 and a >= least}
        inner = {q[i:i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                 if a >= found[q[i:i + k]]}
        scored = []
        for q in found.keys() - inner:
            score, k = min((1000 * f[q] * n // (f[q[:k]] * f[q[k:]]), k) for k in range(1, len(q)))
            scored.append((-score, -f[q], " ".join(q).encode(), f[q[:k]], f[q[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(rng, n):
    """Words of very different frequency, with some phrases that keep coming back."""
    fixed = ["new york city", "a b a b a", "the cat sat on the mat today", "Ünique phrase", "x x x x"]
    for _ in range(n):
        words = [f"w{int(60 * rng.random() ** 4)}" for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(fixed))
        yield rng.choice([" ", "  ", "\t"]).join(w + rng.choice(["", "", "", ",", ".", "\n"]) for w in words)


@pytest.mark.parametrize(("top", "least", "longest"), [(2000, 4, 5), (12, 5, 5), (3, 4, 3), (5, 2, 2)])
def test_equals_counting_every_phrase(spark, top, least, longest):
    rng = random.Random(top)
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in [*made_up_texts(rng, 250), *ODD_TEXTS, "NEW York City!"]]
    documents = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase", "2 as rank")
    found = sorted(tuple(r) for r in find_collocations(documents.repartition(5), top, least, longest).collect())
    assert found == plain_collocations(rows, top, least, longest)


def test_frequent_words_are_left_alone_once_the_best_are_settled(spark, monkeypatch):
    grown, grow = [], collocations._grown
    monkeypatch.setattr(collocations, "_grown", lambda chunks, near, *rest: grown.append(
        {r.phrase for r in near.collect()}) or grow(chunks, near, *rest))
    rows = [(t, "en") for t in [f"left{i} right{i}" for i in range(10)] * 5 + ["of the way"] * 200]
    found = find_collocations(spark.createDataFrame(rows, "text string, lang string"), 10, 5)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 10, 5, 5)
    assert len(grown) == 1 and "of" not in grown[0]


def test_a_full_table_of_hashes_only_costs_time(spark, monkeypatch):
    """Every phrase is counted when all bits are set, and joins remove the others."""
    monkeypatch.setattr(collocations, "hash_table", lambda hashes: np.full(
        collocations.TABLE_BITS // 64, 2 ** 64 - 1, np.uint64))
    # One language is settled at once, the other has too few phrases to be.
    rows = [(t, "en") for t in made_up_texts(random.Random(1), 60)]
    rows += [(f"left{i} right{i}", "de") for i in range(25)] * 4 + [("of the way", "de")] * 200
    found = find_collocations(spark.createDataFrame(rows, "text string, lang string"), 20, 3)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 20, 3, 5)


def test_empty_table(spark):
    assert find_collocations(table(spark, ["x"]).limit(0)).count() == 0
    assert find_collocations(table(spark, [None, "", " . "])).count() == 0
