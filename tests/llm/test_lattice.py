import math
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from documents import ODD_TEXTS, prose, table
from gazetteer.llm.lattice import Speller, log_text, score_texts
from pyspark.sql import functions as F


def all_spellings(word, first, later, ends):
    """Probability of a word as the plain sum over its segmentations."""
    def rest(at):
        end_here = ends[min(at, len(ends) - 1)]
        if at == len(word):
            return end_here
        return (1 - end_here) * sum(later[word[at:end]] / sum(later.values()) * rest(end)
                                    for end in range(at + 1, len(word) + 1) if word[at:end] in later)

    return sum(first[word[:end]] / sum(first.values()) * rest(end)
               for end in range(len(word) + 1) if word[:end] in first)


FIRST = {b"": 1.0, b"a": 3.0, b"ab": 2.0, b"b": 1.0}
LATER = {b"a": 1.0, b"b": 2.0, b"ba": 1.5, b"abb": 0.5}
ENDS = (0, 0.3, 0.6, 0.8)


def test_spelling_sums_over_all_segmentations():
    other, other_ends = {piece: 7.0 - w for piece, w in LATER.items()}, (0, 0.5, 0.1, 0.2)
    speller = Speller({k: (w, w) for k, w in FIRST.items()}, {k: (w, other[k]) for k, w in LATER.items()},
                      np.array([ENDS, other_ends]).T)
    words = [b"a", b"ab", b"abba", b"babab", b"abbabbabb", b"abbabbabb", b"abbab"]
    words += [bytes(w) for n in range(1, 7) for w in product(b"ab", repeat=n)]
    for some in (words, sorted(words), words[:1]):
        for word, found in zip(some, speller.log_probabilities(some), strict=True):
            assert found == pytest.approx(
                [math.log(all_spellings(word, FIRST, *own)) for own in ((LATER, ENDS), (other, other_ends))])
    assert (speller.log_probabilities([b"x", b"xa"]) == -math.inf).all()


def test_probabilities_of_all_short_words_add_up():
    speller = Speller(*({k: (w,) for k, w in pieces.items()} for pieces in (FIRST, LATER)), np.array([ENDS]).T)
    total = np.exp(speller.log_probabilities([bytes(w) for n in range(14) for w in product(b"ab", repeat=n)])).sum()
    assert 0.999 < total < 1 + 1e-9


def test_probabilities_of_all_short_texts_add_up():
    """With two words, the texts of up to n words hold nearly all probability."""
    new, end = np.log([[0.3, 0.05], [0.2, 0.25]]), np.log([0.5, 0.7])
    texts, total = [[]], np.zeros(2)
    for _ in range(14):
        total += sum(np.exp(log_text(np.array(t, dtype=int), new[np.array(t, dtype=int)], end)) for t in texts)
        texts = [t + [w] for t in texts for w in (0, 1)]
    assert (total > 0.995).all() and (total < 1 + 1e-9).all()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_and_base_score(spark, vocabulary):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(60)) for _ in range(60)]
    scored = score_texts(table(spark, texts), F.col("doc_id") % 5 != 1, vocabulary).collect()
    tokens = [(t or "").encode().lower().split() for t in texts]
    trained = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in [*t, None])
    n = sum(trained.values())
    assert len(scored) == len(texts)
    for row in scored:
        own = [*tokens[row.doc_id], None]
        assert (row.n_tokens, row.train_tokens) == (len(own), n)
        assert row.n_known == sum(w in trained for w in own)
        assert row.base_score == pytest.approx(
            sum(math.log10((trained[w] + 0.5) / (n + 0.5 * (len(trained) + 1))) for w in own))
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_unseen_texts_are_likelier_than_under_word_counts(spark, data_root, vocabulary, scale):
    """Word counts give every unseen word the same weight, however many there are, so
    that their sum exceeds 1; the model wins all the same."""
    documents = spark.read.parquet(f"{data_root}/{scale}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    total = score_texts(documents, ~held, vocabulary).where(held).agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_no_training_documents(spark, vocabulary):
    scored = score_texts(table(spark, ["some words", None]), F.lit(False), vocabulary).collect()
    assert [(r.n_known, r.train_tokens) for r in scored] == [(0, 0)] * 2
    assert score_texts(table(spark, ["x"]).limit(0), F.lit(True), vocabulary).count() == 0
