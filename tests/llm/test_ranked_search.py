import math
import random
import re
from collections import Counter

import numpy as np
from documents import ODD_TEXTS, prose, table
from gazetteer.llm import ranked_search
from gazetteer.llm.ranked_search import BallTree, best_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(texts, items, k=10):
    docs = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    n_docs, n_all = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def check(spark, texts, items, k=10):
    """With trees of several levels from few rows, and more than one of them in a task."""
    documents = table(spark, texts).selectExpr("*", "'x' as score", "1 as rank", "2 as query", "3 as part")
    queries = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "'x' as doc_id")
    rows = [tuple(r) for r in best_documents(documents, queries, k, tree_rows=30, leaf_rows=3).collect()]
    assert sorted(rows, key=str) == plain_ranking(enumerate(texts), items, k)


def test_equals_scoring_every_document(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 90), 200) for _ in range(300)] + ODD_TEXTS
    texts += [texts[5]] * 40 + [texts[6].upper() + "!"] * 3
    items = [(str(i), prose(rng, rng.choice([1, 3, 20, 60]), 220)) for i in range(25)]
    items += [("long", texts[5]), ("none", "..."), ("unknown", "zebra"), ("odd", "ÄÖ 😀 word word A")]
    check(spark, texts, items)
    check(spark, texts, items, k=1)


def test_blocks_of_queries_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    test_equals_scoring_every_document(spark)


def test_rows_with_one_id_are_one_query(spark):
    texts = ["a b c", "a", "b b d", "e"]
    queries = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), (None, "e"), ("2", None)], "item_id string, text string")
    rows = sorted((tuple(r) for r in best_documents(table(spark, texts), queries).collect()), key=str)
    assert rows == plain_ranking(enumerate(texts), [("1", "a b"), (None, "e")])


def test_documents_without_an_id_only_count(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a"), (2, "c")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    rows = [tuple(r) for r in best_documents(documents, queries).collect()]
    expected = plain_ranking([(0, "a b"), (1, "a"), (2, "c")], [("1", "a b")])
    assert [r[2:] for r in rows] == [r[2:] for r in expected if r[2]]


def test_empty_tables(spark):
    queries = spark.createDataFrame([("1", "a")], "item_id string, text string")
    assert best_documents(table(spark, ["a"]).limit(0), queries).count() == 0
    assert best_documents(table(spark, ["a"]), queries.limit(0)).count() == 0


def test_tree_opens_few_leaves_for_separate_groups():
    # Ten groups of rows with a term of their own: only the leaves of one can match.
    ids, group = np.arange(1000), np.arange(1000) % 10
    tree = BallTree(ids, np.ones(1000, int), group.astype(np.int32).copy(), np.full(1000, 50), 10, 64)
    opened = []
    dot = tree._dot
    tree._dot = lambda first, last, v: opened.append(first) or dot(first, last, v)
    best = tree.search(np.array([3]), np.array([2]), [], 5)
    assert best == [(-100, i) for i in (3, 13, 23, 33, 43)]
    assert len(opened) <= len(tree.rows) // 3
