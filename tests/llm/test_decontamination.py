import random
import re

from documents import ODD_TEXTS, prose, table
from gazetteer.llm.decontamination import contaminated, find_passages, n_hit
from pyspark.sql import functions as F


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        n = min(window, len(theirs))
        for at in range(len(theirs) - n + 1) if n else ():
            for i in range(len(own) - n + 1):
                if own[i:i + n] == theirs[at:at + n]:
                    hit.update(range(i, i + n))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


def check(spark, texts, items):
    documents = table(spark, texts).withColumn("items", F.lit("old"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = find_passages(documents, benchmark).select(
        "doc_id", "n_words", "items", n_hit().alias("n_hit"), contaminated().alias("bad")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = plain_search(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, found)
        assert r.bad == (hit > 0 and 20 * hit >= n)


def test_matches_a_plain_search(spark):
    rng = random.Random(7)
    items = [(str(i), prose(rng, rng.choice([1, 2, 3, 12, 13, 14, 40]), 4 + i)) for i in range(30)]
    items += [("10", items[10][1]), (None, "Ünique, Words. here"), ("x", None), ("y", "..."), ("z", "Q: w1 w2?")]
    texts = [prose(rng, rng.randrange(80), 12) for _ in range(80)] + ODD_TEXTS
    for item, passage in items:
        texts.append(f"{prose(rng, 30)} {(passage or '').upper()}! {prose(rng, 30)}")
    check(spark, texts, items)


def test_overlapping_and_periodic_windows(spark):
    check(spark, ["a " * 40, "a b " * 20, "b " + "a " * 13, "a " * 12], [("1", "a " * 13), ("2", "a b " * 7), ("3", "b a")])


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    monkeypatch.setattr("gazetteer.llm.decontamination.ITEM_BYTES", 100)
    test_matches_a_plain_search(spark)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert find_passages(table(spark, ["x"]), nothing).first().n_words == 1
    assert find_passages(table(spark, ["x"]).limit(0), nothing).count() == 0
