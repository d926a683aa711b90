import math
import random
import re

from documents import ODD_TEXTS, prose, table
from gazetteer.llm.licenses import PHRASES, TEMPLATES, find_licenses


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_scan(text, phrases, templates, share):
    """Every template compared with every one of its blocks."""
    own, places, notices = words(text), [], {}
    for phrase, label in phrases.items():
        wanted = words(phrase)
        places += [(i, label) for i in range(len(own) - len(wanted) + 1) if own[i:i + len(wanted)] == wanted]
    for label, template in templates:
        length, wanted = len(words(template)), set(words(template))
        for at in range(0, max(len(own) - length, 0) + 1, length) if wanted else ():
            shared = len(wanted & set(own[at:at + 2 * length]))
            if shared >= math.ceil(share * len(wanted) - 1e-9):
                notices[label] = max(notices.get(label, 0), shared / len(wanted))
    return len(own), sorted(places), sorted(notices.items())


def check(spark, texts, phrases=PHRASES, templates=TEMPLATES, share=0.9):
    documents = table(spark, texts).selectExpr("*", "1 as row", "'x' as words", "2 as label", "3 as blocks").repartition(4)
    rows = find_licenses(documents, phrases, templates, share).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        found = r.n_words, [tuple(p) for p in r.places], [tuple(n) for n in r.notices]
        assert found == plain_scan(texts[r.doc_id], phrases, templates, share)


def test_finds_whole_wrapped_and_edited_notices(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for _, notice in TEMPLATES * 4:
        own = notice.split()
        if rng.random() < 0.6:
            own[rng.randrange(len(own))] = "changed"
        texts.append(f"{prose(rng, rng.randrange(60))} {rng.choice([' ', chr(10)]).join(own).upper()} {prose(rng, rng.randrange(60))}")
    texts += ["the license under version 2.0 licensed apache", "CC-BY cc by, MIT License! gnu general public license"]
    check(spark, texts + texts[-3:])


def test_equals_comparing_every_block(spark):
    rng = random.Random(5)
    templates = [(f"t{i % 5}", prose(rng, rng.randrange(1, 12), 25)) for i in range(12)]
    check(spark, [prose(rng, rng.randrange(120), 40) for _ in range(150)], {"w1 w1": "twice", "w0": "one"}, templates, 0.7)


def test_overlapping_places_and_nothing_to_find(spark):
    check(spark, ["a a a", "a", "b a a"], {"a a": "x"}, [])
    check(spark, ["a a a", None], {}, [("e", " . ")])
    assert find_licenses(table(spark, ["x"]).limit(0)).count() == 0
