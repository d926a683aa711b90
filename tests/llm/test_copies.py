"""Exact copies, near copies, and the components of their links."""

import hashlib
import random
import re

from documents import ODD_TEXTS, prose, table
from gazetteer.llm.components import components
from gazetteer.llm.exact_copies import mark_copies
from gazetteer.llm.simhash import first_of_each, near_duplicates
from xxhash import xxh64_intdigest


def reachable(nodes, links):
    """Smallest node that links lead to, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    least = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            if (x := todo.pop()) not in least:
                least[x] = start
                todo += near[x]
    return least


def test_exact_copies_match_a_plain_grouping(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["hot  text"] * 150 + ["hot\ttext"] * 150 + [prose(rng, 2, 5) for _ in range(200)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    rows = mark_copies(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).digest())
                for t, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in rows} == expected


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (3, "c")], "doc_id int, text string")
    kept = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(rows).collect()]
    assert sorted(kept, key=str) == sorted([(1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False), (None, 1, 4, False),
                                            (None, None, 1, True), (3, 3, 1, True)], key=str)
    assert mark_copies(rows.limit(0)).count() == 0


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle, 0) + 1)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_texts():
    rng = random.Random(9)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = prose(rng, 250, 4000).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edit"
    return texts


def test_near_duplicates_match_comparing_all_fingerprints(spark):
    texts = near_texts()
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert len({frozenset((prints[i], prints[j])) for i, j in links if prints[i] != prints[j]}) > 50
    rows = near_duplicates(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.print % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == reachable(range(len(texts)), links)


def test_every_pair_of_two_bits_is_found(spark):
    """Fingerprints one and two flipped bits away from a few fixed ones."""
    from gazetteer.llm.simhash import fingerprint_links
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    for base in (0, (1 << 64) - 1, 0x9E3779B97F4A7C15):
        others = {signed(base ^ (1 << i | 1 << j)) for i in range(64) for j in range(i + 1)}
        prints = spark.createDataFrame([(signed(base),)] + [(p,) for p in others], "print bigint")
        links = fingerprint_links(prints).where(f"a = {signed(base)} or b = {signed(base)}").distinct().collect()
        assert {r.b if r.a == signed(base) else r.a for r in links} == others


def test_first_of_each_keeps_columns_and_rows_without_id(spark):
    texts = spark.createDataFrame([(1, "a b c d", 1), (2, "a b c d", 2), (None, "a b c d", 3), (3, "x y z w", 4)],
                                  "doc_id int, text string, print int")
    assert sorted(r["print"] for r in first_of_each(texts).collect()) == [1, 3, 4]
    assert first_of_each(texts.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 300)]
    links += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)] + [(5, 5), (7, 6), (6, 7)]
    rng.shuffle(links)
    found = components(spark.createDataFrame(links + [(None, 1)], "a int, b int")).collect()
    nodes = {n for link in links for n in link}
    assert len(found) == len(nodes) and {r.node: r.component for r in found} == reachable(nodes, links)
