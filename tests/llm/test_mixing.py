import random
from collections import Counter

import pytest
from documents import ODD_TEXTS, prose, table
from gazetteer.llm.mixing import mixture, source_targets, with_copies


def plain_targets(sizes, weights=(1, 2, 3), ceiling=3.0):
    """Targets by sharing again until none is above its ceiling."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    done, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in done]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > ceiling * sizes[s]]
        if not above:
            return done | share
        for s in above:
            done[s] = ceiling * sizes[s]
            left -= done[s]


@pytest.mark.parametrize("seed", range(6))
def test_targets_match_plain_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 100, 5000]) for s in [None, "", "A", "a", "é", "😀", "b", "￿"][:rng.randrange(1, 9)]}
    sizes["big"] = 3000
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_copies_come_near_the_targets(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(5, 40)) for _ in range(6000)] + ODD_TEXTS[:9]
    documents = table(spark, texts, sources=["big"] * 8 + ["small", "tiny", None])
    rows = with_copies(documents).collect()
    assert len(rows) == len(texts)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1} and max(r.copies for r in own) <= 3
    again = with_copies(documents.repartition(13)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}
    mixed = Counter(r.doc_id for r in mixture(documents).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_empty_tables_and_texts(spark):
    assert with_copies(table(spark, ["x"]).limit(0)).count() == 0
    assert [(r.target, r.copies) for r in with_copies(table(spark, [None, " "])).collect()] == [(0.0, 0)] * 2
