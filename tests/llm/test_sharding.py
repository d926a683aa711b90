import random
from collections import Counter

import numpy as np
import pytest
from gazetteer.llm.sharding import hilbert_index, hilbert_shards


@pytest.mark.parametrize("dims, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.indices((1 << bits,) * dims).reshape(dims, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << bits * dims))
    path = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def rows_of(spark, n):
    rng = random.Random(2)
    return spark.createDataFrame(
        [(i, rng.choice(["de", "en", None]), rng.choice(["web", "web", "wiki", ""]), rng.choice([0, 5, 10 ** 6, None]))
         for i in range(n)] * (1 + (n == 50)), "doc_id bigint, lang string, source string, size bigint")


@pytest.mark.parametrize("n", [0, 1, 5, 16, 50, 1003])
def test_shards_are_even_and_slots_gapless(spark, n):
    rows = rows_of(spark, n)
    placed = hilbert_shards(rows, ["lang", "source", "size"], ["doc_id"], shards=16).collect()
    assert Counter(r[:4] for r in placed) == Counter(map(tuple, rows.collect()))
    sizes = Counter(r.shard for r in placed)
    counts = [sizes[s] for s in range(16)]
    assert set(sizes) <= set(range(16)) and max(counts) - min(counts) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))


def test_shards_hold_few_values(spark):
    placed = hilbert_shards(rows_of(spark, 1003), ["lang", "source", "size"], ["doc_id"], shards=16).collect()
    for column in ("lang", "source", "size"):
        kinds = [len({r[column] for r in placed if r.shard == s}) for s in range(16)]
        assert sum(kinds) < 0.75 * 16 * len({r[column] for r in placed})
