"""Linking records to cities without ids: planted links, and the weights learnt."""

import math
import random
from collections import Counter
from pathlib import Path

from gazetteer.plans.linkage import LEVELS, link_cities

COLUMNS = "name string, country_code string, district string, population int"


def _made_up(rng):
    """Cities with common and rare names, and a record of every third one, changed a little."""
    cities = [(i, rng.choice(["Oak", f"Town{i}", f"Town{i}", f"Place{i % 40}"]), rng.choice(["AAA", "AAA", "BBB"]),
               f"D{rng.randrange(20)}", None if rng.random() < 0.1 else int(math.exp(rng.uniform(2, 14)))) for i in range(200)]
    records = []
    for i, name, country, district, population in cities[::3]:
        change = rng.random()
        name = "Renamed" if change < 0.1 else None if change < 0.15 else f" {name.upper()}"
        district = "D9" if change > 0.9 else district
        population = population and int(population * rng.uniform(0.9, 1.1))
        records.append((i, name, country, district, population))
    return cities, records + [(1000, "Nowhere", "CCC", "X", 5), (1001, None, None, None, None)]


def _plain_weights(records, cities, turns=8):
    """The same model over every record and city, one after the other."""
    total = len(cities)

    def spelled(name):
        return None if name is None else name.strip(" ").lower()

    def log(p):
        return None if p is None else math.log(max(p, 1))

    def band(p):
        return None if p is None else math.floor(log(p) / 0.2)

    names, countries = Counter(spelled(c[1]) for c in cities), Counter(c[2] for c in cities)
    places, people, bands = (Counter(f(c) for c in cities) for f in (lambda c: c[2:4], lambda c: c[4], lambda c: band(c[4])))
    pairs = []
    for r in records:
        own = []
        for c in cities:
            same = [spelled(r[1]) == spelled(c[1]) is not None, None not in r[2:4] and r[2:4] == c[2:4], r[4] == c[4] is not None]
            if sum(same) < 2:
                continue
            levels = {"name": None if r[1] is None else ("same", names[spelled(c[1])] / total) if same[0] else ("other", 1)}
            levels["place"] = (("district", places[c[2:4]] / total) if r[2:4] == c[2:4] else
                               ("country", countries[c[2]] / total) if r[2] == c[2] else ("other", 1))
            if r[4] is None or c[4] is None:
                levels["population"] = None
            else:
                apart, n = abs(log(r[4]) - log(c[4])), bands[band(c[4])] / total
                levels["population"] = (("same", people[c[4]] / total) if same[2] else ("near", n) if apart <= 0.1 else
                                        ("similar", min(1, 5 * n)) if apart <= 0.5 else ("other", 1))
            own.append({f: x for f, x in levels.items() if x})
        pairs.append(own)
    shares, linked = {f: dict(x) for f, x in LEVELS.items()}, 0.9
    for _ in range(turns):
        found = {f: dict.fromkeys(x, 1e-3) for f, x in LEVELS.items()}
        everything = 0
        for own in pairs:
            odds = [linked / total * math.prod(shares[f][level] / u for f, (level, u) in p.items()) for p in own]
            for p, o in zip(own, odds):
                everything += o / (sum(odds) + 1 - linked)
                for f, (level, _) in p.items():
                    found[f][level] += o / (sum(odds) + 1 - linked)
        linked = min(max(everything / len(records), 1e-3), 1 - 1e-3)
        shares = {f: {level: n / sum(x.values()) for level, n in x.items()} for f, x in found.items()}
    return shares


def test_recovers_planted_links_and_learns_the_plain_weights(spark):
    cities, records = _made_up(random.Random(4))
    links, weights = link_cities(spark.createDataFrame(records, f"row bigint, {COLUMNS}"),
                                 spark.createDataFrame(cities, f"id bigint, {COLUMNS}"), ["row"])
    found = {r.row: r for r in links.collect()}
    assert set(found) == {r[0] for r in records}
    assert found[1000].id is None and found[1001].match_probability is None
    sure = [r for r in found.values() if r.id is not None and r.match_probability >= 0.9]
    assert len(sure) >= 0.6 * len(records) and sum(r.id == r.row for r in sure) >= 0.95 * len(sure)
    plain = _plain_weights(records, cities)
    for r in weights.collect():
        assert math.isclose(r.m, plain[r.field][r.level], rel_tol=1e-6), (r, plain)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], f"id bigint, {COLUMNS}")
    some = spark.createDataFrame([(1, "a", "b", "c", 1)], f"id bigint, {COLUMNS}")
    assert link_cities(nothing.withColumnRenamed("id", "row"), some, ["row"])[0].count() == 0
    assert [tuple(r) for r in link_cities(some.withColumnRenamed("id", "row"), nothing, ["row"])[0].collect()] == [(1, None, None)]


def test_pairs_take_no_space(spark):
    """300 records and 3,000 cities of one name and place make 900,000 pairs."""
    work = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))

    def used():
        return sum(p.stat().st_size for p in work.rglob("*") if p.is_file())

    cities = spark.range(3000).selectExpr("id", "'Oak' name", "'AAA' country_code", "'D' district", "cast(id * 7 as int) population")
    before = used()
    links, _ = link_cities(cities.where("id < 300").withColumnRenamed("id", "row"), cities, ["row"], turns=1)
    assert all(r.id == r.row for r in links.collect())
    assert used() - before < 2_000_000
