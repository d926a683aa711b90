"""Link city records that carry no id to the cities of the current table.

Fellegi and Sunter's model, with weights learnt by expectation maximisation. A record and
a city are compared in three fields, each of which agrees on some level. A level speaks
for a link by how much more often it occurs between a record and its own city (``m``)
than between a record and any city (``u``). What is common in the table, such as a name
that many cities carry, has a high ``u`` and counts for little. No known links are needed:
probabilities of links give shares ``m``, and these give better probabilities, in turns.

Of all cities that agree with a record on the same levels, learning needs only the sum of
what speaks for them, and the result only the best. So pairs of a record and a city are
reduced to these as they are compared, and each turn reads a row for each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.sources.storage import stored

#: Levels of agreement by field, best first, with the shares that learning begins with.
LEVELS = {
    "name": {"same": 0.9, "other": 0.1},
    "place": {"district": 0.9, "country": 0.08, "other": 0.02},
    "population": {"same": 0.4, "near": 0.4, "similar": 0.15, "other": 0.05},
}
#: Populations are near within about a tenth, and similar within about a half.
NEAR, SIMILAR = 0.1, 0.5


def _spelled(name: Column) -> Column:
    return F.lower(F.trim(name))


def _log(population: str) -> Column:
    """Null for a null population, and as of one inhabitant for none."""
    return F.log(F.when(F.col(population) < 1, 1).otherwise(F.col(population)))


def _keys() -> Column:
    """A record and a city are compared if they agree in two of name, place and
    population. A key that two values share only costs a comparison."""
    name, place, people = F.col("spelled").isNotNull(), F.expr("country_code IS NOT NULL AND district IS NOT NULL"), F.col("population").isNotNull()
    keys = ((name & place, ["spelled", "country_code", "district"]), (place & people, ["country_code", "district", "population"]),
            (name & people, ["spelled", "population"]))
    return F.filter(F.array(*[F.when(known, F.struct(F.lit(i).alias("fields"), F.xxhash64(F.lit(i), *columns).alias("value")))
                              for i, (known, columns) in enumerate(keys)]), lambda key: key.isNotNull())


def _band() -> Column:
    return F.floor(_log("population") / (2 * NEAR))


def _with_shares(records: DataFrame, cities: DataFrame, total: int) -> DataFrame:
    """Each record with the share of all cities that agree with it on each level. Shares of
    near populations are those of the city's band."""
    for name, keys in (("n_name", ["spelled"]), ("n_country", ["country_code"]), ("n_district", ["country_code", "district"]),
                       ("n_population", ["population"])):
        records = records.join(cities.groupBy(*keys).agg((F.count(F.lit(1)) / total).alias(name)), keys, "left")
    return records


def _compared(records: DataFrame, cities: DataFrame, key: list[str]) -> DataFrame:
    """``key, id``, the level of each field and the ``weight`` of all levels, which is one
    over the product of their ``u``; null levels say nothing."""
    cities = cities.select("id", "n_band", *[F.col(c).alias(f"c_{c}") for c in ("spelled", "country_code", "district", "population")],
                           F.explode(_keys()).alias("_key"))
    pairs = records.withColumn("_key", F.explode(_keys())).join(cities, "_key")

    def same(column: str) -> Column:
        return F.col(column) == F.col(f"c_{column}")

    def level(name: str, u: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), u.alias("u"))

    apart = F.abs(_log("population") - _log("c_population"))
    other = level("other", F.lit(1.0))
    fields = {
        "name": F.when(same("spelled"), level("same", F.col("n_name"))).when(~same("spelled"), other),
        "place": F.when(same("country_code") & same("district"), level("district", F.col("n_district")))
        .when(same("country_code"), level("country", F.col("n_country"))).when(~same("country_code"), other),
        "population": F.when(same("population"), level("same", F.col("n_population")))
        .when(apart <= NEAR, level("near", F.col("n_band")))
        .when(apart <= SIMILAR, level("similar", F.least(F.lit(1.0), F.col("n_band") * SIMILAR / NEAR)))
        .when(apart.isNotNull(), other),
    }
    weight = F.lit(1.0)
    for field in fields:
        weight = weight / F.coalesce(F.col(f"{field}.u"), F.lit(1.0))
    # Those that agree in all three fields meet at every key, and count at the first.
    everywhere = same("spelled") & same("country_code") & same("district") & same("population")
    return (pairs.where((F.col("_key.fields") == 0) | ~F.coalesce(everywhere, F.lit(False)))
            .select(*key, "id", *[c.alias(f) for f, c in fields.items()])
            .select(*key, "id", *[F.col(f"{f}.level").alias(f) for f in fields], weight.alias("weight")))


def _with_probability(found: DataFrame, key: list[str], shares: dict, linked: float, total: int) -> DataFrame:
    """The levels found for each record with the probability ``p`` that one of the cities
    on them is its own, given that a record has one at most."""
    def odds(levels: Column) -> Column:
        out = F.lit(linked / total) * levels["weight"]
        for field, known in shares.items():
            m = F.lit(1.0)
            for level, share in known.items():
                m = F.when(levels[field] == level, F.lit(share)).otherwise(m)
            out = out * m
        return out

    scored = found.select(*key, F.transform("found", lambda f: F.struct(f.alias("levels"), odds(f).alias("odds"))).alias("found"))
    every = F.aggregate("found", F.lit(0.0), lambda total, f: total + f["odds"])
    return (scored.select(*key, every.alias("all_odds"), F.inline("found"))
            .select(*key, "levels.*", (F.col("odds") / (F.col("all_odds") + (1 - linked))).alias("p")))


def link_cities(records: DataFrame, cities: DataFrame, key: list[str], turns: int = 8) -> tuple[DataFrame, DataFrame]:
    """The most probable city of each record, and the weights that were learnt.

    ``records`` and ``cities`` have ``name``, ``country_code``, ``district`` and
    ``population``, any of which may be null; ``key`` tells records apart, ``id`` cities.
    The first result has the key, ``id`` and ``match_probability``, both null where no city
    agrees in two fields. The second has ``field, level, m``.
    """
    columns = [_spelled(F.col("name")).alias("spelled"), "country_code", "district", "population"]
    records = stored(records.dropDuplicates(key).select(*key, *columns), "records")
    cities = stored(cities.select("id", *columns), "cities")
    total, n_records = max(cities.count(), 1), max(records.count(), 1)
    bands = cities.groupBy(_band().alias("band")).agg((F.count(F.lit(1)) / total).alias("n_band"))
    banded = cities.withColumn("band", _band()).join(F.broadcast(bands), "band", "left")
    found = stored(
        _compared(_with_shares(records, cities, total), banded, key).groupBy(*key, *LEVELS)
        .agg(F.sum("weight").alias("weight"), F.max(F.struct("weight", F.negative("id").alias("rid"), "id")).alias("best"))
        .groupBy(*key).agg(F.collect_list(F.struct(*LEVELS, "weight", "best")).alias("found")), "compared")
    shares, linked = {f: dict(levels) for f, levels in LEVELS.items()}, 0.9
    for _ in range(turns):
        sums = _with_probability(found, key, shares, linked, total).agg(F.sum("p").alias("all"), *[
            F.sum(F.when(F.col(f) == level, F.col("p"))).alias(f"{f}_{level}") for f in shares for level in shares[f]]).first()
        linked = min(max((sums["all"] or 0) / n_records, 1e-3), 1 - 1e-3)
        for field, levels in shares.items():
            learnt = {level: (sums[f"{field}_{level}"] or 0) + 1e-3 for level in levels}
            shares[field] = {level: n / sum(learnt.values()) for level, n in learnt.items()}
    # Of equally probable cities, the one with the smallest id.
    own = F.col("p") * (F.col("best.weight") / F.col("weight"))
    best = _with_probability(found, key, shares, linked, total).groupBy(*key).agg(
        F.max(F.struct(own.alias("p"), "best.rid", "best.id")).alias("best"))
    links = records.select(*key).join(best, key, "left").select(
        *key, F.col("best.id").alias("id"), F.col("best.p").alias("match_probability"))
    weights = [(f, level, float(m)) for f, levels in shares.items() for level, m in levels.items()]
    return links, records.sparkSession.createDataFrame(weights, "field string, level string, m double")
