"""City names that are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.sources.storage import stored


def letter_pairs(name: Column) -> Column:
    """The different pairs of adjacent characters of a name in lower case, its start and
    end counting as characters. Neither a tab nor a line feed occurs in a name."""
    marked = F.concat(F.lit("\t"), F.lower(name), F.lit("\n"))
    # As an element of an array, the name is put in lower case once and not for each pair.
    return F.array_distinct(F.transform(F.array(marked), lambda text: F.transform(
        F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2))))[0])


def similar_pairs(names: DataFrame, group: list[str], threshold: float) -> DataFrame:
    """``name_a, name_b, similarity`` of the names of each group of which at least
    ``threshold`` of all letter pairs are common to both.

    An exact set-similarity join. Letter pairs are ordered by how many names have them,
    rarest first. Two names can only be similar if they share one of the first pairs of
    each, so only those are joined; then the lengths of both names, what is left of them
    behind the shared pair, and a bit for each letter pair must allow enough common pairs.
    What remains is compared in full, once for each two names.
    """
    parts = stored(names.select(*group, "name", F.explode(letter_pairs(F.col("name"))).alias("pair")), "letter_pairs")
    held = parts.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    ordered = (parts.join(held, "pair").groupBy(*group, "name")
               .agg(F.array_sort(F.collect_list(F.struct("n", "pair")))["pair"].alias("pairs")).withColumn("size", F.size("pairs"))
               .withColumn("bits", F.expr("aggregate(pairs, 0L, (bits, p) -> bits | shiftleft(1L, cast(pmod(xxhash64(p), 64) as int)))")))
    # With fewer common pairs than this, a name is not similar to any other.
    needed = F.ceil(F.col("size") * threshold - 1e-9)
    first = F.slice("pairs", F.lit(1), (F.col("size") - needed + 1).cast("int"))
    keyed = stored(ordered.select(*group, "name", "size", "bits", F.posexplode(first).alias("at", "pair")), "first_pairs")
    # A small table of names still takes many comparisons, so it is dealt to all tasks.
    tasks = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), keyed.sparkSession.sparkContext.defaultParallelism)
    a, b = keyed.repartition(tasks, "name").alias("a"), keyed.alias("b")
    both = F.col("a.size") + F.col("b.size")
    most = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    met = F.col("a.name") < F.col("b.name")
    for column in (*group, "pair"):
        met = met & (F.col(f"a.{column}") == F.col(f"b.{column}"))
    # Each bit that differs is a letter pair of one name only.
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    # Stored, so that names are not compared in full before all this is known.
    close = stored(a.join(b, met)
                   .where(apart * (1 + threshold) <= both * (1 - threshold) + 1e-9)
                   .where(F.least("a.size", "b.size") >= threshold * F.greatest("a.size", "b.size") - 1e-9)
                   .where(most * (1 + threshold) >= threshold * both - 1e-9)
                   .select(*[F.col(f"a.{c}").alias(c) for c in group], F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"))
                   .distinct(), "close_names").withColumns({f"pairs_{x}": letter_pairs(F.col(f"name_{x}")) for x in "ab"})
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    return close.select(*group, "name_a", "name_b", (shared / (F.size("pairs_a") + F.size("pairs_b") - shared)).alias("similarity")).where(
        F.col("similarity") >= threshold)


def similar_names(current: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of different names in one country of which at least ``threshold`` of all
    letter pairs are common to both, with how many cities carry each.

    Countries may share most of their names or none. Names are compared once for all
    countries if that makes fewer possible pairs than comparing them in each country.
    """
    names = stored(current.where("country_code IS NOT NULL AND name IS NOT NULL").groupBy("country_code", "name")
                   .agg(F.count(F.lit(1)).alias("cities")), "names")
    different = names.select("name").distinct()
    in_countries = names.groupBy("country_code").agg(F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    group = [] if different.count() ** 2 < (in_countries or 0) else ["country_code"]
    pairs = similar_pairs(names if group else different, group, threshold)
    a, b = (names.select("country_code", F.col("name").alias(f"name_{x}"), F.col("cities").alias(f"cities_{x}")) for x in "ab")
    return pairs.join(a, [*group, "name_a"]).join(b, ["country_code", "name_b"]).select(
        "country_code", "name_a", "name_b", "similarity", "cities_a", "cities_b")
