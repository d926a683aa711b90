"""City records: parsing, the current city table, and reports over it.

A city id can arrive many times: in later files with a new population,
spelling or district, in files that land twice, and in files that land late.
The *current* version of an id is its valid line with the latest ``as_of``,
then latest ``received_at``, greatest ``file_name``, greatest ``line_no``. So
a late file never replaces a version extracted after it, and a repeated file
is the same version again.

Every report here takes DataFrames and returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.operators import relational as rel
from gazetteer.operators.ordered import materialize, prefix_sum, rank_within_groups
from gazetteer.sources.delimited import invalid_lines, split_valid, valid_records
from gazetteer.sources.layouts import CITY

SOURCE_COLUMNS = ["file_name", "line_no", "as_of", "received_at"]
VERSION_ORDER = ["as_of", "received_at", "file_name", "line_no"]
CITY_VALUES = ["name", "country_code", "district", "population"]
CURRENT_COLUMNS = ["id", *CITY_VALUES, "file_name", "line_no", "as_of", "received_at"]


def parse_city_lines(city_lines: DataFrame) -> DataFrame:
    """One typed row per valid city line, with where it came from.

    Repeated rows stay repeated; invalid lines give no row.
    """
    return valid_records(city_lines, CITY, keep=SOURCE_COLUMNS)


def quarantine_city_lines(city_lines: DataFrame) -> DataFrame:
    """Every invalid city line with the first rule it breaks."""
    return invalid_lines(city_lines, CITY, keep=["file_name", "line_no"])


def split_city_lines(city_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid city records, quarantined lines) from one parse."""
    return split_valid(city_lines, CITY, keep=SOURCE_COLUMNS)


def current_cities(parsed: DataFrame) -> DataFrame:
    """The current city table: one row per id from its latest valid version."""
    best = rel.latest_per_key(parsed, "id", VERSION_ORDER, CITY_VALUES)
    return best.select(*CURRENT_COLUMNS)


def cities_as_of(parsed: DataFrame, at: Column) -> DataFrame:
    """The city table as it stood at extraction time ``at``: only versions
    extracted at or before ``at`` count, whenever they landed."""
    return current_cities(parsed.where(F.col("as_of") <= at))


def large_cities(current: DataFrame, threshold: int = 30000) -> DataFrame:
    """Names and populations of current cities strictly above ``threshold``."""
    big = rel.filter_greater_than(current, "population", threshold)
    return rel.project_columns(big, ["name", "population"])


def district_cities(current: DataFrame) -> DataFrame:
    """Every current city beside its district, district first; repeated pairs
    stay."""
    return rel.project_columns(current, ["district", "name"])


def cities_per_district(current: DataFrame) -> DataFrame:
    """Current cities per district text; equal names across countries merge."""
    return rel.count_by_key(current, "district", "city_count")


def cities_per_country(current: DataFrame) -> DataFrame:
    return current.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum(F.col("population").cast("bigint")).alias("city_population"),
    )


def cities_per_country_district(current: DataFrame) -> DataFrame:
    return current.groupBy("country_code", "district").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum(F.col("population").cast("bigint")).alias("city_population"),
    )


def districts_per_country(current: DataFrame) -> DataFrame:
    """Distinct non-null district texts per country code."""
    return current.groupBy("country_code").agg(
        F.countDistinct("district").alias("district_count"))


def large_city_counts(current: DataFrame, threshold: int = 30000) -> DataFrame:
    big = rel.filter_greater_than(current, "population", threshold)
    return big.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("large_city_count"),
        F.sum(F.col("population").cast("bigint")).alias("large_city_population"),
    )


def largest_city_per_country(current: DataFrame) -> DataFrame:
    """The most populous current city per country code, ties to the smallest
    id. An aggregate (``max`` of a struct), so a country holding a large share
    of the cities is reduced map-side."""
    # bitwise_not reverses the id order without overflow.
    best = F.max(F.struct(F.col("population"), F.bitwise_not("id").alias("rid"),
                          F.col("id"), F.col("name")))
    return current.groupBy("country_code").agg(best.alias("b")).select(
        "country_code", F.col("b.id").alias("id"), F.col("b.name").alias("name"),
        F.col("b.population").alias("population"))


def _by_population() -> list[Column]:
    """Population descending, then id ascending: a total order of cities."""
    return [F.col("population").desc(), F.col("id").asc()]


def top_cities_per_country(current: DataFrame, k: int = 10) -> DataFrame:
    ranked = rel.top_k_per_group(current, ["country_code"], _by_population(), k)
    return ranked.select("country_code", "rank", "id", "name", "population")


def top_cities_overall(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most populous current cities. ``orderBy().limit()`` plans as
    a per-partition top-k followed by a merge of ``k`` rows per partition."""
    top = current.orderBy(*_by_population()).limit(k)
    w = Window.orderBy(*_by_population())
    return top.select(F.row_number().over(w).alias("rank"), "id", "name",
                      "country_code", "population")


def district_population_rank(current: DataFrame) -> DataFrame:
    """Each current city's rank by population within its (country, district)
    and its share of the district's population.

    A few districts can hold most of a country's cities, so the rank is a
    distributed prefix count rather than a window over each district. The
    district totals come with it, from the same stored rows.
    """
    keys = ["country_code", "district"]
    cities = current.select("id", *keys, "population")
    ranked = rank_within_groups(cities, keys, _by_population(),
                                totals={"total": F.col("population").cast("bigint")})
    return ranked.select(
        "id", *keys, "population", "rank",
        F.when(F.col("total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("population") / F.col("total")).alias("district_share"))


def rank_size_per_country(current: DataFrame) -> DataFrame:
    """How steeply population falls with rank in each country, and how well that
    follows the rank-size rule: the least-squares line of ln(population) on ln(rank)
    over its cities with people, for countries with at least two of them.

    ``exponent`` is the slope's size and ``r_squared`` the squared correlation; if all
    populations are equal they are 0 and null. Ranks are a distributed prefix count.
    """
    peopled = current.where("population > 0").select("country_code", "id", "population")
    ranked = rank_within_groups(peopled, ["country_code"], _by_population())
    x, y = F.log("rank"), F.log("population")
    even = F.min("population") == F.max("population")
    return ranked.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.when(even, 0.0).otherwise(-F.try_divide(F.covar_pop(y, x), F.var_pop(x))).alias("exponent"),
        F.when(~even, F.try_divide(F.pow(F.covar_pop(y, x), 2), F.var_pop(x) * F.var_pop(y)))
        .alias("r_squared")).where("city_count >= 2")


def survey_sample(current: DataFrame, draws: int = 1000) -> DataFrame:
    """Cities drawn with chances proportional to population, spread evenly over countries
    and districts, with how many draws hit each and the weight of a hit in estimates.

    Systematic sampling: the cities lie end to end, each as long as its population, and
    the draws are equally far apart. How many draws lie before a city follows from the
    people before it, so each city is decided on its own, and reruns give the same.
    """
    peopled = current.where("population > 0").select("id", "country_code", "district", "population")
    people = F.col("population").cast("bigint")
    total = F.lit(peopled.agg(F.coalesce(F.sum(people), F.lit(0))).first()[0]).cast("bigint")
    order = [F.col("country_code").asc_nulls_first(), F.col("district").asc_nulls_first(), F.col("id").asc()]
    placed = prefix_sum(peopled, [], order, people, "before").withColumn("total", total).withColumn("draws", F.lit(draws).cast("bigint"))
    # Draw j, from 0, is at (2j + 1) * total / (2 * draws), rounded down.
    hits = F.expr("(2 * draws * (before + population) + total - 1) div (2 * total) - (2 * draws * before + total - 1) div (2 * total)")
    return placed.withColumn("hits", hits).where("hits > 0").select(
        "id", "country_code", "district", "population", "hits", (F.col("total") / (F.col("draws") * people)).alias("weight"))


def district_seats(current: DataFrame, seats: int = 200) -> DataFrame:
    """The seats of each country's parliament, allotted to its districts by the highest
    averages: each seat goes to the district with the most people per seat, that seat
    included. Among equals it goes to the first district by name (null before all).

    A district that is the r-th largest of its country has at most ``seats / r`` seats,
    since those before it have no fewer. So only that many averages are compared: about
    ``seats * ln(seats)`` per country, however many districts it has.
    """
    if not 0 < seats <= 1_000_000:
        raise ValueError("seats must be from 1 to 1000000")
    districts = materialize(current.groupBy("country_code", "district").agg(
        F.sum(F.col("population").cast("bigint")).alias("population")))
    name = F.col("district").asc_nulls_first()
    largest = rel.top_k_per_group(districts.where("population > 0"), ["country_code"], [F.desc("population"), name], seats)
    averages = largest.withColumn("seat", F.explode(F.sequence(F.lit(1), F.floor(F.lit(seats) / F.col("rank")).cast("int"))))
    # Two different fractions with divisors up to ``seats`` are at least 1 / seats**2 apart,
    # so whole numbers of that size put them in their exact order.
    whole, rest = F.expr("population div seat"), F.expr(f"(population % seat) * {seats * seats}L div seat")
    won = rel.top_k_per_group(averages.drop("rank"), ["country_code"], [whole.desc(), rest.desc(), name], seats)
    columns = ["country_code", "district", "population"]
    return (districts.withColumn("seats", F.lit(0)).unionByName(won.select(*columns, F.lit(1).alias("seats")))
            .groupBy(*columns).agg(F.sum("seats").alias("seats")))


def city_name_collisions(current: DataFrame) -> DataFrame:
    """Names carried by current cities of two or more distinct country codes."""
    named = current.where(F.col("name").isNotNull())
    agg = named.groupBy("name").agg(
        F.countDistinct("country_code").alias("country_count"),
        F.count(F.lit(1)).alias("city_count"))
    return agg.where(F.col("country_count") >= 2)


def duplicate_city_candidates(current: DataFrame) -> DataFrame:
    """Groups of two or more current city ids sharing country, district and
    name (all non-null), with the ids ascending."""
    keys = ["country_code", "district", "name"]
    known = current.where(F.col("country_code").isNotNull() & F.col("district").isNotNull()
                          & F.col("name").isNotNull())
    agg = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                   F.sort_array(F.collect_list("id")).alias("ids"))
    return agg.where(F.col("_n") >= 2).select(
        *keys, "ids", F.size("ids").alias("city_count"))


def population_band(population: Column) -> Column:
    """Order of magnitude: number of decimal digits for populations of 1 or
    more, 0 for 0 and -1 for negative populations."""
    return (F.when(population < 0, F.lit(-1))
            .when(population == 0, F.lit(0))
            .otherwise(F.length(population.cast("string"))))


def population_histogram(current: DataFrame) -> DataFrame:
    return current.groupBy(population_band(F.col("population")).alias("band")).agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum(F.col("population").cast("bigint")).alias("city_population"))
