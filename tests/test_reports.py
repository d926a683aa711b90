"""The four standard reports on hand-made rows, and their invariants."""

from landed_lines import city_lines, ref_lines
from pyspark.sql import functions as F

from gazetteer.operators import relational as rel
from gazetteer.plans import cities, countries


def _current(spark):
    # Made-up cities around the threshold, with duplicate names and districts
    # that are empty, lower case or the invisible U+0096.
    lines = ["1,Alder,AAA,North,30000", "2,Birch,AAA,North,30001", "3,Birch,BBB,North,+030001",
             "4,cedar,BBB,north,29999", "5,Élan,BBB,,2147483647", "6,\\N,CCC,\u0096,5",
             "7,Fir,CCC,\\N,40000", "8,Fir,CCC,\\N,40000"]
    rows = [("a.txt", i + 1, line, "2025-01-01", "2025-01-02") for i, line in enumerate(lines)]
    return cities.current_cities(cities.parse_city_lines(city_lines(spark, rows)))


def test_large_cities_threshold_is_strict(spark):
    got = sorted(cities.large_cities(_current(spark)).collect(), key=lambda r: (r.name, r.population))
    assert [(r.name, r.population) for r in got] == [
        ("Birch", 30001), ("Birch", 30001), ("Fir", 40000), ("Fir", 40000), ("Élan", 2147483647)]


def test_district_cities_keeps_pairs(spark):
    current = _current(spark)
    def shown(v):
        return "~null" if v is None else v
    got = sorted((shown(r.district), shown(r.name))
                 for r in cities.district_cities(current).collect())
    assert got.count(("North", "Birch")) == 2
    assert ("~null", "Fir") in got and ("", "Élan") in got and ("\u0096", "~null") in got
    assert len(got) == current.count()


def test_cities_per_district(spark):
    current = _current(spark)
    got = {r.district: r.city_count for r in cities.cities_per_district(current).collect()}
    assert got == {"North": 3, "north": 1, "": 1, "\u0096": 1, None: 2}
    assert sum(got.values()) == current.count()
    over_pairs = {r.district: r.row_count for r in
                  rel.count_by_key(cities.district_cities(current), "district").collect()}
    assert over_pairs == got


def test_result_does_not_depend_on_partitioning(spark):
    current = _current(spark)
    base = sorted(cities.cities_per_district(current).collect(), key=str)
    for n in (1, 3, 17):
        again = sorted(cities.cities_per_district(current.repartition(n)).collect(), key=str)
        assert again == base


HEADER = ("Code,Name,Continent,Region,SurfaceArea,IndepYear,Population,LifeExpectancy,"
          "GNP,GNPOld,LocalName,GovernmentForm,HeadOfState,Capital,Code2")


def _country(code, name):
    return f"{code},{name},Asia,South,1.00,\\N,10,\\N,1.00,\\N,x,y,z,\\N,XX"


def test_join_cardinality(spark):
    # Made-up codes: K11 one-to-one, K10 / K01 unmatched, K12, K21 and K22
    # with repeated records on one or both sides.
    country_rows = [HEADER, _country("K11", "One"), _country("K10", "Lonely"),
                    _country("K12", "Twice"), _country("K21", "A"), _country("K21", "B"),
                    _country("K22", "C"), _country("K22", "D"), _country("K20", "E"),
                    _country("K20", "F"), _country("VGB", "Virgin Islands\\, British")]
    lang_rows = ["CountryCode,Language,IsOfficial,Percentage", "K11,English,T,1.0",
                 "K01,English,T,1.0", "K12,English,T,1.0", "K12,English,T,2.0",
                 "K21,English,T,0.0", "K22,English,T,1.0", "K22,English,T,3.0",
                 "K02,English,T,1.0", "K02,English,T,1.0", "K11,english,T,1.0",
                 "K11,English ,T,1.0", "K11,Creole English,T,1.0", "K10,English,t,1.0",
                 "K10,English,F,1.0", "VGB,English,T,1.0"]
    c = countries.parse_country_lines(ref_lines(spark, country_rows))
    lang = countries.parse_country_language_lines(ref_lines(spark, lang_rows, "l.txt"))
    got = countries.official_language_countries(c, lang).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n")).collect()
    assert {r.country_code: r.n for r in got} == {"K11": 1, "K12": 2, "K21": 2, "K22": 4, "VGB": 1}
    names = {r.country_name for r in countries.official_language_countries(c, lang).collect()}
    assert "Virgin Islands, British" in names
    for strategy in ("broadcast", "merge", "shuffle_hash"):
        hinted = c.hint(strategy)
        assert countries.official_language_countries(hinted, lang).count() == 10


def test_survey_sample_keeps_its_laws(spark):
    """Made-up cities: a few hold most people, and some hold none."""
    schema = "id bigint, country_code string, district string, population int"
    rows = [(i, [None, "AAA", "BBB"][i % 3], f"D{i % 4}", [0, 1, 7, 2_000_000_000, -3][i % 5] + i % 2) for i in range(60)]
    total = sum(max(r[3], 0) for r in rows)
    sample = cities.survey_sample(spark.createDataFrame(rows, schema), 37).collect()
    hits = {r.id: r.hits for r in sample}
    assert sum(hits.values()) == 37
    assert all(abs(hits.get(i, 0) - 37 * max(p, 0) / total) < 1 for i, _, _, p in rows)
    assert cities.survey_sample(spark.createDataFrame([(1, "A", "B", 0)], schema)).count() == 0
