"""Country and language records and the reports over them.

The country and language files are reference data: one fixed file each, a few
hundred to a few thousand lines, that does not grow with the city feed. Each
valid line is one record; repeated lines and repeated codes stay separate
records, so joins give every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.operators import relational as rel
from gazetteer.sources.delimited import invalid_lines, valid_records
from gazetteer.sources.layouts import COUNTRY, COUNTRY_LANGUAGE, Layout


def parse_country_lines(country_lines: DataFrame) -> DataFrame:
    """The 15 typed columns of each valid country line, with its line_no."""
    return valid_records(country_lines, COUNTRY, keep=["line_no"])


def parse_country_language_lines(language_lines: DataFrame) -> DataFrame:
    """The 4 typed columns of each valid language line, with its line_no."""
    return valid_records(language_lines, COUNTRY_LANGUAGE, keep=["line_no"])


def quarantine_reference_lines(country_lines: DataFrame, language_lines: DataFrame,
                               layouts: tuple[Layout, Layout] = (COUNTRY, COUNTRY_LANGUAGE),
                               escapes: bool = True) -> DataFrame:
    """Invalid lines of both reference files with the first rule each breaks. Lines are
    judged as they are read: give the layouts and escapes of the reader."""
    countries, languages = (invalid_lines(lines, layout, keep=["line_no"], escapes=escapes)
                            for lines, layout in zip((country_lines, language_lines), layouts))
    return (countries.select(F.lit("country_lines").alias("source"), "line_no", "line", "reason")
            .unionByName(languages.select(F.lit("country_language_lines").alias("source"),
                                          "line_no", "line", "reason")))


def official_language_countries(countries: DataFrame, languages: DataFrame,
                                language: str = "English", flag: str = "T") -> DataFrame:
    """Countries where ``language`` is official: every pair of a country record
    and a matching language record, compared exactly."""
    spoken = rel.filter_equals_all(languages, {"language": language, "is_official": flag})
    pairs = rel.join_inner_equi(
        rel.project_columns(countries, ["country_code", "country_name"]),
        rel.project_columns(spoken, ["country_code", "language"]),
        "country_code")
    return pairs.select("country_code", "country_name", "language")


def official_language_all_countries(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """For every language, each country record where it is official."""
    official = languages.where(F.col("is_official") == "T").select("country_code", "language")
    pairs = official.join(countries.select("country_code", "country_name"), "country_code")
    return pairs.select("language", "country_code", "country_name")


def country_language_pairs(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Every (country record, language record) pair with an equal code."""
    pairs = countries.select("country_code", "country_name").join(
        languages.select("country_code", "language", "is_official"), "country_code")
    return pairs.select("country_code", "country_name", "language", "is_official")


def continent_summary(countries: DataFrame) -> DataFrame:
    return countries.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population"),
        F.sum("surface_area").cast("decimal(20,2)").alias("surface_area"),
        F.sum("gnp").cast("decimal(20,2)").alias("gnp"),
        F.avg(F.col("life_expectancy").cast("double")).alias("life_expectancy"))


def region_summary(countries: DataFrame) -> DataFrame:
    return countries.groupBy("continent", "region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population"),
        F.sum("surface_area").cast("decimal(20,2)").alias("surface_area"))


def gnp_per_capita(countries: DataFrame) -> DataFrame:
    have = countries.where(F.col("gnp").isNotNull() & (F.col("population") > 0))
    return have.select(
        "country_code", "country_name", "gnp", "population",
        (F.col("gnp").cast("double") / F.col("population").cast("double")).alias("gnp_per_capita"))


def gnp_change(countries: DataFrame) -> DataFrame:
    have = countries.where(F.col("gnp").isNotNull() & (F.col("gnp_previous") > 0))
    gnp, prev = F.col("gnp").cast("double"), F.col("gnp_previous").cast("double")
    return have.select("country_code", "gnp", "gnp_previous",
                       ((gnp - prev) / prev * 100.0).alias("change_pct"))


def official_languages_per_country(languages: DataFrame) -> DataFrame:
    """Distinct official language texts per code, sorted by UTF-8 bytes.

    Distinct (code, language) pairs are formed by an aggregate first, so the
    collected list per code is bounded by the number of distinct languages.
    """
    official = languages.where(F.col("is_official") == "T").select(
        "country_code", "language").distinct()
    agg = official.groupBy("country_code").agg(
        F.sort_array(F.collect_list("language")).alias("languages"))
    return agg.select("country_code", "languages",
                      F.size("languages").alias("official_count"))


def multilingual_countries(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Country records whose code has two or more distinct official languages."""
    counts = (languages.where(F.col("is_official") == "T")
              .groupBy("country_code")
              .agg(F.countDistinct("language").alias("official_count"))
              .where(F.col("official_count") >= 2))
    named = countries.select("country_code", "country_name").distinct()
    return named.join(counts, "country_code").select(
        "country_code", "country_name", "official_count")


def language_speakers(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Estimated speakers per language: population x share / 100, summed over
    every (language record, country record) pair."""
    shares = languages.where(F.col("percentage").isNotNull()).select(
        "country_code", "language", "percentage")
    people = countries.where(F.col("population").isNotNull()).select(
        "country_code", "population")
    pairs = shares.join(people, "country_code")
    # An exact decimal sum, converted once at the end, gives the same double
    # whatever order the partial sums are combined in.
    speakers = F.col("population").cast("decimal(20,0)") * F.col("percentage")
    return pairs.groupBy("language").agg(
        (F.sum(speakers) / F.lit(100)).cast("double").alias("speakers"),
        F.countDistinct("country_code").alias("countries"))


def dominant_language_per_country(languages: DataFrame) -> DataFrame:
    """The record with the greatest share per code (null shares rank lowest),
    ties to the smallest language text.

    One aggregate: the minimum of (share missing, negated share, language,
    ...) orders records exactly as required, and is reduced map-side.
    """
    pct = F.col("percentage")
    best = F.min(F.struct(pct.isNull().alias("missing"), (-pct).alias("neg"),
                          F.col("language"), F.col("is_official"), pct))
    chosen = languages.groupBy("country_code").agg(best.alias("c"))
    return chosen.select("country_code", F.col("c.language").alias("language"),
                         F.col("c.is_official").alias("is_official"),
                         F.col("c.percentage").alias("percentage"))


def duplicate_country_codes(countries: DataFrame) -> DataFrame:
    agg = countries.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("country_name").alias("name_count"))
    return agg.where(F.col("line_count") >= 2)


def language_share_check(languages: DataFrame) -> DataFrame:
    agg = languages.groupBy("country_code").agg(
        F.sum("percentage").cast("decimal(14,1)").alias("total_percentage"),
        F.count(F.lit(1)).alias("language_lines"))
    return agg.where(F.col("total_percentage") > F.lit(100.0).cast("decimal(4,1)"))
