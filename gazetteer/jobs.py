"""Job entry points over a folder of landed tables.

Every function takes a SparkSession and ``tables_dir``, the folder holding
``city_lines.parquet``, ``country_lines.parquet`` and
``country_language_lines.parquet``, and returns the job's result as a
DataFrame. Jobs that write (report folders, the stored city table, exports)
take an output path; without one they write into a fresh folder under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.functions.time import utc_instant
from gazetteer.operators import relational as rel
from gazetteer.plans import batch, cities, city_table, countries, deliveries, geography
from gazetteer.plans import history, linkage, names, sketches
from gazetteer.sources import landed, storage
from gazetteer.sources.layouts import COUNTRY, COUNTRY_LANGUAGE
from gazetteer.sources.sinks import dialect_line, read_lines, tsv_lines, write_lines, write_tsv
from gazetteer.sources.text_files import read_delimited_folders, scan_text_files


#: City lines that one task sorts at most, about, where the lines of a city must be in order.
LINES_PER_TASK = 500_000


# -- shared inputs ---------------------------------------------------------------

def _parsed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.parse_city_lines(landed.city_lines(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.current_cities(_parsed_cities(spark, tables_dir))


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.parse_country_lines(landed.country_lines(spark, tables_dir))


def _languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.parse_country_language_lines(landed.country_language_lines(spark, tables_dir))


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    return path or storage.shared_work_dir(spark, name)


# -- parsing and quarantine ------------------------------------------------------

def parse_city_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cities(spark, tables_dir)


def _stored(spark: SparkSession, df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table (failing if it exists) and read it back."""
    path = _out(spark, output, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _report(spark: SparkSession, report: DataFrame, invalid: DataFrame, output: str | None,
            name: str) -> DataFrame:
    """Write ``report`` as a sorted tab-separated folder and the invalid input
    lines beside it (``_quarantine`` after its name), and return the report. It is
    computed once, into a work table that both the folder and the caller read."""
    path = _out(spark, output, name).rstrip("/")
    rows = _stored(spark, report, None, name)
    _stored(spark, invalid, f"{path}_quarantine", name)
    write_tsv(rows, path)
    return rows


def _city_report(spark: SparkSession, tables_dir: str, report: Callable[[DataFrame], DataFrame],
                 output: str | None, name: str) -> DataFrame:
    """:func:`_report` of the current cities. The lines are parsed once, into a work
    table that the report and the quarantine both read."""
    lines = storage.shared_work_dir(spark, "city_lines")
    city_table.add_lines(landed.city_lines(spark, tables_dir), lines)
    return _report(spark, report(city_table.current_table(spark, lines)), city_table.quarantined_lines(spark, lines),
                   output, name)


def _invalid_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.quarantine_reference_lines(
        landed.country_lines(spark, tables_dir), landed.country_language_lines(spark, tables_dir))


def quarantine_city_lines(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """Invalid city lines with their reasons, written to their own table."""
    return _stored(spark, cities.quarantine_city_lines(landed.city_lines(spark, tables_dir)), output, "quarantine_city_lines")


def parse_country_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _countries(spark, tables_dir)


def parse_country_language_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _languages(spark, tables_dir)


def quarantine_reference_lines(spark: SparkSession, tables_dir: str,
                               output: str | None = None) -> DataFrame:
    """Invalid country and language lines with their reasons, written to
    their own table."""
    return _stored(spark, _invalid_reference(spark, tables_dir), output, "quarantine_reference_lines")


def city_population_values(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return deliveries.city_population_values(landed.city_lines(spark, tables_dir), strict)


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country lines split by the declared layout: code and decoded name."""
    return rel.project_columns(_countries(spark, tables_dir), ["country_code", "country_name"])


# -- the current city table ------------------------------------------------------

def load_cities(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Add the landed city lines to the stored city table and return the current
    version of each city. The invalid lines are stored with their reasons
    (``city_table.quarantined_lines``)."""
    root = _out(spark, table_root, "cities")
    city_table.add_lines(landed.city_lines(spark, tables_dir), root, load="landed")
    return city_table.current_table(spark, root)


def withdraw_city_file(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                       table_root: str | None = None) -> DataFrame:
    """Load the landed city lines, then back one delivered file (by default the last
    that landed) out of the stored table. Returns every city that this restores to its
    version from another file, or removes."""
    root = _out(spark, table_root, "cities")
    city_table.add_lines(landed.city_lines(spark, tables_dir), root, load="landed")
    lines = city_table.stored_lines(spark, root)
    file_name = file_name or city_table.last_received_file(lines)
    changed = _stored(spark, city_table.withdrawal(lines, file_name), None, "withdrawn_file")
    city_table.withdraw_file(spark, root, file_name)
    return changed


def link_city_records(spark: SparkSession, tables_dir: str, records: DataFrame, key: list[str],
                      weights_path: str | None = None) -> DataFrame:
    """The most probable current city of each record of a list without ids. The learnt
    weights are written to ``weights_path``."""
    links, weights = linkage.link_cities(records, _current(spark, tables_dir), key)
    _stored(spark, weights, weights_path, "match_weights")
    return links


def cities_as_of(spark: SparkSession, tables_dir: str, at: str = "2025-07-01 00:00:00") -> DataFrame:
    return cities.cities_as_of(_parsed_cities(spark, tables_dir), utc_instant(at))


def city_changes_since(spark: SparkSession, tables_dir: str,
                       since: str = "2026-06-01 00:00:00") -> DataFrame:
    return history.city_changes_since(_parsed_cities(spark, tables_dir), utc_instant(since))


def city_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Version history of every city, written as a Parquet table."""
    path = _out(spark, output, "city_history")
    history.city_history(_parsed_cities(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def city_knowledge_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """What held when, and when that was known, written as a Parquet table."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     landed.read_table(spark, tables_dir, landed.CITY_LINES).count() // LINES_PER_TASK)
    return _stored(spark, history.knowledge_history(_parsed_cities(spark, tables_dir), partitions), output,
                   "city_knowledge_history")


def population_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.population_changes(_parsed_cities(spark, tables_dir))


def city_counts_per_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.city_counts_per_country_day(landed.city_lines(spark, tables_dir), _parsed_cities(spark, tables_dir))


def population_jumps(spark: SparkSession, tables_dir: str, spreads: float = 5.0) -> DataFrame:
    return history.population_jumps(_parsed_cities(spark, tables_dir), spreads)


def new_cities_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.new_cities_per_month(_parsed_cities(spark, tables_dir))


# -- city reports ----------------------------------------------------------------

def large_cities(spark: SparkSession, tables_dir: str, threshold: int = 30000,
                 output: str | None = None) -> DataFrame:
    return _city_report(spark, tables_dir, lambda current: cities.large_cities(current, threshold), output, "large_cities")


def district_cities(spark: SparkSession, tables_dir: str,
                    output: str | None = None) -> DataFrame:
    return _city_report(spark, tables_dir, cities.district_cities, output, "district_cities")


def cities_per_district(spark: SparkSession, tables_dir: str,
                        output: str | None = None) -> DataFrame:
    return _city_report(spark, tables_dir, cities.cities_per_district, output, "cities_per_district")


def cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.cities_per_country(_current(spark, tables_dir))


def cities_per_country_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.cities_per_country_district(_current(spark, tables_dir))


def districts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.districts_per_country(_current(spark, tables_dir))


def large_city_counts(spark: SparkSession, tables_dir: str, threshold: int = 30000) -> DataFrame:
    return cities.large_city_counts(_current(spark, tables_dir), threshold)


def largest_city_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.largest_city_per_country(_current(spark, tables_dir))


def top_cities_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return cities.top_cities_per_country(_current(spark, tables_dir), k)


def top_cities_overall(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return cities.top_cities_overall(_current(spark, tables_dir), k)


def district_population_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.district_population_rank(_current(spark, tables_dir))


def rank_size_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.rank_size_per_country(_current(spark, tables_dir))


def survey_city_sample(spark: SparkSession, tables_dir: str, draws: int = 1000) -> DataFrame:
    return cities.survey_sample(_current(spark, tables_dir), draws)


def district_seats(spark: SparkSession, tables_dir: str, seats: int = 200) -> DataFrame:
    return cities.district_seats(_current(spark, tables_dir), seats)


def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.city_name_collisions(_current(spark, tables_dir))


def similar_city_names(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    return names.similar_names(_current(spark, tables_dir), threshold)


def duplicate_city_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.duplicate_city_candidates(_current(spark, tables_dir))


def population_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.population_histogram(_current(spark, tables_dir))


def population_quantiles_approx(spark: SparkSession, tables_dir: str,
                                probabilities: tuple[float, ...] = sketches.DEFAULT_PROBABILITIES,
                                relative_error: float = 0.001) -> DataFrame:
    return sketches.population_quantiles_approx(_current(spark, tables_dir), probabilities, relative_error)


def distinct_districts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.distinct_districts_approx(_current(spark, tables_dir))


def distinct_names_in_span(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (1, 7, 30, 365),
                           summaries: str | None = None) -> DataFrame:
    """Different city names delivered in the days up to each landing day, estimated from
    the stored summaries after adding those of the given lines."""
    summaries = _out(spark, summaries, "daily_names")
    sketches.add_daily_names(_parsed_cities(spark, tables_dir), summaries)
    return sketches.distinct_names_in_span(spark.read.parquet(summaries), lengths)


def frequent_city_names_approx(spark: SparkSession, tables_dir: str, support: float = 0.001,
                               error: float = 0.0001) -> DataFrame:
    return sketches.frequent_city_names_approx(_current(spark, tables_dir), support, error)


# -- country and language reports ------------------------------------------------

def official_language_countries(spark: SparkSession, tables_dir: str, language: str = "English",
                                flag: str = "T", output: str | None = None) -> DataFrame:
    return _report(spark, countries.official_language_countries(
        _countries(spark, tables_dir), _languages(spark, tables_dir), language, flag),
                   _invalid_reference(spark, tables_dir), output, "official_language_countries")


def official_language_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.official_language_all_countries(
        _countries(spark, tables_dir), _languages(spark, tables_dir))


def continent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.continent_summary(_countries(spark, tables_dir))


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.region_summary(_countries(spark, tables_dir))


def gnp_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.gnp_per_capita(_countries(spark, tables_dir))


def gnp_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.gnp_change(_countries(spark, tables_dir))


def official_languages_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.official_languages_per_country(_languages(spark, tables_dir))


def multilingual_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.multilingual_countries(_countries(spark, tables_dir),
                                            _languages(spark, tables_dir))


def language_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.language_speakers(_countries(spark, tables_dir), _languages(spark, tables_dir))


def dominant_language_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.dominant_language_per_country(_languages(spark, tables_dir))


def duplicate_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.duplicate_country_codes(_countries(spark, tables_dir))


def language_share_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.language_share_check(_languages(spark, tables_dir))


# -- cities with their countries -------------------------------------------------

def capital_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.capital_cities(_countries(spark, tables_dir), _current(spark, tables_dir))


def capitals_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.capitals_missing(_countries(spark, tables_dir), _current(spark, tables_dir))


def cities_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.cities_with_country(_current(spark, tables_dir), _countries(spark, tables_dir))


def cities_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.cities_per_continent(_current(spark, tables_dir), _countries(spark, tables_dir))


def orphan_city_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.orphan_city_countries(_current(spark, tables_dir),
                                           _countries(spark, tables_dir))


def countries_without_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.countries_without_cities(_current(spark, tables_dir),
                                              _countries(spark, tables_dir))


def official_language_cities(spark: SparkSession, tables_dir: str,
                             language: str = "English") -> DataFrame:
    return geography.official_language_cities(_current(spark, tables_dir),
                                              _languages(spark, tables_dir), language)


def urban_population_by_official_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.urban_population_by_official_language(_current(spark, tables_dir),
                                                           _languages(spark, tables_dir))


def country_profiles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The country table for lookups and dashboards, written as Parquet."""
    profiles = geography.country_profiles(_countries(spark, tables_dir), _languages(spark, tables_dir),
                                          _current(spark, tables_dir))
    return _stored(spark, profiles, output, "country_profiles")


def urban_share_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.urban_share_per_country(_current(spark, tables_dir),
                                             _countries(spark, tables_dir))


# -- deliveries ------------------------------------------------------------------

def late_city_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_city_files(landed.city_lines(spark, tables_dir))


def redelivered_city_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivered_city_files(landed.city_lines(spark, tables_dir))


def validate_city_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.validate_city_files(landed.city_lines(spark, tables_dir))


def landing_volume_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.landing_volume_per_day(landed.city_lines(spark, tables_dir))


# -- generic operators over the landed tables ------------------------------------

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid city lines reduced to (country_code, name), duplicates kept."""
    return rel.project_columns(_parsed_cities(spark, tables_dir), ["country_code", "name"])


def cast_int_column(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The population text of well-formed 5-field city lines converted to an
    integer. Bad text gives null, or with ``strict`` fails the job."""
    values = deliveries.city_population_values(landed.city_lines(spark, tables_dir))
    texts = values.select("file_name", "line_no", F.col("population_text").alias("population"))
    return rel.cast_int_column(texts, "population", strict=strict)


def filter_greater_than(spark: SparkSession, tables_dir: str, threshold: int = 30000) -> DataFrame:
    current = _current(spark, tables_dir)
    return rel.filter_greater_than(current, "population", threshold).select("id", "population")


def filter_equals_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = rel.filter_equals_all(_languages(spark, tables_dir),
                                   {"language": "English", "is_official": "T"})
    return chosen.select("line_no", "country_code", "language", "is_official")


def join_inner_equi(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir).select("id", "country_code")
    names = _countries(spark, tables_dir).select("country_code", "country_name")
    return rel.join_inner_equi(current, names, "country_code").select(
        "id", "country_code", "country_name")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.count_by_key(_current(spark, tables_dir), "country_code", "row_count")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.sort_by_key(_current(spark, tables_dir).select("name", "id"), ["name", "id"])


# -- writers ---------------------------------------------------------------------

def sink_tsv(spark: SparkSession, tables_dir: str, output: str | None = None,
             threshold: int = 30000) -> DataFrame:
    """Write the large cities as headerless tab-separated text and return the
    lines read back."""
    path = _out(spark, output, "large_cities_tsv")
    write_lines(tsv_lines(cities.large_cities(_current(spark, tables_dir), threshold)), path)
    return read_lines(spark, path)


def export_city_file(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The current city table as lines of the landing dialect, written as a
    text folder ordered by id; returns (id, line)."""
    current = _current(spark, tables_dir)
    lines = current.select("id", dialect_line(
        current, ["id", "name", "country_code", "district", "population"]).alias("line"))
    lines = _stored(spark, lines, None, "city_export_rows")
    write_lines(lines.orderBy("id"), _out(spark, output, "city_export"))
    return lines


def run_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                resume: bool = False) -> DataFrame:
    """The report batch over the landed tables; returns (report, line)."""
    root = _out(spark, output_root, "reports")
    return batch.run_reports(
        spark, landed.city_lines(spark, tables_dir), landed.country_lines(spark, tables_dir),
        landed.country_language_lines(spark, tables_dir), root, resume=resume)


# -- delivered text files --------------------------------------------------------

def scan_city_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of delivered city text files as (file_name, line_no, line)."""
    return scan_text_files(spark, folder)


def run_reports_from_files(spark: SparkSession, cities_path: str, countries_path: str,
                           languages_path: str, output_root: str | None = None,
                           file_times: DataFrame | None = None, escapes: bool = True) -> DataFrame:
    """The report batch over three folders of delivered text files.

    ``file_times`` has ``file_name``, ``as_of`` and ``received_at`` of the city files;
    without it, both times are when a file was last written. With ``escapes`` off, the
    language report reads files whose writers did not escape commas.
    """
    if file_times is None:
        written = F.col("_metadata.file_modification_time")
        file_times = spark.read.text(cities_path).select(
            F.col("_metadata.file_name").alias("file_name"), written.alias("as_of"),
            written.alias("received_at")).distinct()
    return batch.run_reports(
        spark, scan_text_files(spark, cities_path).join(file_times, "file_name", "left"),
        scan_text_files(spark, countries_path), scan_text_files(spark, languages_path),
        _out(spark, output_root, "reports"), escapes=escapes)


def country_languages_from_folders(spark: SparkSession, countries_path: str, languages_path: str,
                                   quarantine_path: str | None = None) -> DataFrame:
    """Read the country and language folders in one job, each by its own
    layout, and pair the valid records by country code. Invalid lines of both
    are written under ``quarantine_path`` when given."""
    parts = read_delimited_folders(spark, {
        "countries": (countries_path, COUNTRY),
        "languages": (languages_path, COUNTRY_LANGUAGE)})
    (country_rows, country_bad), (language_rows, language_bad) = (
        parts["countries"], parts["languages"])
    if quarantine_path:
        bad = country_bad.unionByName(language_bad)
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return countries.country_language_pairs(country_rows, language_rows)
