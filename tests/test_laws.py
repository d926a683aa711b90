"""Laws that tie the jobs together."""

import pytest
from pyspark.sql import functions as F

from gazetteer import jobs
from gazetteer.plans import cities
from gazetteer.sources import landed


def test_export_parses_back_to_the_current_table(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    exported = jobs.export_city_file(spark, tables, f"{scratch}/export")
    rows = exported.select(F.lit("export.txt").alias("file_name"), F.col("id").alias("line_no"),
                           "line", F.current_timestamp().alias("as_of"),
                           F.current_timestamp().alias("received_at"))
    back = cities.parse_city_lines(rows).select("id", *cities.CITY_VALUES)
    current = jobs.load_cities(spark, tables, f"{scratch}/table").select("id", *cities.CITY_VALUES)
    assert back.exceptAll(current).count() == 0 and current.exceptAll(back).count() == 0
    written = spark.read.text(f"{scratch}/export").count()
    assert written == current.count()


def test_quarantine_and_parse_partition_the_lines(spark, data_root):
    tables = f"{data_root}/odd"
    total = landed.city_lines(spark, tables).count()
    assert (jobs.parse_city_lines(spark, tables).count()
            + jobs.quarantine_city_lines(spark, tables).count()) == total
    refs = (landed.country_lines(spark, tables).count()
            + landed.country_language_lines(spark, tables).count())
    assert (jobs.parse_country_lines(spark, tables).count()
            + jobs.parse_country_language_lines(spark, tables).count()
            + jobs.quarantine_reference_lines(spark, tables).count()) == refs


def test_strict_population_values_fail(spark, data_root):
    with pytest.raises(Exception):
        jobs.city_population_values(spark, f"{data_root}/odd", strict=True).count()


def test_history_ends_in_the_current_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    last = jobs.city_history(spark, tables).where("is_current").select("id", *cities.CITY_VALUES)
    current = jobs.load_cities(spark, tables).select("id", *cities.CITY_VALUES)
    assert last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0


def test_as_of_after_everything_is_the_current_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    late = jobs.cities_as_of(spark, tables, at="2999-01-01 00:00:00")
    current = cities.current_cities(jobs.parse_city_lines(spark, tables))
    assert late.exceptAll(current).count() == 0 and current.exceptAll(late).count() == 0
