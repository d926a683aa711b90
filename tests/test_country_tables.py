"""Trends, rank-size fits, profiles and report folders on made-up rows."""

import datetime as dt
import math
import os

import pytest
from landed_lines import city_lines

from gazetteer import jobs
from gazetteer.plans import cities, countries

HEADER = "x,header"


def test_rank_size(spark):
    rows = [("zipf", i, 5040 // i) for i in range(1, 8)] + [("even", 10 + i, 7) for i in range(3)]
    rows += [("one", 20, 5), ("one", 21, 0), (None, 30, 9), (None, 31, 3)]
    current = spark.createDataFrame(rows, "country_code string, id bigint, population int")
    got = {r.country_code: r for r in cities.rank_size_per_country(current).collect()}
    assert set(got) == {"zipf", "even", None}
    assert got["zipf"].exponent == pytest.approx(1) and got["zipf"].r_squared == pytest.approx(1)
    assert (got["even"].exponent, got["even"].r_squared) == (0, None)
    assert got[None].exponent == pytest.approx(math.log(3) / math.log(2)) and got[None].city_count == 2


def _country(code, name, capital):
    return f"{code},{name},Asia,South,1.00,\\N,10,\\N,1.00,\\N,x,y,z,{capital},XX"


@pytest.mark.parametrize("name", ["large_cities", "district_cities", "cities_per_district", "official_language_countries"])
def test_reports_write_their_folder_and_quarantine(spark, data_root, scratch, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/sf0.001", output=f"{scratch}/out")
    assert spark.read.text(f"{scratch}/out").count() == rows.count() > 0
    assert spark.read.parquet(f"{scratch}/out_quarantine").count() > 0


def test_reports_from_text_folders_without_escapes(spark, scratch):
    texts = {"cities": "1,Alder,AAA,North,40000\nbad\n", "countries": _country("AAA", "Ay\\, The", 1) + "\nB\n",
             "languages": "AAA,English,T,1.0\nAAA,English,T\n"}
    for name, text in texts.items():
        os.mkdir(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/{name}.txt", "w", encoding="utf-8") as file:
            file.write(text)
    folders = [f"{scratch}/{name}" for name in texts]
    rows = jobs.run_reports_from_files(spark, *folders, f"{scratch}/out", escapes=False).collect()
    assert sorted(map(tuple, rows)) == [
        ("cities_per_district", "North\t1"), ("district_cities", "North\tAlder"), ("large_cities", "Alder\t40000"),
        *[("official_language_countries", "AAA\tAy\\\tEnglish")] * 2]
    # Lines that the report read are not in the quarantine.
    invalid = spark.read.parquet(f"{scratch}/out/_quarantine/reference_lines").collect()
    assert [(r.source, r.line, r.reason) for r in invalid] == [("country_lines", "B", "field_count")]
