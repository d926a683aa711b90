"""The report batch: folders, ordering, failure and resume."""

import os

import pytest
from landed_lines import city_lines, ref_lines

HEADER = ("Code,Name,Continent,Region,SurfaceArea,IndepYear,Population,LifeExpectancy,"
          "GNP,GNPOld,LocalName,GovernmentForm,HeadOfState,Capital,Code2")


def _inputs(spark):
    # Made-up cities and reference lines.
    cities = [("a.txt", 1, "1,Alder,AAA,North,40000", "2025-01-01", "2025-01-02"),
              ("a.txt", 2, "2,Birch,AAA,North,100", "2025-01-01", "2025-01-02"),
              ("a.txt", 3, "3,Cedar,BBB,\\N,50000", "2025-01-01", "2025-01-02"),
              ("a.txt", 4, "bad line", "2025-01-01", "2025-01-02")]
    country = ref_lines(spark, [HEADER, "AAA,Ay\\, The,Asia,S,1.00,\\N,10,\\N,1.00,\\N,x,y,z,1,XX"])
    langs = ref_lines(spark, ["CountryCode,Language,IsOfficial,Percentage", "AAA,English,T,1.0"],
                      "l.txt")
    return city_lines(spark, cities), country, langs


def _folder_text(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)


def test_single_report_writes_its_folder(spark, scratch, data_root):
    from gazetteer import jobs
    out = f"{scratch}/large"
    df = jobs.large_cities(spark, f"{data_root}/sf0.001", output=out)
    lines = _folder_text(out).splitlines()
    assert len(lines) == df.count()
    assert lines == sorted(lines, key=lambda x: [p.encode() for p in x.split("\t")])
    with pytest.raises(Exception):
        jobs.large_cities(spark, f"{data_root}/sf0.001", output=out)
