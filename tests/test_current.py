"""The current-version rule and the stored city table's upsert."""

import os

from landed_lines import city_lines

from gazetteer.plans import cities


def _rows():
    # Made-up deliveries: id 1 changes, id 2 arrives in a late file, id 3 in a
    # file that landed twice, id 4 only in an invalid line.
    return [
        ("a.txt", 1, "1,Alder,AAA,North,100", "2025-01-01", "2025-01-02"),
        ("a.txt", 2, "2,Birch,AAA,North,200", "2025-01-01", "2025-01-02"),
        ("b.txt", 1, "1,Alder,AAA,South,150", "2025-02-01", "2025-02-02"),
        ("late.txt", 1, "2,Birch Old,AAA,North,190", "2024-12-01", "2025-03-01"),
        ("late.txt", 2, "1,Alder Old,AAA,North,90", "2024-12-01", "2025-03-01"),
        ("c.txt", 1, "3,Cedar,BBB,East,300", "2025-02-01", "2025-02-03"),
        ("c.txt", 1, "3,Cedar,BBB,East,300", "2025-02-01", "2025-02-03"),
        ("c.txt", 2, "4,Dale,BBB,East,12k", "2025-02-01", "2025-02-03"),
        ("d.txt", 1, "5,Elm,CCC,West,1", "2025-02-01", "2025-02-03"),
        ("e.txt", 1, "5,Elm,CCC,West,2", "2025-02-01", "2025-02-03"),
        ("e.txt", 2, "5,Elm,CCC,West,3", "2025-02-01", "2025-02-03"),
    ]


def test_latest_version_wins(spark):
    current = {r.id: r for r in cities.current_cities(
        cities.parse_city_lines(city_lines(spark, _rows()))).collect()}
    assert set(current) == {1, 2, 3, 5}
    assert (current[1].district, current[1].population, current[1].file_name) == ("South", 150, "b.txt")
    assert current[2].name == "Birch"          # a late file does not replace it
    assert current[3].population == 300
    assert (current[5].file_name, current[5].line_no, current[5].population) == ("e.txt", 2, 3)
