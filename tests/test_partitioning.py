"""Results do not depend on how many partitions the shuffles use."""

import pytest
from compare import rows_of

from gazetteer import jobs

NAMES = ["cities_per_district", "district_population_rank", "late_city_files", "city_history",
         "top_cities_per_country", "largest_city_per_country", "population_changes"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_for_any_partition_count(spark, data_root, name):
    tables = f"{data_root}/odd"
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows_of(getattr(jobs, name)(spark, tables).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
