import pytest
from gazetteer.operators.relational import cast_int_column


def test_strict_cast_fails_on_bad_text_and_passes_on_nulls(spark):
    good = spark.createDataFrame([("+030001",), (None,), ("-7",)], "population string")
    assert {r.population for r in cast_int_column(good, "population").collect()} == {30001, None, -7}
    for text in ("12k", "", " 12", "2147483648"):
        bad = good.union(spark.createDataFrame([(text,)], "population string"))
        assert cast_int_column(bad, "population", strict=False).where("population IS NULL").count() == 2
        with pytest.raises(Exception, match="not a valid int"):
            cast_int_column(bad, "population").collect()
