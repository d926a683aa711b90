from gazetteer.plans.names import similar_names, similar_pairs


def test_threshold_is_met_exactly_and_case_does_not_count(spark):
    rows = [(1, "AAA", "abc"), (2, "AAA", "ABC"), (3, "AAA", "abd"), (4, "AAA", "abc"), (5, "BBB", "abc"), (6, None, "abc"),
            (7, "AAA", None), (8, "AAA", ""), (9, "AAA", "xabc"), (10, "AAA", "é" * 3000), (11, "AAA", "É" * 2999)]
    current = spark.createDataFrame(rows, "id bigint, country_code string, name string")
    found = {(r.name_a, r.name_b): (r.similarity, r.cities_a, r.cities_b) for r in similar_names(current, 0.5).collect()}
    # abc has the pairs ^a ab bc c$; xabc has ^x xa ab bc c$, so that 3 of 6 are common.
    assert found == {("ABC", "abc"): (1.0, 1, 2), ("ABC", "xabc"): (0.5, 1, 1), ("abc", "xabc"): (0.5, 2, 1),
                     ("É" * 2999, "é" * 3000): (1.0, 1, 1)}
    assert {(r.name_a, r.name_b) for r in similar_names(current, 0.51).collect()} == {("ABC", "abc"), ("É" * 2999, "é" * 3000)}


def test_names_that_countries_share_are_compared_once(spark):
    """The result is that of each country on its own."""
    names = [f"{a}{b}{c}" for a in ("Oak", "Elm", "Ash") for b in ("ville", "field", "ford") for c in ("", " North", " South", "s")]
    rows = [(i, f"C{i % 7}", name) for i, name in enumerate(names * 7)]
    schema = "id bigint, country_code string, name string"
    found = {tuple(r) for r in similar_names(spark.createDataFrame(rows, schema)).collect()}
    assert found == {tuple(r) for c in range(7) for r in similar_names(
        spark.createDataFrame([r for r in rows if r[1] == f"C{c}"], schema)).collect()}
    pairs = similar_pairs(spark.createDataFrame(rows, schema).select("name").distinct(), [], 0.6)
    assert {(r.name_a, r.name_b) for r in pairs.collect()} == {r[1:3] for r in found}
