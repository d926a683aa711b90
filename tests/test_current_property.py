"""Property: the current city table equals a brute-force application of the
current-version rule, whatever the deliveries."""

from landed_lines import city_lines
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gazetteer.plans import cities

# Made-up deliveries: few ids, days and files, so ties and repeats are common.
line = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c\\,d", "\\N"]),
                 st.integers(0, 99999))
delivery = st.tuples(st.sampled_from(["f1.txt", "f2.txt", "f3.txt"]), st.integers(1, 4),
                     st.integers(1, 4), st.lists(line, min_size=1, max_size=5))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(delivery, min_size=1, max_size=6))
def test_current_rule(spark, deliveries):
    rows, versions = [], {}
    for file_name, as_day, late_days, lines in deliveries:
        as_of, received = f"2025-01-0{as_day}", f"2025-01-0{as_day + late_days}"
        for n, (cid, name, pop) in enumerate(lines, start=1):
            rows.append((file_name, n, f"{cid},{name},AAA,North,{pop}", as_of, received))
    # Within one file a line number has one text: keep the first delivery's.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    rows = [first[(r[0], r[1])] for r in rows]
    for file_name, n, text, as_of, received in rows:
        cid, name, _, _, pop = text.replace("\\,", "\0").split(",")
        key = (as_of, received, file_name, n)
        if cid not in versions or key > versions[cid][0]:
            decoded = None if name == "\\N" else name.replace("\0", ",")
            versions[cid] = (key, decoded, int(pop))
    got = {r.id: (r.name, r.population, r.file_name, r.line_no)
           for r in cities.current_cities(cities.parse_city_lines(city_lines(spark, rows))).collect()}
    want = {int(k): (v[1], v[2], v[0][2], v[0][3]) for k, v in versions.items()}
    assert got == want
