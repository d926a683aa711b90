"""Seats are given out as if one by one."""

import random
from fractions import Fraction

import pytest

from gazetteer.plans.cities import district_seats

SCHEMA = "country_code string, district string, population int"


def one_by_one(people, seats):
    won = dict.fromkeys(people, 0)
    for _ in range(seats if any(p > 0 for p in people.values()) else 0):
        best = min((d for d in people if people[d] > 0),
                   key=lambda d: (-Fraction(people[d], won[d] + 1), d is not None, (d or "").encode()))
        won[best] += 1
    return won


@pytest.mark.parametrize("seats", [1, 7, 60])
def test_equals_giving_seats_one_by_one(spark, seats):
    rng = random.Random(seats)
    countries = {None: {"a": 10, "b": 10, None: 10}, "EMPTY": {"a": 0, "b": -5}, "BIG": {"a": 2**31 - 1, "b": 2**31 - 2, "é": 1}}
    countries |= {f"C{i}": {f"d{j}": rng.choice([0, 6, 12, 30, rng.randint(1, 10**6)]) for j in range(rng.randint(1, 90))}
                  for i in range(12)}
    rows = [(c, d, p) for c, own in countries.items() for d, p in own.items()]
    got = {(r.country_code, r.district): (r.population, r.seats)
           for r in district_seats(spark.createDataFrame(rows, SCHEMA), seats).collect()}
    assert got == {(c, d): (own[d], n) for c, own in countries.items() for d, n in one_by_one(own, seats).items()}
