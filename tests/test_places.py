"""Geohash centres and distances to offers.  All places and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartcast.functions.geohash import ALPHABET, cell_centre, distance_km, known_place
from cartcast.operators import places


def halved(text):
    """The centre found by halving the intervals bit by bit."""
    spans = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = [ALPHABET.index(c) >> s & 1 for c in text.lower() for s in (4, 3, 2, 1, 0)]
    for i, bit in enumerate(bits):
        span = spans[i % 2]
        span[1 - bit] = sum(span) / 2
    return sum(spans[1]) / 2, sum(spans[0]) / 2


def test_centres_match_halving(spark):
    texts = ["s", "ezs42", "9q8yyk8", "zzzzzzzzzzzz", "0", "\t EZS42 ", "u4pruydqqvj", "7b" * 500, *ALPHABET]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cell_centre(known_place(F.col("t"))).alias("c"))
    for text, centre in rows.collect():
        assert (centre.lat, centre.lon) == pytest.approx(halved(text.strip()), abs=1e-12)
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("ezs4a",), ("ez s42",), ("ezs42\n",), ("K",)], "t string")
    assert {r[0] for r in odd.select(cell_centre(known_place(F.col("t")))).collect()} == {None}


def test_distance_is_measured_along_the_sphere(spark):
    def point(lat, lon):
        return F.struct(F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon"))

    found = spark.range(1).select(distance_km(point(0, 0), point(0, 90)), distance_km(point(90, 0), point(-90, 7)),
                                  distance_km(point(5, 179), point(5, 179))).first()
    assert tuple(found) == pytest.approx((math.pi / 2 * 6371, math.pi * 6371, 0))


def test_latest_place_and_nearest_offer(spark):
    def at(day, hour, late=0):
        return dt.datetime(2025, 1, day, hour), dt.datetime(2025, 1, day, hour, late)

    log = spark.createDataFrame(
        [(1, *at(1, 9), "ezs42"), (1, *at(2, 9), "u4pru"), (1, *at(2, 9, 5), "9q8yy"), (1, *at(2, 9, 5), "9Q8YZ"),
         (1, *at(2, 10), None), (1, *at(4, 0), "s"), (2, *at(1, 9), "none at all")],
        "user_id long, event_time timestamp_ntz, arrived_at timestamp_ntz, user_geohash string")
    days = [dt.date(2025, 1, d) for d in (2, 3, 4, 5)]
    pairs = spark.createDataFrame([(d, u, i) for d in days for u in (1, 2) for i in (10, 20)], "target_day date, user_id long, item_id long")
    offers = [(10, g + c + d) for g in ("ez", "9q") for c in ALPHABET for d in ALPHABET]  # several blocks
    catalog = spark.createDataFrame([*offers, *offers, (20, None)], "item_id long, item_geohash string")

    def expected(user, item, day):
        if user == 2 or item == 20:
            return None
        seen = halved({2: "ezs42", 3: "9q8yy", 4: "9q8yy", 5: "s"}[day.day])
        (a, b), radians = seen, math.radians
        return min(6371 * math.acos(min(1, math.sin(radians(a)) * math.sin(radians(x)) + math.cos(radians(a))
                                        * math.cos(radians(x)) * math.cos(radians(b - y)))) for x, y in (halved(g) for _, g in offers))

    for rows in (log, log.unionAll(log)):
        found = places.offer_distance(pairs, rows, catalog, days[0], days[-1]).collect()
        assert len(found) == pairs.count()
        for r in found:
            want = expected(r.user_id, r.item_id, r.target_day)
            assert r.distance_km == (want if want is None else pytest.approx(want, abs=1e-3))
