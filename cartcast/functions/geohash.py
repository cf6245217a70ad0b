"""Geohash text to coordinates, and distances on a sphere, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.timeparse import TRIM_CHARACTERS

# The 32 characters of a geohash in the order of their values, 0 to 31.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
KNOWN_PLACE = r"^[0-9b-hjkmnp-zB-HJKMNP-Z]+\z"
EARTH_RADIUS_KM = 6371.0

# A character holds five bits that belong to the two axes in turn.  The axis that comes first gets
# bits 4, 2 and 0, the other one bits 3 and 1; these texts hold those parts for every character.
_FIRST_AXIS = "".join(str((v >> 4 & 1) * 4 + (v >> 2 & 1) * 2 + (v & 1)) for v in range(32))
_SECOND_AXIS = "".join(str((v >> 3 & 1) * 2 + (v >> 1 & 1)) for v in range(32))
# Twenty characters give 50 bits an axis, about as many as a double holds: the centre of a
# smaller cell lies within a millionth of a millimetre.
_USED_CHARACTERS = 20


def known_place(geohash: Column) -> Column:
    """The geohash trimmed and in lower case, or null if it is empty or has a foreign character."""
    text = F.trim(geohash, F.lit(TRIM_CHARACTERS))
    return F.when(text.rlike(KNOWN_PLACE), F.lower(text))


def _share(place: Column, first: bool) -> Column:
    """Where the cell's centre lies on one axis, from 0 to 1; longitude has the first bit."""
    text = F.left(place, F.lit(_USED_CHARACTERS))
    parts = {True: F.translate(text, ALPHABET, _FIRST_AXIS), False: F.translate(text, ALPHABET, _SECOND_AXIS)}

    def bits(characters: Column) -> Column:
        return F.floor((characters * 5 + (1 if first else 0)) / 2)

    def part(i: Column) -> Column:
        own = F.when(i % 2 == (1 if first else 0), F.substr(parts[True], i, F.lit(1)))
        return own.otherwise(F.substr(parts[False], i, F.lit(1))).cast("double") * F.pow(F.lit(2.0), -bits(i))

    n = F.length(text)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0), lambda sum_, i: sum_ + part(i))
    return total + F.pow(F.lit(2.0), -bits(n) - 1)


def cell_centre(place: Column) -> Column:
    """``struct(lat, lon)`` in degrees of a place from ``known_place``; null for null."""
    centre = F.struct((_share(place, False) * 180 - 90).alias("lat"), (_share(place, True) * 360 - 180).alias("lon"))
    return F.when(place.isNotNull(), centre)


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two ``struct(lat, lon)`` (haversine form); null if either is null."""
    def half_sine(x: Column, y: Column) -> Column:
        return F.pow(F.sin(F.radians(x - y) / 2), F.lit(2.0))

    h = half_sine(a["lat"], b["lat"]) + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half_sine(a["lon"], b["lon"])
    return F.when(h.isNotNull(), F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM))
