"""Geohash cells: text of 32 letters and digits, each of which halves a cell five times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def is_geohash(text: Column) -> Column:
    """Whether ``text`` is a geohash of any length; case does not matter."""
    return F.coalesce(F.lower(text).rlike(f"^[{ALPHABET}]+\\z"), F.lit(False))


def centre(text: Column) -> Column:
    """``lat`` and ``lon`` of the centre of a geohash cell, in degrees."""
    cell = lambda x, y, x_size, y_size: F.struct(
        x.alias("x"), y.alias("y"), x_size.alias("x_size"), y_size.alias("y_size")
    )

    def finer(area: Column, letter: Column) -> Column:
        # Bits alternate between the directions, and each character has five, so the next one swaps them.
        number = F.instr(F.lit(ALPHABET), letter) - 1
        bit = lambda i: F.shiftright(number, i).bitwiseAND(1)
        x = area["x"] + area["x_size"] * (bit(4) * 4 + bit(2) * 2 + bit(0)) / 8
        y = area["y"] + area["y_size"] * (bit(3) * 2 + bit(1)) / 4
        return cell(y, x, area["y_size"] / 4, area["x_size"] / 8)

    def middle(area: Column) -> Column:
        x, y = area["x"] + area["x_size"] / 2, area["y"] + area["y_size"] / 2
        even = F.length(text) % 2 == 0
        return F.struct(F.when(even, y).otherwise(x).alias("lat"), F.when(even, x).otherwise(y).alias("lon"))

    world = cell(*(F.lit(float(x)) for x in (-180, -90, 360, 180)))
    letters = F.regexp_extract_all(F.lower(text), F.lit("(.)"), 1)
    return F.aggregate(letters, world, finer, middle)
