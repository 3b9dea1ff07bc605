"""Vehicle numbers that may be one number typed in two ways.

A VIN carries a check digit in its ninth place, so of two numbers that differ in one character
the one whose check digit is right is likely the true one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import is_real_vin

VIN_LENGTH = 17
# What each character counts in the check digit, and the weight of each place.
VIN_CHARACTERS = "0123456789ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_VALUES = "012345678912345678123457923456789"
VIN_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
CHECK_PLACE = 9


def check_digit(vin: Column) -> Column:
    """The check digit that a well-formed VIN should have in its ninth place."""
    values = F.translate(vin, VIN_CHARACTERS, VIN_VALUES)
    weighted = [F.substring(values, place, 1).cast("int") * weight for place, weight in enumerate(VIN_WEIGHTS, 1) if weight]
    rest = reduce(Column.__add__, weighted) % 11
    return F.when(rest == 10, "X").otherwise(rest.cast("string"))


def _without_place(vin: str) -> Column:
    """The VIN without the character at ``position``."""
    return F.concat(F.substring(vin, 1, F.col("position") - 1), F.substring(vin, F.col("position") + 1, VIN_LENGTH))


def vin_typing_errors(vehicles: DataFrame, vin: str = "VIN") -> DataFrame:
    """Pairs of real VINs that differ in exactly one character, the ``position`` where they do,
    and the one that is likely right: the only one with a valid check digit, else NULL.

    Every VIN is listed under each of the 17 texts that are left when one character is taken
    out.  VINs that meet there differ in that character alone, so at most 33 can meet, however
    many vehicles there are.  The texts meet by their hash and are compared afterwards.
    Repeated VINs count once."""
    vins = vehicles.where(is_real_vin(vin)).select(F.col(vin).alias("vin")).distinct()
    places = vins.select("vin", F.explode(F.sequence(F.lit(1), F.lit(VIN_LENGTH))).alias("position"))
    listed = places.select("vin", "position", F.xxhash64("position", _without_place("vin")).alias("rest"))
    other = listed.withColumnRenamed("vin", "vin_b").hint("merge")  # 17 times as large as Spark takes it for
    pairs = listed.withColumnRenamed("vin", "vin_a").join(other, ["position", "rest"]).where(
        (F.col("vin_a") < F.col("vin_b")) & (_without_place("vin_a") == _without_place("vin_b")))
    valid_a, valid_b = (F.substring(name, CHECK_PLACE, 1) == check_digit(F.col(name)) for name in ("vin_a", "vin_b"))
    likely = F.when(valid_a & ~valid_b, F.col("vin_a")).when(valid_b & ~valid_a, F.col("vin_b"))
    return pairs.select("vin_a", "vin_b", "position", likely.alias("likely_vin"))
