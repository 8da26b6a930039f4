"""Geohash cells and prefix-based distances as native Spark expressions.

Both functions stay inside whole-stage code generation; no Python worker is
involved. A point is quantised to 30 bits per axis and the two axes are
interleaved into one 60-bit Morton code, longitude bit first, by looking up
each byte of an axis in a table of spread bytes. The geohash text is that code
in base 32 with the geohash alphabet; the common prefix of two 12-character
geohashes follows from the bit length of the XOR of their codes.

A NULL or NaN coordinate yields NULL; it never falls into a real cell.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Standard geohash alphabet (base 32, without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits that Spark's conv() uses for base 32, mapped onto the alphabet above.
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"

# Approximate distance in km for a common geohash prefix of p characters,
# p = 0..10 (the classic approximate-distance geohash table, in metres / 1000).
PREFIX_DISTANCE_KM = (
    20000.0, 5003.53, 625.441, 123.264, 19.545, 3.803, 0.61, 0.118, 0.019, 0.00371, 0.0006,
)
MAX_PREFIX = 10

# Bits per axis for a 12-character geohash (60 bits in total).
AXIS_BITS = 30
CODE_BITS = 2 * AXIS_BITS
_AXIS_MAX = (1 << AXIS_BITS) - 1


def _spread_byte(b: int) -> int:
    """Move bit i of a byte to bit 2i."""
    return sum(((b >> i) & 1) << (2 * i) for i in range(8))


# Spread value of every byte, built from the rule above.
SPREAD_TABLE = tuple(_spread_byte(b) for b in range(256))
# As SQL text, which Spark takes in at once; a column for each value takes the driver seconds to build.
_SPREAD_ARRAY = "array(" + ", ".join(f"{t}L" for t in SPREAD_TABLE) + ")"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_nan(c: Column) -> Column:
    """NaN becomes NULL, so that every later step propagates it as a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _quantise(value: Column, offset: float, span: float) -> Column:
    """floor((value + offset) / span * 2^30), clamped to [0, 2^30 - 1], as a long."""
    scaled = (value + F.lit(offset)) / F.lit(span) * F.lit(float(1 << AXIS_BITS))
    clamped = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(float(_AXIS_MAX)))
    # least() and greatest() skip NULLs; adding (scaled - scaled) brings a missing
    # value back (NULL stays NULL, an infinite value becomes NaN and then NULL).
    return F.floor(_no_nan(clamped + (scaled - scaled))).cast("long")


def _spread(v: Column) -> Column:
    table, out = F.expr(_SPREAD_ARRAY), None
    for k in range(4):
        byte = F.shiftright(v, 8 * k).bitwiseAND(F.lit(255))
        # get() is zero-based and gives NULL for a NULL index (element_at does not).
        part = F.shiftleft(F.get(table, byte.cast("int")), 16 * k)
        out = part if out is None else out.bitwiseOR(part)
    return out


def morton_code(lat, lon) -> Column:
    """60-bit interleaved code of a point, longitude bit first; NULL for no point."""
    lat, lon = _no_nan(_as_col(lat)), _no_nan(_as_col(lon))
    return F.shiftleft(_spread(_quantise(lon, 180.0, 360.0)), 1).bitwiseOR(
        _spread(_quantise(lat, 90.0, 180.0)))


def geohash(lat, lon, precision: int = 4) -> Column:
    """Standard geohash of ``precision`` characters (1 to 12); edge points go to the upper cell."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    top = F.shiftright(morton_code(lat, lon), CODE_BITS - 5 * precision)
    digits = F.lpad(F.conv(top.cast("string"), 10, 32), precision, "0")
    return F.translate(F.lower(digits), _CONV_DIGITS, GEOHASH_ALPHABET)


def common_prefix_chars(code_a: Column, code_b: Column) -> Column:
    """Characters (0 to 12) shared at the start of two 12-character geohashes given as codes.

    The codes agree on their leading 60 - bitlength(a XOR b) bits; every five
    equal bits are one equal character. bin(0) is "0", so equal codes give 11,
    which the distance table treats like any prefix of 10 or more.
    """
    diff_bits = F.length(F.bin(code_a.bitwiseXOR(code_b)))
    return F.floor((F.lit(CODE_BITS) - diff_bits) / F.lit(5)).cast("int")


# Distance for every possible prefix length 0..12; prefixes past the cap keep its value.
_KM_BY_CHARS = PREFIX_DISTANCE_KM + (PREFIX_DISTANCE_KM[MAX_PREFIX],) * (12 - MAX_PREFIX)


def approx_distance_km(a_lat, a_lon, b_lat, b_lon) -> Column:
    """Approximate km between two points from the common prefix of their 12-character geohashes.

    The expression has no conditional branch, so Spark computes each point's
    code once and the whole expression stays small enough to be compiled.
    """
    p = common_prefix_chars(morton_code(a_lat, a_lon), morton_code(b_lat, b_lon))
    table = F.array(*[F.lit(km) for km in _KM_BY_CHARS])
    return F.get(table, p)


def _sql_spread(v: str) -> str:
    parts = [f"shiftleft(get({_SPREAD_ARRAY}, CAST(shiftright({v}, {8 * k}) & 255 AS INT)), {16 * k})"
             for k in range(4)]
    return " | ".join(parts)


def _sql_quantise(v: str, offset: float, span: float) -> str:
    scaled = f"((nanvl({v}, CAST(NULL AS DOUBLE)) + {offset}D) / {span}D * {float(1 << AXIS_BITS)}D)"
    clamped = f"least(greatest({scaled}, 0.0D), {float(_AXIS_MAX)}D)"
    return f"CAST(floor(nanvl({clamped} + ({scaled} - {scaled}), CAST(NULL AS DOUBLE))) AS BIGINT)"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``encode_geohash(lat, lon)`` and ``approx_dist(a_lat, a_lon, b_lat, b_lon)`` for SQL.

    They are SQL functions, so the analyser inlines their bodies into each plan;
    a helper ``geo_morton_code(lat, lon)`` holds the shared quantise-and-interleave
    step. The bodies mirror the column functions of this module.
    """
    x = _sql_quantise("lon", 180.0, 360.0)
    y = _sql_quantise("lat", 90.0, 180.0)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION geo_morton_code(lat DOUBLE, lon DOUBLE) "
              f"RETURNS BIGINT RETURN shiftleft({_sql_spread(x)}, 1) | ({_sql_spread(y)})")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION encode_geohash(lat DOUBLE, lon DOUBLE) RETURNS STRING "
        f"RETURN translate(lower(lpad(conv(CAST(shiftright(geo_morton_code(lat, lon), {CODE_BITS - 20}) "
        f"AS STRING), 10, 32), 4, '0')), '{_CONV_DIGITS}', '{GEOHASH_ALPHABET}')")
    table = "array(" + ", ".join(f"{km}D" for km in _KM_BY_CHARS) + ")"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION approx_dist(a_lat DOUBLE, a_lon DOUBLE, "
        "b_lat DOUBLE, b_lon DOUBLE) RETURNS DOUBLE "
        f"RETURN get({table}, CAST(floor(({CODE_BITS} - length(bin("
        f"geo_morton_code(a_lat, a_lon) ^ geo_morton_code(b_lat, b_lon)))) / 5) AS INT))")
