"""Lenient text-to-value conversion of address fields, as a permissive bulk loader does it.

Every function returns a JVM column expression; nothing runs in Python. A bad value never fails:
numbers take the longest leading decimal number, round half away from zero and clamp to the
column's range; missing numbers become 0, missing text ''; text is cut to its length.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adresnik.schemas import COORD_MAX_CENTS, INT_RANGE, MEDIUMINT_RANGE, TEXT_LIMITS

# Leading spaces, then the longest leading decimal number: optional sign, digits, optional fraction.
_NUMBER = r"^ *([+-]?[0-9]+(\.[0-9]*)?)"
# More integer digits than this can only clamp, so they are not converted.
_MAX_DIGITS = 13

_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def number_text(text: Column) -> Column:
    """The leading number of a field as text ('' when there is none): the one regex per field.

    Conversions below take this text and use only cheap string functions, so a job can compute
    it once per field in one projection and convert it in the next.
    """
    return F.regexp_extract(F.coalesce(text, F.lit("")), _NUMBER, 1)


def number_parts(number: Column) -> dict[str, Column]:
    """Sign, integer digits and rounding digits of a leading-number text, as separate columns.

    ``sign`` is 1 or -1; ``digits`` are the integer digits behind a '0' (so never empty);
    ``fraction`` holds the first three fraction digits padded with zeros.
    """
    unsigned = F.ltrim(number, F.lit("+-"))
    fraction = F.when(unsigned.contains("."), F.substring_index(unsigned, ".", -1)).otherwise(F.lit(""))
    return {
        "sign": 1 - 2 * number.startswith("-").cast("int"),
        "digits": F.concat(F.lit("0"), F.ltrim(F.substring_index(unsigned, ".", 1), F.lit("0"))),
        "fraction": F.rpad(F.substring(fraction, 1, 3), 3, "0"),
    }


def _magnitude(digits: Column) -> Column:
    """Digits as a long; overlong digit strings become a value that always clamps."""
    return F.when(F.length(digits) > _MAX_DIGITS, F.lit(10**_MAX_DIGITS)).otherwise(digits.cast("long"))


def int_from_parts(sign: Column, digits: Column, fraction: Column, lo: int = INT_RANGE[0], hi: int = INT_RANGE[1]):
    """Round half away from zero and clamp to [lo, hi]; no number gives 0."""
    rounded = _magnitude(digits) + (F.substring(fraction, 1, 1) >= F.lit("5")).cast("long")
    return F.least(F.greatest(sign * rounded, F.lit(lo)), F.lit(hi)).cast("int")


def coordinate_from_parts(sign: Column, digits: Column, fraction: Column) -> Column:
    """DECIMAL(12,2) rounded half away from zero and clamped; no number gives 0.00."""
    cents = _magnitude(digits) * 100 + F.substring(fraction, 1, 2).cast("long")
    cents = cents + (F.substring(fraction, 3, 1) >= F.lit("5")).cast("long")
    signed = sign * F.least(cents, F.lit(COORD_MAX_CENTS))
    return (signed.cast("decimal(14,0)") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")


def int_from_number(number: Column, lo: int = INT_RANGE[0], hi: int = INT_RANGE[1]) -> Column:
    p = number_parts(number)
    return int_from_parts(p["sign"], p["digits"], p["fraction"], lo, hi)


def coordinate_from_number(number: Column) -> Column:
    p = number_parts(number)
    return coordinate_from_parts(p["sign"], p["digits"], p["fraction"])


def lenient_int(text: Column, lo: int = INT_RANGE[0], hi: int = INT_RANGE[1]) -> Column:
    """'12a' -> 12, '2.5' -> 3, '-2.5' -> -3, '123 45' -> 123, '' or NULL -> 0, clamped to [lo, hi]."""
    return int_from_number(number_text(text), lo, hi)


def lenient_mediumint(text: Column) -> Column:
    return lenient_int(text, *MEDIUMINT_RANGE)


def lenient_coordinate(text: Column) -> Column:
    """A DECIMAL(12,2) value rounded half away from zero: '1.005' -> 1.01, 'x' -> 0.00."""
    return coordinate_from_number(number_text(text))


def lenient_text(text: Column, limit: int) -> Column:
    """NULL becomes ''; otherwise the first ``limit`` characters, untrimmed."""
    return F.substring(F.coalesce(text, F.lit("")), 1, limit)


def lenient_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with 'T' or a space in the middle; anything else, or no such instant, NULL."""
    shaped = F.coalesce(text, F.lit("")).rlike(_TIME_SHAPE)
    spaced = F.regexp_replace(text, "T", " ")
    return F.when(shaped, spaced.try_cast("timestamp_ntz"))


NUMERIC_KINDS = ("int", "mediumint", "coord")


def convert_parts(kind: str, sign: Column, digits: Column, fraction: Column) -> Column:
    """Convert the parts (see ``number_parts``) of a numeric field of the given register kind."""
    if kind == "int":
        return int_from_parts(sign, digits, fraction)
    if kind == "mediumint":
        return int_from_parts(sign, digits, fraction, *MEDIUMINT_RANGE)
    return coordinate_from_parts(sign, digits, fraction)


def convert_number(kind: str, number: Column) -> Column:
    """Convert the leading-number text of a numeric field of the given register kind."""
    p = number_parts(number)
    return convert_parts(kind, p["sign"], p["digits"], p["fraction"])


def coerce_field(name: str, kind: str, text: Column) -> Column:
    """Convert one raw field of the given register kind (see ``schemas.ADDRESS_FIELDS``)."""
    if kind in NUMERIC_KINDS:
        return convert_number(kind, number_text(text))
    if kind == "time":
        return lenient_time(text)
    return lenient_text(text, TEXT_LIMITS[kind])
