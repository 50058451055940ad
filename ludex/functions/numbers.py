"""Number parsing with the strict grammar the cleaning uses.

Spark's own cast from text to double is too lenient (it accepts ``1d``,
``Infinity`` and hexadecimal floats), so every parse is guarded by a regular
expression for a plain decimal number first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks, optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, optional blanks.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

INT32_MIN = -2147483648
INT32_MAX = 2147483647

_BLANKS = " \t\n\r\f\u000b"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def is_plain_number(col: Column | str) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return _c(col).rlike(PLAIN_NUMBER)


def parse_number(col: Column | str) -> Column:
    """Text to double: plain decimal numbers only; never NaN or infinite."""
    c = _c(col)
    v = F.btrim(c, F.lit(_BLANKS)).try_cast("double")
    v = F.when(is_plain_number(c), v)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_whole_id(col: Column | str) -> Column:
    """Text to bigint id: a plain number with no fractional part; else null.

    ``0042``, ``42.0`` and ``4.2e1`` are all 42.  The value goes through a wide
    decimal so that ids beyond 2**53 keep every digit. Plain digits, as most ids are, need none of that.
    """
    c = _c(col)
    d = F.when(is_plain_number(c), F.btrim(c, F.lit(_BLANKS)).try_cast("decimal(38,18)"))
    # digits that the decimal cannot hold make a fraction too
    lost = c.rlike(r"\.\d{18}\d*[1-9]") | ((d == 0) & (parse_number(c) != 0))
    return F.when(c.rlike("^[0-9]{1,18}$"), c.try_cast("bigint")).when((d == F.floor(d)) & ~lost, d.try_cast("bigint"))


def truncate_toward_zero(col: Column | str) -> Column:
    """Parsed number truncated toward zero, as a double (null when not a number)."""
    v = parse_number(col)
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")


def round_half_away(col: Column | str) -> Column:
    """Round to the nearest integer, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_c(col), 0)


def outside_int32(col: Column | str) -> Column:
    """True when a non-null number lies outside the signed 32-bit range."""
    c = _c(col)
    return c.isNotNull() & ((c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX)))
