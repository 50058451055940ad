"""Date and time parsing with one format per column.

A raw date column is read with a single format, chosen from its first non-null
value in file order (:func:`format_of_sample`).  Values that do not fit that
format become null and their row stays.  Parsing builds the value from its
numeric fields with ``try_make_timestamp_ntz``, so it never passes through the
session time zone: 02:30 on a daylight-saving day stays 02:30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate formats, tried in this order when a column's format is inferred.
CANDIDATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_Y, _N, _T = r"(\d{4})", r"(\d{1,2})", r"(\d{2})"

# For each format: an anchored regular expression and the meaning of its groups
# (y, M, d, H, m, s).  Dates alone take one or two digits for month and day; formats with a time take two.
_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": (rf"^{_Y}-{_T}-{_T} {_T}:{_T}:{_T}\z", "yMdHms"),
    "yyyy-MM-dd'T'HH:mm:ss": (rf"^{_Y}-{_T}-{_T}T{_T}:{_T}:{_T}\z", "yMdHms"),
    "yyyy-MM-dd": (rf"^{_Y}-{_N}-{_N}\z", "yMd"),
    "MM/dd/yyyy HH:mm": (rf"^{_T}/{_T}/{_Y} {_T}:{_T}\z", "MdyHm"),
    "dd/MM/yyyy HH:mm": (rf"^{_T}/{_T}/{_Y} {_T}:{_T}\z", "dMyHm"),
    "MM/dd/yyyy": (rf"^{_N}/{_N}/{_Y}\z", "Mdy"),
    "dd/MM/yyyy": (rf"^{_N}/{_N}/{_Y}\z", "dMy"),
}


def _c(col):
    return F.col(col) if isinstance(col, str) else col


# Formats whose layout Spark's own cast reads exactly once the regular expression
# has fixed the shape; the cast validates the calendar and never applies a zone.
_CASTABLE = {"yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"}


def parse_as(col: Column | str, fmt: str) -> Column:
    """Parse text with one literal format into ``timestamp_ntz``; null when it does not fit."""
    regex, fields = _LAYOUTS[fmt]
    c = _c(col)
    if fmt in _CASTABLE:
        return F.when(c.rlike(regex), c.try_cast("timestamp_ntz"))
    part = {name: F.regexp_extract(c, regex, i + 1).cast("int") for i, name in enumerate(fields)}
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(
        part["y"], part["M"], part["d"],
        part.get("H", zero), part.get("m", zero), part.get("s", zero).cast("decimal(16,6)"),
    )
    return F.when(c.rlike(regex), ts)


def parse_with(col: Column | str, fmt_col: Column) -> Column:
    """Parse with the format named by ``fmt_col`` (a column holding one of the candidates)."""
    out = None
    for fmt in CANDIDATE_FORMATS:
        branch = F.when(fmt_col == F.lit(fmt), parse_as(col, fmt))
        out = branch if out is None else out.when(fmt_col == F.lit(fmt), parse_as(col, fmt))
    return out


def format_of_sample(sample: Column, default: str) -> Column:
    """The first candidate format that reads the whole sample as a real date or time."""
    out = F.lit(default)
    for fmt in reversed(CANDIDATE_FORMATS):
        out = F.when(parse_as(sample, fmt).isNotNull(), F.lit(fmt)).otherwise(out)
    return out


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a wall-clock timestamp, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_since(ts: Column, epoch_date: str) -> Column:
    """Whole seconds from midnight of ``epoch_date`` to a wall-clock timestamp (no time zone)."""
    days = F.datediff(F.to_date(ts), F.to_date(F.lit(epoch_date)))
    return (days.cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.floor(F.second(ts)).cast("bigint"))
