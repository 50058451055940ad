"""Text helpers: missing-value tokens, white space and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV reader treats as missing, besides the empty field
# (the default NA set of the pandas CSV reader, in its documented order).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters stripped from both ends of a username: every code point with the
# Unicode White_Space property plus the four separators U+001C to U+001F.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"  # tab, line feed, vertical tab, form feed, carriage return
    "\u001c\u001d\u001e\u001f"  # file, group, record and unit separators
    "\u0020\u0085\u00a0\u1680"  # space, next line, no-break space, ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u2028\u2029\u202f\u205f\u3000"  # line and paragraph separators, narrow no-break, math, ideographic
)


def null_missing(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null an empty field or one equal to a missing-value token; keep the rest as written."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_white(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(STRIP_CHARS))


def too_long(col: Column | str, max_chars: int) -> Column:
    """True when a non-null text is longer than ``max_chars`` characters (not bytes)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.char_length(c) > F.lit(max_chars))
