"""Scalar column functions: date parts, cost, change checksum, URLs and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity sentinels of type 2 history: the open end of a current version and the
# start every comic's first version is backdated to.
OPEN_END = dt.datetime(9999, 12, 31)
FIRST_START = dt.datetime(1900, 1, 1)

# The eleven tracked comic attributes, in the order that defines the change checksum.
TRACKED_COLUMNS = (
    "month", "link", "year", "news", "safe_title", "transcript", "alt", "img", "title", "day",
    "extra_parts",
)

# The twelve staging columns of a comic row, in staging-table order.
STAGED_COLUMNS = (
    "num", "year", "month", "day", "title", "safe_title", "img", "alt", "link", "news",
    "transcript", "extra_parts",
)

# Price of one non-space title character.
COST_PER_CHARACTER = 5

_DATE_PART = r"^[0-9]{1,4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts_valid(y: Column, m: Column, d: Column) -> Column:
    return y.rlike(_DATE_PART) & m.rlike(_DATE_PART) & d.rlike(_DATE_PART)


def date_from_parts(year, month, day) -> Column:
    """A real date from year, month and day strings, NULL unless each part is one to four
    ASCII digits and together they name an existing Gregorian date with year >= 1."""
    y, m, d = _col(year), _col(month), _col(day)
    yi, mi, di = (c.cast("int") for c in (y, m, d))
    ts = F.try_make_timestamp_ntz(yi, mi, di, F.lit(0), F.lit(0), F.lit(0))
    return F.when(_parts_valid(y, m, d) & (yi >= 1), ts.cast("date"))


def date_key_from_parts(year, month, day) -> Column:
    """The yyyyMMdd integer of :func:`date_from_parts`, NULL when the date is invalid."""
    return date_key(date_from_parts(year, month, day))


def date_key(value) -> Column:
    """Format a date or timestamp (no time zone shift) as a yyyyMMdd integer."""
    c = _col(value)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def text_cost(text, rate: int = COST_PER_CHARACTER) -> Column:
    """Five per Unicode code point other than the ASCII space, as decimal(8,2)."""
    c = _col(text)
    return (F.char_length(F.replace(c, F.lit(" "), F.lit(""))) * F.lit(rate)).cast("decimal(8,2)")


def row_checksum(columns=TRACKED_COLUMNS) -> Column:
    """Lowercase hex SHA-1 of the UTF-8 text ``n:v|n:v|...`` over ``columns``.

    ``v`` is the value with NULL read as the empty string and ``n`` its length in code
    points. The length prefix makes the encoding injective, so a separator inside a value
    cannot make two different rows collide.
    """
    pieces = []
    for name in columns:
        v = F.coalesce(_col(name).cast("string"), F.lit(""))
        pieces.append(F.concat(F.char_length(v).cast("string"), F.lit(":"), v))
    return F.sha1(F.concat_ws("|", *pieces).cast("binary"))


def keyed_url(endpoint, key) -> Column:
    """Replace every ``/info`` in the endpoint with ``/<key>/info``."""
    return F.replace(_col(endpoint), F.lit("/info"),
                     F.concat(F.lit("/"), _col(key).cast("string"), F.lit("/info")))


def second_floor(value) -> Column:
    """Truncate a timestamp without time zone to whole seconds (no rounding)."""
    return F.date_trunc("second", _col(value)).cast("timestamp_ntz")


def truncate_seconds(at: dt.datetime) -> dt.datetime:
    """Whole-second run time of a Python timestamp."""
    return at.replace(microsecond=0)


def null_safe_differs(a, b) -> Column:
    """True when two values differ, NULL being equal to NULL."""
    return ~_col(a).eqNullSafe(_col(b))
