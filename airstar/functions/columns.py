"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation. Dates and hours are derived from epoch seconds,
so they are UTC whatever the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first, as ``weekday()`` numbers them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Document names end with the UTC call time: <folder>_<yyyyMMdd>T<HHmmss>.json
NAME_TIME_PATTERN = r"(\d{8}T\d{6})\.json$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug_of(ville) -> Column:
    """Folder name of a city: lower case (Unicode-aware), each space as '_'."""
    return F.replace(F.lower(_c(ville)), F.lit(" "), F.lit("_"))


def folder_of(path) -> Column:
    """Second '/'-segment of a landed path: the city folder."""
    return F.element_at(F.split(_c(path), "/"), 2)


def doc_name_of(path) -> Column:
    """Last '/'-segment of a landed path: the document name."""
    return F.element_at(F.split(_c(path), "/"), -1)


def document_name(slug, fetched_at) -> Column:
    """Document name from a slug and the UTC call time, to the second."""
    seconds = F.unix_seconds(_c(fetched_at))
    day = F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyyMMdd")
    sec_of_day = F.pmod(seconds, F.lit(86400))
    hms = F.concat(
        F.lpad((sec_of_day / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad((F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(sec_of_day, F.lit(60)).cast("string"), 2, "0"),
    )
    return F.concat(_c(slug), F.lit("_"), day, F.lit("T"), hms, F.lit(".json"))


def name_time(path) -> Column:
    """The call time written in a document name, read as UTC; NULL if absent."""
    stamp = F.regexp_extract(_c(path), NAME_TIME_PATTERN, 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX"))


def doc_time(fetched_at, path) -> Column:
    """A document's time: its fetched_at, else the time in its name."""
    return F.coalesce(_c(fetched_at), name_time(path))


def epoch_hour(ts) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_seconds(_c(ts)) / 3600)


def hour_start(ts) -> Column:
    """The UTC hour a timestamp falls in, as a timestamp."""
    return F.timestamp_seconds(epoch_hour(ts) * 3600)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def timestamp_of_hour(date, hour) -> Column:
    """The UTC timestamp at the start of a date and hour."""
    return F.timestamp_seconds(F.unix_date(_c(date)).cast("long") * 86400 + _c(hour).cast("long") * 3600)


def weekday_name(date) -> Column:
    """Full English weekday name of a date."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(_c(date)) + 1)


def is_weekend(date) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_c(date)) >= 5


def exact_mean(c, scale: int = 2) -> Column:
    """Mean of the non-NULL values, computed in decimals, rounded half away from zero.

    ``avg`` on a decimal rounds to 8 places first, so a second rounding could
    move a value across a half; summing decimals and dividing once keeps the
    quotient exact to 22 places before the final rounding. NULL when there
    is no value.
    """
    col = _c(c).cast("decimal(10,4)")
    return F.round(F.try_divide(F.sum(col), F.count(col).cast("decimal(19,0)")), scale)
