"""Date expressions: weekday numberings, month labels and the DD-MON-YY feed format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order; a feed month must be one of
# these (compared case-insensitively).
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

WEEKDAY_CONVENTIONS = ("iso", "sunday1", "monday0")

_DD_MON_YY = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(d, convention: str = "iso") -> Column:
    """Weekday of a date.

    ``iso``: Monday 1 .. Sunday 7; ``sunday1``: Sunday 1 .. Saturday 7;
    ``monday0``: Monday 0 .. Sunday 6.
    """
    d = _col(d)
    if convention == "iso":
        return (F.weekday(d) + 1).cast("int")
    if convention == "sunday1":
        return F.dayofweek(d).cast("int")
    if convention == "monday0":
        return F.weekday(d).cast("int")
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def date_parts(d) -> dict[str, Column]:
    """Quarter, month and year of a date, as int columns keyed by name."""
    d = _col(d)
    return {"quarter": F.quarter(d).cast("int"), "month": F.month(d).cast("int"),
            "year": F.year(d).cast("int")}


def month_key(d) -> Column:
    """The ``yyyy-MM`` label of a date's month."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(key) -> Column:
    """First day of the month named by a ``yyyy-MM`` text; NULL when it is not one."""
    key = _col(key)
    valid = key.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(valid, F.try_to_date(F.concat(key, F.lit("-01")), "yyyy-MM-dd"))


def _feed_parts(text) -> tuple[Column, Column, Column, Column, Column]:
    t = F.trim(_col(text))
    shaped = t.rlike(_DD_MON_YY)
    day = F.regexp_extract(t, _DD_MON_YY, 1).cast("int")
    mon_text = F.upper(F.regexp_extract(t, _DD_MON_YY, 2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon_text).cast("int")
    yy = F.regexp_extract(t, _DD_MON_YY, 3).cast("int")
    # Two-digit years 50-99 belong to the 1900s, 00-49 to the 2000s.
    year = F.when(yy >= 50, yy + 1900).otherwise(yy + 2000)
    return t, shaped, day, month, year


def feed_day_reason(text) -> Column:
    """Why a DD-MON-YY text is not a date: ``null_day``, ``bad_month``, ``bad_day``; NULL if valid."""
    t, shaped, day, month, year = _feed_parts(text)
    month_ok = shaped & (month > 0)
    first = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    day_ok = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return (F.when(t.isNull() | (t == ""), F.lit("null_day"))
             .when(~month_ok, F.lit("bad_month"))
             .when(~day_ok, F.lit("bad_day")))


def parse_dd_mon_yy(text) -> Column:
    """Parse a DD-MON-YY text (English month, any case, padded or not) into a date.

    Two-digit years 50-99 mean 19xx and 00-49 mean 20xx; impossible days give NULL.
    """
    _, _, day, month, year = _feed_parts(text)
    reason = feed_day_reason(text)
    return F.when(reason.isNull(), F.make_date(year, month, day))


def month_labels(d) -> dict[str, Column]:
    """Labels of a date's month: ``year_month`` (yyyy-MM), ``month_name`` (upper-case English name)
    and ``month_start`` (first day, the monthly period)."""
    d = _col(d)
    return {"year_month": month_key(d), "month_name": F.upper(F.date_format(d, "MMMM")),
            "month_start": F.trunc(d, "month")}


def iso_week_start(d) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_col(d), "week")


def compose_timestamp(d, hour, minute, second) -> Column:
    """A timestamp without time zone on date ``d`` at the given hour, minute and second."""
    d = _col(d)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _col(hour), _col(minute), _col(second))
