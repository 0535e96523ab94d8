"""Parsing of the free-text dates and times found in collision deliveries.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# h:mm:ss AM/PM (hour 1-12), H:mm:ss and H:mm (hour 0-23)
_AMPM = r"^(\d{1,2}):([0-5]\d):([0-5]\d) (AM|PM)$"
_HMS = r"^(\d{1,2}):([0-5]\d):([0-5]\d)$"
_HM = r"^(\d{1,2}):([0-5]\d)$"

# M/D/YYYY and YYYY-M-D
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def minute_of_day(text: Column) -> Column:
    """Minutes after midnight for a time text, or NULL when it is not a time.

    12:xx AM is 00:xx, 12:xx PM stays 12:xx and other PM hours add 12.
    Seconds are dropped, never rounded. Surrounding blanks make the text invalid.
    """
    ampm_h = _part(text, _AMPM, 1).try_cast("int")
    ampm_m = _part(text, _AMPM, 2).try_cast("int")
    ampm_hour = F.when(_part(text, _AMPM, 4) == "AM", ampm_h % 12).otherwise(ampm_h % 12 + 12)
    hms_h = _part(text, _HMS, 1).try_cast("int")
    hm_h = _part(text, _HM, 1).try_cast("int")
    return (
        F.when(text.rlike(_AMPM) & ampm_h.between(1, 12), ampm_hour * 60 + ampm_m)
        .when(text.rlike(_HMS) & hms_h.between(0, 23), hms_h * 60 + _part(text, _HMS, 2).try_cast("int"))
        .when(text.rlike(_HM) & hm_h.between(0, 23), hm_h * 60 + _part(text, _HM, 2).try_cast("int"))
    )


def hhmm(minutes: Column) -> Column:
    """Format minutes after midnight as 'HH:mm'."""
    text = F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))
    return F.when(minutes.isNotNull(), text)


def normalize_time(text: Column) -> Column:
    """A time text as 'HH:mm' in 24-hour form, or NULL."""
    return hhmm(minute_of_day(text))


def normalize_date(text: Column) -> Column:
    """A date text (M/D/YYYY or YYYY-M-D) as a DateType value.

    Days that do not exist in the Gregorian calendar, such as 2/30/2015, and any
    other form give NULL.
    """
    mdy = F.concat_ws("-", _part(text, _MDY, 3), _part(text, _MDY, 1), _part(text, _MDY, 2))
    ymd = F.concat_ws("-", _part(text, _YMD, 1), _part(text, _YMD, 2), _part(text, _YMD, 3))
    iso = F.when(text.rlike(_MDY), mdy).when(text.rlike(_YMD), ymd)
    return F.try_to_date(iso, "yyyy-M-d")


def compact_date(text: Column) -> Column:
    """The first eight characters of a text read as YYYYMMDD, or NULL."""
    head = F.substring(text, 1, 8)
    return F.when(head.rlike(r"^\d{8}$"), F.try_to_date(head, "yyyyMMdd"))


def day_minute_timestamp(day: Column, minutes: Column) -> Column:
    """A naive timestamp from a date and minutes after midnight."""
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a naive timestamp, as a long.

    Independent of the session time zone.
    """
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
