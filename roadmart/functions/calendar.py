"""Calendar attributes and the public-holiday calendar.

Holidays follow the statutory calendar of Ontario, Canada. The rules are
data (a list of named date expressions), so another province or country can
supply its own list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nth_monday(year: Column, month: int, n: int) -> Column:
    first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), "Mon")
    return F.date_add(first, 7 * (n - 1))


def _victoria_day(year: Column) -> Column:
    # The last Monday before 25 May.
    return F.next_day(F.make_date(year, F.lit(5), F.lit(17)), "Mon")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (anonymous Gregorian computus)."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451)
    s = h + ell - 7 * m + 114
    return F.make_date(year, F.floor(s / 31).cast("int"), (s % 31 + 1).cast("int"))


def _fixed(month: int, day: int) -> Callable[[Column], Column]:
    return lambda y: F.make_date(y, F.lit(month), F.lit(day))


def _observed(month: int, day: int, sat_to: int, sun_to: int) -> Callable[[Column], Column]:
    """Weekday observance of a fixed-date holiday that falls on a weekend."""

    def rule(y: Column) -> Column:
        actual = F.make_date(y, F.lit(month), F.lit(day))
        wd = F.weekday(actual)
        return F.when(wd == 5, F.make_date(y, F.lit(month), F.lit(sat_to))).when(
            wd == 6, F.make_date(y, F.lit(month), F.lit(sun_to))
        )

    return rule


# Ontario statutory holidays: name and a rule from a year column to a date.
# Weekend observances: New Year's Day and Canada Day move to the Monday;
# Christmas and Boxing Day move to 27 and 28 December.
ONTARIO_HOLIDAYS: list[tuple[str, Callable[[Column], Column]]] = [
    ("New Year's Day", _fixed(1, 1)),
    ("New Year's Day (Observed)", _observed(1, 1, 3, 2)),
    ("Family Day", lambda y: _nth_monday(y, 2, 3)),
    ("Good Friday", lambda y: F.date_sub(easter_sunday(y), 2)),
    ("Victoria Day", _victoria_day),
    ("Canada Day", _fixed(7, 1)),
    ("Canada Day (Observed)", _observed(7, 1, 3, 2)),
    ("Civic Holiday", lambda y: _nth_monday(y, 8, 1)),
    ("Labour Day", lambda y: _nth_monday(y, 9, 1)),
    ("Thanksgiving", lambda y: _nth_monday(y, 10, 2)),
    ("Christmas Day", _fixed(12, 25)),
    ("Christmas Day (Observed)", _observed(12, 25, 27, 27)),
    ("Boxing Day", _fixed(12, 26)),
    ("Boxing Day (Observed)", _observed(12, 26, 28, 28)),
]


def holiday_calendar(
    years: DataFrame,
    rules: Sequence[tuple[str, Callable[[Column], Column]]] = ONTARIO_HOLIDAYS,
    year_col: str = "year",
) -> DataFrame:
    """One row per holiday date of the given years: (date, holiday_name).

    Its size is the number of rules times the number of distinct years, so it
    is small enough to broadcast whatever the data volume.
    """
    y = F.col("_y")
    entries = F.array(*[F.struct(F.lit(name).alias("name"), rule(y).alias("date")) for name, rule in rules])
    return (
        years.select(F.col(year_col).cast("int").alias("_y"))
        .distinct()
        .select(F.explode(entries.alias("e")).alias("e"))
        .where(F.col("e.date").isNotNull())
        .groupBy(F.col("e.date").alias("date"))
        .agg(F.concat_ws(", ", F.sort_array(F.collect_list("e.name"))).alias("holiday_name"))
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """time ('HH:mm'), date, day_of_week (Monday 0), month, year and weekend of a timestamp."""
    dow = F.weekday(ts)
    return {
        "time": F.date_format(ts, "HH:mm"),
        "date": F.to_date(ts),
        "day_of_week": dow,
        "month": F.month(ts),
        "year": F.year(ts),
        "weekend": dow >= 5,
    }
