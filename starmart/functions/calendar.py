"""Date expressions: strict order-date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year; month and day have one or two ASCII digits.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_mdy(col) -> Column:
    """Parse month/day/yyyy text to a date; null unless the text has that exact
    shape and names a real calendar day (2/30/2023, 1/1/23, ISO text -> null)."""
    c = _c(col)
    return F.when(F.regexp_like(c, F.lit(MDY_PATTERN)), F.try_to_date(c, "M/d/yyyy"))


def date_key(col) -> Column:
    """yyyymmdd as an integer."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(col) -> Column:
    """The date of a yyyymmdd integer."""
    key = _c(col)
    return F.make_date(F.floor(key / 10_000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)


def utc_date(col) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / 86_400_000_000).cast("int"))


def calendar_columns(col="Date") -> list:
    """The calendar attributes of a date column, in dimension order."""
    d = _c(col)
    weekday = (F.weekday(d) + 1).cast("int")  # Monday 1 .. Sunday 7
    return [
        date_key(d).alias("DateKey"),
        d.alias("Date"),
        F.year(d).cast("int").alias("Year"),
        F.quarter(d).cast("int").alias("Quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("QuarterName"),
        F.month(d).cast("int").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.date_format(d, "MMM").alias("MonthShort"),
        F.date_format(d, "yyyy-MM").alias("YearMonth"),
        F.dayofmonth(d).cast("int").alias("Day"),
        F.date_format(d, "EEEE").alias("DayName"),
        weekday.alias("WeekdayNum"),
        weekday.isin(6, 7).alias("IsWeekend"),
    ]
