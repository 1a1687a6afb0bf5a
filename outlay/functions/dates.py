"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def month_name(month: Column | str) -> Column:
    """Return the full English name for a 1-based month number."""
    return F.try_element_at(F.lit(list(MONTH_NAMES)), month)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the date dimension's calendar attributes, keyed by column name."""
    return {
        "cal_day": F.dayofmonth(date),
        "cal_month": F.month(date),
        "month_name": month_name(F.month(date)),
        "cal_quarter": F.quarter(date),
        "cal_year": F.year(date),
    }


def year_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    date = F.col(date) if isinstance(date, str) else date
    return F.substring(date.cast("string"), 1, 7)


def month_index(year: str = "year", month: str = "month") -> Column:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return F.col(year) * 12 + F.col(month) - 1


def calendar_month(index: Column) -> list[Column]:
    """Convert a month index to ``year`` and ``month`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (index % 12 + 1).alias("month"),
    ]


def file_month(file_name: Column | str) -> Column:
    """Extract yyyy-MM from a file name like ``canals_2015-07.csv``; null if it does not match."""
    return F.regexp_substr(
        file_name, F.lit(r"(?<=_)[0-9]{4}-(?:0[1-9]|1[0-2])(?=\.csv\z)")
    )


def file_sender(file_name: Column | str) -> Column:
    """Extract the sender prefix from a file name, e.g. ``canals`` from ``canals_2015-07.csv``."""
    return F.left(file_name, F.length(file_name) - len("_yyyy-MM.csv"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (24 * 60 * 60)).cast("int")
    )
