"""Calendar generation: a day spine and its attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import date_key


def date_spine(bounds: DataFrame, lo: str = "first_day", hi: str = "last_day") -> DataFrame:
    """One row ``date_full`` per day from ``lo`` to ``hi`` inclusive.

    ``bounds`` holds one row; NULL or reversed bounds give no rows.
    """
    days = F.when(F.col(lo) <= F.col(hi), F.sequence(F.col(lo), F.col(hi)))
    return bounds.select(F.explode(days).alias("date_full"))


def fiscal_year_quarter(d: Column, start_month: int = 1) -> tuple[Column, Column]:
    """Fiscal year (named by the calendar year in which it ends) and quarter
    for fiscal years starting on the first day of ``start_month``."""
    shifted = F.add_months(d, (13 - start_month) % 12)
    return F.year(shifted), F.quarter(shifted)


def calendar_attributes(days: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """The calendar dimension's columns for a ``date_full`` column.

    ``calendar_week`` is the ISO-8601 week number, kept beside the calendar
    year as the warehouse always has; month and day names are English,
    right-padded with spaces to nine characters.
    """
    d = F.col("date_full")
    fy, fq = fiscal_year_quarter(d, fiscal_start_month)
    weekend = F.dayofweek(d).isin(1, 7)
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("date_full"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("calendar_week"),
        F.dayofmonth(d).alias("calendar_day"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_weekday"),
        fy.cast("int").alias("fiscal_year"),
        fq.cast("int").alias("fiscal_quarter"),
    )
