"""The calendar dimension (``dim_date``): one row per day with calendar and fiscal attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key

DEFAULT_YEARS = (2013, 2014)

COLUMNS = (
    "date_key", "date", "full_date_description", "day_number_in_week", "day_number_in_month",
    "day_number_in_year", "day_name", "day_abbrev", "weekday_flag", "us_holiday_flag",
    "second_holiday_flag", "month_end_flag", "week_begin_date_key", "week_begin_date",
    "week_end_date_key", "week_end_date", "week_number", "month_name", "month_abbrev",
    "month", "year_month", "quarter", "year_quarter", "year", "fiscal_week", "fiscal_month",
    "fiscal_year_month", "fiscal_quarter", "fiscal_year_quarter", "fiscal_half",
    "fiscal_year", "date_timestamp", "current_flag", "effective_date", "expiry_date",
)


def _us_holiday(d, month, dom, dow):
    """US federal holidays by fixed date or by nth / last weekday of a month."""
    nth = F.ceil(dom / 7)

    def weekday_rule(m, weekday, n):
        return (month == m) & (dow == weekday) & (nth == n)

    last_monday_may = (month == 5) & (dow == 1) & (dom > 24)
    fixed = ((month == 1) & (dom == 1)) | ((month == 7) & (dom == 4)) | (
        (month == 11) & (dom == 11)) | ((month == 12) & (dom == 25))
    return (
        fixed
        | weekday_rule(1, 1, 3)    # Martin Luther King Jr. Day
        | weekday_rule(2, 1, 3)    # Presidents' Day
        | last_monday_may          # Memorial Day
        | weekday_rule(9, 1, 1)    # Labor Day
        | weekday_rule(10, 1, 2)   # Columbus Day
        | weekday_rule(11, 4, 4)   # Thanksgiving
    )


def dim_date(
    spark: SparkSession,
    start: dt.date | None = None,
    end: dt.date | None = None,
    fiscal_start_month: int = 1,
    holidays: tuple[dt.date, ...] = (),
    years: tuple[int, ...] = DEFAULT_YEARS,
) -> DataFrame:
    """Generate the calendar from ``start`` to ``end`` inclusive (default: all of ``years``).

    Weeks run Monday to Sunday; day numbers in the week start at 1 on Monday.
    Fiscal years start in ``fiscal_start_month`` and are named for the
    calendar year in which they end. ``holidays`` fills the second holiday
    flag. Nothing depends on the clock, so rebuilding gives the same table.
    The row count is the span in days, a bound fixed by the arguments.
    """
    start = start or dt.date(min(years), 1, 1)
    end = end or dt.date(max(years), 12, 31)
    n_days = (end - start).days + 1
    first = F.lit(start)
    base = spark.range(n_days).select(F.date_add(first, F.col("id").cast("int")).alias("date"))
    d = F.col("date")
    month, dom, year = F.month(d), F.dayofmonth(d), F.year(d)
    dow = F.weekday(d) + 1
    week_begin = F.date_sub(d, F.weekday(d))
    week_end = F.date_add(week_begin, 6)
    shift = (13 - fiscal_start_month) % 12
    fiscal_date = F.add_months(d, shift)
    fiscal_year = F.year(fiscal_date)
    fiscal_month = F.month(fiscal_date)
    fiscal_quarter = F.quarter(fiscal_date)
    fiscal_year_start = F.add_months(F.make_date(fiscal_year, F.lit(1), F.lit(1)), -shift)
    holiday_list = F.array(*[F.lit(h) for h in holidays]) if holidays else None
    cols = {
        "date_key": date_key(d),
        "date": d,
        "full_date_description": F.date_format(d, "EEEE, MMMM d, yyyy"),
        "day_number_in_week": dow.cast("int"),
        "day_number_in_month": dom,
        "day_number_in_year": F.dayofyear(d),
        "day_name": F.date_format(d, "EEEE"),
        "day_abbrev": F.date_format(d, "EEE"),
        "weekday_flag": dow <= 5,
        "us_holiday_flag": _us_holiday(d, month, dom, dow),
        "second_holiday_flag": F.array_contains(holiday_list, d) if holidays else F.lit(False),
        "month_end_flag": d == F.last_day(d),
        "week_begin_date_key": date_key(week_begin),
        "week_begin_date": week_begin,
        "week_end_date_key": date_key(week_end),
        "week_end_date": week_end,
        "week_number": F.weekofyear(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_abbrev": F.date_format(d, "MMM"),
        "month": month,
        "year_month": year * 100 + month,
        "quarter": F.quarter(d),
        "year_quarter": year * 10 + F.quarter(d),
        "year": year,
        "fiscal_week": (F.floor(F.datediff(d, fiscal_year_start) / 7) + 1).cast("int"),
        "fiscal_month": fiscal_month,
        "fiscal_year_month": fiscal_year * 100 + fiscal_month,
        "fiscal_quarter": fiscal_quarter,
        "fiscal_year_quarter": fiscal_year * 10 + fiscal_quarter,
        "fiscal_half": F.when(fiscal_month <= 6, 1).otherwise(2),
        "fiscal_year": fiscal_year,
        "date_timestamp": F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd")),
        "current_flag": F.lit(True),
        "effective_date": first,
        "expiry_date": F.lit(dt.date(9999, 12, 31)),
    }
    return base.select(*[cols[c].alias(c) for c in COLUMNS])
