"""Date expressions of the sales extracts.

Point-of-sale systems write most sale dates with a two-digit year
(``0013-05-04`` for 2013-05-04).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-digit years the warehouse accepts, and the years they stand for.
SALE_YEARS = {13: 2013, 14: 2014}


def sale_year(date_col: Column | str, years: dict[int, int] = SALE_YEARS) -> Column:
    """Calendar year of a sale: only the listed two-digit years map, anything else is null."""
    y = F.year(F.col(date_col) if isinstance(date_col, str) else date_col)
    expr = None
    for short, full in years.items():
        expr = (F.when(y == short, F.lit(full)) if expr is None
                else expr.when(y == short, F.lit(full)))
    return expr


def repaired_date(date_col: Column | str) -> Column:
    """The date with a two-digit year read as 20yy; full years pass through."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(F.year(d) < 100, F.add_months(d, 2000 * 12)).otherwise(d)


def date_key(date_col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(date_col: Column | str) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")
