"""A small hand-worked retail case, written as extract files.

All names, addresses and figures are made up for the tests: two stores
(store id 1 is store number 5, store id 5 is store number 8), one reseller,
one customer, two products and six sales, one of them without lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerstar.sources.schemas import SCHEMAS

T0 = dt.datetime(2012, 12, 31, 8, 0)
A = (T0, "corp\\test", None, None)


def extracts() -> dict[str, list[tuple]]:
    return {
        "channel_category": [(1, "Own Retail", *A)],
        "channel": [(1, 1, "Flagship", *A), (2, 1, "Web-Shop", *A)],
        "product_category": [(1, "Clothing", *A)],
        "product_type": [(1, 1, "A", *A), (2, 1, "B", *A)],
        "product": [
            (1, 1, "Shirt", None, None, 1, D("0.50"), D("10.00"), D("4.00"), *A, D("7.00")),
            (2, 2, "Scarf", None, None, 1, D("0.20"), D("6.99"), D("2.00"), *A, D("3.50")),
        ],
        "store": [
            (1, 1, 5, "Ann Manager", "1 Main Plaza", "Springfield", "IL", "USA", 62701, "555", *A),
            (5, 1, 8, "Bob Manager", "2 High Arcade", "Shelbyville", "IL", "USA", 62565, "556", *A),
        ],
        "reseller": [("R1", "Cy Contact", "cy@example.test", "3 Trade Park", "Ogdenville",
                      "IL", "USA", 62000, "557", *A, "Trade Co")],
        "shopper": [("C1", 1, "Dee", "Buyer", "F", "dee@example.test", "4 Elm Street",
                     "Springfield", "IL", "USA", 62701, "558", *A)],
        "sales_header": [
            (1, dt.date(13, 1, 1), 1, 1, None, None, *A),
            (2, dt.date(13, 1, 2), 1, 1, None, None, *A),
            (3, dt.date(13, 1, 1), 1, 5, None, None, *A),
            (4, dt.date(13, 1, 3), 2, None, None, "R1", *A),
            (5, dt.date(13, 1, 3), 2, None, "C1", None, *A),
            (6, dt.date(13, 1, 4), 1, 1, None, None, *A),
        ],
        "sales_detail": [
            (11, 1, 1, 10, D("100.00"), *A),
            (21, 2, 1, 20, D("140.00"), *A),
            (31, 3, 2, 3, D("20.97"), *A),
            (41, 4, 2, 100, D("350.00"), *A),
            (51, 5, 1, 1, D("10.00"), *A),
        ],
        "sales_target": [(2013, "Flagship", "Store Number 5", 36500),
                         (2013, "Flagship", "Store Number 8", 1000)],
        "product_target": [(1, "Shirt", 2013, 1000), (2, "SCARF", 2013, 365)],
    }


def write_extracts(spark, folder: str, tables: dict[str, list[tuple]] | None = None) -> str:
    for name, rows in (tables or extracts()).items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


LATER = dt.datetime(2013, 2, 1, 8, 0)


def later_rows():
    """Made-up rows arriving after the first load: a correction, a new sale, late lines."""
    headers = [
        # Sale 2 corrected: it moves to store id 5.
        (2, dt.date(13, 1, 2), 1, 5, None, None, A[0], A[1], LATER, "corp\\fix"),
        (7, dt.date(13, 1, 5), 1, 1, None, None, LATER, A[1], None, None),
    ]
    lines = [
        (61, 6, 2, 2, D("13.98"), LATER, A[1], None, None),     # the empty sale 6 gets a line
        (71, 7, 1, 1, D("10.00"), LATER, A[1], None, None),
        (11, 1, 1, 10, D("90.00"), A[0], A[1], LATER, "corp\\fix"),   # line 11 re-priced
    ]
    return headers, lines
