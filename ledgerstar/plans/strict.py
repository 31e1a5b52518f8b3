"""All-or-nothing loading of the star: a table with one incomplete row takes in none.

The regular load keeps incomplete rows out and goes on with the rest. Here such a row
refuses its whole table, as a declared ``NOT NULL`` does in a database: what is loaded is
complete, and the failing columns are named. References between tables still go to the
members that the regular load accepts, so one refused table doesn't spoil the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import any_null
from ..operators.versions import latest_version
from ..sources.tables import TableStore
from . import dimensions as d
from .facts import REASON_COLUMNS
from .warehouse import Warehouse

#: Tables of the star, in the order in which they are loaded.
TABLES = ("dim_channel", "dim_location", "dim_store", "dim_customer", "dim_reseller", "dim_product",
          "fact_sales", "fact_sales_target", "fact_product_target")


def _candidates(wh: Warehouse, table: str) -> tuple[DataFrame, list[str]]:
    """The rows that would enter ``table`` if nothing were required, and its required columns."""
    x = wh.extract
    if table == "dim_channel":
        rows = d.channel_members(x("channel"), x("channel_category"))
    elif table == "dim_location":
        addresses = d.current_addresses(x("store"), x("shopper"), x("reseller"))
        rows = reduce(DataFrame.union, [df.select(*d.ADDRESS) for _, df in addresses]).distinct()
    elif table == "dim_store":
        rows = d.store_members(x("store"), wh.table("dim_location"))
    elif table == "dim_customer":
        rows = d.located_customers(latest_version(x("shopper"), "customer_id"), wh.table("dim_location"))
    elif table == "dim_reseller":
        rows = d.reseller_members(x("reseller").withColumnRenamed("contact", "contact_name"),
                                  wh.table("dim_location"))
    elif table == "dim_product":
        rows = d.product_members(x("product"), x("product_type"), x("product_category"), wh.corrected)
    else:
        amount = {"fact_sales_target": "sales_target_amount", "fact_product_target": "product_target_qty"}[table]
        return wh.table(table), [amount]
    return rows, rows.columns


def null_profile(wh: Warehouse, table: str) -> tuple[int, int, dict[str, int]]:
    """Candidates of ``table``, those with a null in a required column, and the nulls of each failing column.

    The sales fact and its rejects together are its candidates, so their saved rows are counted.
    """
    if table == "fact_sales":
        rejects = wh.table("fact_sales_rejects")
        named = rejects.agg(*[F.count_if(F.array_contains(F.split("reason", ","), c)).alias(c)
                              for c in REASON_COLUMNS]).first().asDict()
        return wh.rows("fact_sales") + wh.rows("fact_sales_rejects"), wh.rows("fact_sales_rejects"), {
            c: n for c, n in named.items() if n}
    rows, required = _candidates(wh, table)
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(any_null(required)).alias("_bad"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
    return counts.pop("_rows"), counts.pop("_bad"), {c: n for c, n in counts.items() if n}


def strict_load(wh: Warehouse, root: str) -> tuple[DataFrame, DataFrame]:
    """Load the star's tables under ``root``, each one whole or not at all.

    Returns the outcome of each table (``table_name``, ``candidate_count``,
    ``null_count``, ``loaded``) and the failing columns of the refused ones
    (``table_name``, ``column_name``, ``null_count``). A refused table keeps the
    version that an earlier load left under ``root``, if any.
    """
    wh.ensure(TABLES)
    store, outcome, failing = TableStore(wh.spark, root), [], []
    for table in TABLES:
        candidates, incomplete, columns = null_profile(wh, table)
        if not incomplete:
            store.write(wh.table(table), table)
        outcome.append((table, candidates, incomplete, not incomplete))
        failing += [(table, column, nulls) for column, nulls in columns.items()]
    return (
        wh.spark.createDataFrame(outcome, "table_name string, candidate_count long, null_count long, loaded boolean"),
        wh.spark.createDataFrame(failing, "table_name string, column_name string, null_count long"),
    )
