"""Fact builds: sales lines, daily sales targets and daily product targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import SALE_YEARS, sale_year
from ..functions.measures import MONEY, per_day_rounded
from ..operators.checks import split_required
from ..operators.lookups import bounded_broadcast, lookup
from ..operators.versions import latest_version
from .dimensions import members

AUDIT = ["created_date", "created_by", "modified_date", "modified_by"]
WRITERS = ["created_by", "modified_by"]

FACT_SALES_COLUMNS = [
    "product_key", "store_key", "reseller_key", "customer_key", "channel_key", "date_key",
    "location_key", "sales_header_id", "sales_detail_id", "sale_amount", "sale_qty",
    "sale_unit_price", "sale_extended_cost", "sale_total_profit",
]
REQUIRED = ["sales_header_id", "sales_detail_id", "sale_amount", "sale_qty", "sale_unit_price",
            "sale_extended_cost", "sale_total_profit"]
REASON_COLUMNS = ["sales_detail_id", "sale_unit_price", "sale_total_profit"]
REJECT_COLUMNS = ["sales_header_id", "sales_detail_id", "product_id", "sales_quantity",
                  "sales_amount", "reason"]


def sale_month(date_key: str):
    """Month of a date key as a whole number (201405); 0 for sales without a day."""
    return F.coalesce(F.floor(F.col(date_key) / 100), F.lit(0)).cast("int")


def current_headers(sales_header: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Latest version of each sales header (``repeated``: ids with several rows, if they are few).

    Who wrote a version neither decides between versions nor enters the fact, so it isn't shuffled.
    """
    return latest_version(sales_header.drop(*WRITERS), "sales_header_id", repeated=repeated).drop(*AUDIT)


def current_details(sales_detail: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Latest version of each sales line (``repeated``: ids with several rows, if they are few)."""
    return latest_version(sales_detail.drop(*WRITERS), "sales_detail_id", repeated=repeated).drop(*AUDIT)


def join_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers joined to their lines, both already reduced to current versions.

    A header without lines keeps one row with null line columns; lines whose
    header is missing are dropped. The result is a left join of headers to
    lines, written as an inner join plus the headers no line names: adaptive
    execution can split a hot header id on either side of an inner join, and
    the anti join reads only the distinct header ids of the lines, so even a
    sale holding a large share of all lines is spread over many tasks. Both
    inputs are read twice, so large ones should be saved tables.
    """
    matched = headers.join(lines, "sales_header_id", "inner")
    named = lines.select("sales_header_id").where(F.col("sales_header_id").isNotNull()).distinct()
    empty = headers.join(named, "sales_header_id", "left_anti").select(
        *headers.columns,
        *[F.lit(None).cast(lines.schema[c].dataType).alias(c)
          for c in lines.columns if c != "sales_header_id"])
    return matched.unionByName(empty)


def current_lines(sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """Current headers joined to their current lines (see :func:`join_lines`)."""
    return join_lines(current_headers(sales_header), current_details(sales_detail))


def line_measures(lines: DataFrame, corrected: bool = False) -> DataFrame:
    """Add the sale measures to lines that carry the product's prices.

    Amount and quantity default to -1; the unit price is their quotient
    (null for quantity 0). Extended cost is the sale amount as the source
    system defines it (``corrected=True``: unit cost times quantity).
    Profit uses the raw inputs in decimals: a line sold at exactly the retail
    price earns the retail unit profit per unit, any other line the
    wholesale unit profit.
    """
    amount, qty = F.col("sales_amount"), F.col("sales_quantity")
    sale_amount = F.coalesce(amount, F.lit(-1).cast(MONEY)).cast(MONEY)
    sale_qty = F.coalesce(qty, F.lit(-1)).cast("long")
    retail = amount == F.col("retail_price") * qty
    profit = F.when(retail, qty * F.col("retail_profit")).otherwise(
        qty * F.col("wholesale_unit_profit"))
    extended = (F.col("cost") * qty) if corrected else sale_amount
    return lines.select(
        "*",
        sale_amount.alias("sale_amount"),
        sale_qty.alias("sale_qty"),
        F.try_divide(sale_amount.cast("double"), sale_qty.cast("double")).alias("sale_unit_price"),
        extended.cast(MONEY).alias("sale_extended_cost"),
        profit.cast(MONEY).alias("sale_total_profit"),
    )


def _product_prices(dim_prod: DataFrame) -> dict[str, str]:
    return {"product_key": "_product_key", "retail_price": "retail_price",
            "retail_profit": "retail_profit", "wholesale_unit_profit": "wholesale_unit_profit",
            "cost": "cost"}


def sales_rows(sales_header: DataFrame, sales_detail: DataFrame, dims: dict[str, DataFrame],
               years: dict[int, int] = SALE_YEARS, corrected: bool = False,
               sizes: dict[str, int | None] | None = None,
               customer_location: bool = False) -> DataFrame:
    """Fact rows before the required-column check, with the raw inputs kept.

    ``dims`` holds ``dim_product``, ``dim_customer``, ``dim_channel``,
    ``dim_reseller``, ``dim_store`` and ``dim_date``; ``sizes`` their known
    row counts, if any. Product, store, reseller and customer keys default
    to -1 (Unknown); channel and date keys stay null on a miss. The location
    is the reseller's, else the store's, else -1; ``customer_location=True``
    tries the customer's location before -1.
    """
    return resolve_lines(current_lines(sales_header, sales_detail), dims, years, corrected, sizes,
                         customer_location)


def resolve_lines(rows: DataFrame, dims: dict[str, DataFrame],
                  years: dict[int, int] = SALE_YEARS, corrected: bool = False,
                  sizes: dict[str, int | None] | None = None,
                  customer_location: bool = False) -> DataFrame:
    """Fact rows (before the required-column check) from current sales lines joined to headers.

    ``rows`` carries the header columns (``sales_header_id``, ``date``,
    ``channel_id``, ``store_id``, ``customer_id``, ``reseller_id``) and the
    line columns (``sales_detail_id``, ``product_id``, ``sales_quantity``,
    ``sales_amount``), one row per line, or one row with null line columns
    for a sale without lines. See :func:`sales_rows` for the rules.
    """
    rows = resolve_headers(rows, dims, years, sizes, customer_location)
    return resolve_products(rows, dims, corrected, sizes, customer_location)


def _member_lookup(rows: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int | None] | None,
                   dim: str, fact_key: str, key: str, columns: dict[str, str]) -> DataFrame:
    return lookup(rows, members(dims[dim], key), fact_key, fact_key, columns,
                  known_rows=(sizes or {}).get(dim))


def resolve_headers(rows: DataFrame, dims: dict[str, DataFrame], years: dict[int, int] = SALE_YEARS,
                    sizes: dict[str, int | None] | None = None,
                    customer_location: bool = False) -> DataFrame:
    """Add the customer, channel, reseller, store and date keys, which only need header columns.

    Run on headers before they meet their lines, each sale is looked up once
    instead of once a line. A header with several matching members gives
    several rows, as its lines would.
    """
    customer_cols = {"customer_key": "_customer_key"}
    if customer_location:
        customer_cols["location_key"] = "_c_loc"
    for dim, fact_key, key, columns in (
        ("dim_customer", "customer_id", "customer_key", customer_cols),
        ("dim_channel", "channel_id", "channel_key", {"channel_key": "channel_key"}),
        ("dim_reseller", "reseller_id", "reseller_key",
         {"reseller_key": "_reseller_key", "location_key": "_r_loc"}),
        ("dim_store", "store_id", "store_key", {"store_key": "_store_key", "location_key": "_s_loc"}),
    ):
        rows = _member_lookup(rows, dims, sizes, dim, fact_key, key, columns)
    cal = F.broadcast(dims["dim_date"].select(
        F.col("date_key"), F.col("year").alias("_y"), F.month("date").alias("_m"),
        F.dayofmonth("date").alias("_d")))
    rows = rows.withColumn("_sale_year", sale_year("date", years))
    return rows.join(
        cal,
        (rows["_sale_year"] == cal["_y"]) & (F.month(rows["date"]) == cal["_m"])
        & (F.dayofmonth(rows["date"]) == cal["_d"]),
        "left",
    ).drop("_sale_year", "_y", "_m", "_d")


def resolve_products(rows: DataFrame, dims: dict[str, DataFrame], corrected: bool = False,
                     sizes: dict[str, int | None] | None = None,
                     customer_location: bool = False) -> DataFrame:
    """Fact rows (before the required-column check) from lines joined to resolved headers."""
    rows = _member_lookup(rows, dims, sizes, "dim_product", "product_id", "product_key",
                          _product_prices(dims["dim_product"]))
    rows = line_measures(rows, corrected)
    return rows.select(
        F.coalesce("_product_key", F.lit(-1)).cast("long").alias("product_key"),
        F.coalesce("_store_key", F.lit(-1)).cast("long").alias("store_key"),
        F.coalesce("_reseller_key", F.lit(-1)).cast("long").alias("reseller_key"),
        F.coalesce("_customer_key", F.lit(-1)).cast("long").alias("customer_key"),
        F.col("channel_key").cast("long"),
        F.col("date_key").cast("int"),
        F.coalesce("_r_loc", "_s_loc", *(["_c_loc"] if customer_location else []), F.lit(-1))
        .cast("long").alias("location_key"),
        "sales_header_id", "sales_detail_id", "sale_amount", "sale_qty", "sale_unit_price",
        "sale_extended_cost", "sale_total_profit",
        "product_id", "sales_quantity", "sales_amount",
    )


def split_sales(rows: DataFrame):
    """``(fact_sales, fact_sales_rejects)`` from checked fact rows."""
    ok, bad = split_required(rows, REQUIRED, REASON_COLUMNS)
    return ok.select(*FACT_SALES_COLUMNS), bad.select(*REJECT_COLUMNS)


def _days_of_year(dim_date: DataFrame) -> DataFrame:
    return F.broadcast(dim_date.select("date_key", F.col("year").alias("_cal_year")))


def spread_over_calendar(rows: DataFrame, dim_date: DataFrame, year_col: str = "year") -> DataFrame:
    """Pair each row with every calendar day of its year (one row with a null day if none).

    The calendar is broadcast, so the fan-out happens inside each task.
    """
    cal = _days_of_year(dim_date)
    return rows.join(cal, rows[year_col] == cal["_cal_year"], "left").drop("_cal_year")


def fact_sales_target(sales_target: DataFrame, dims: dict[str, DataFrame],
                      days: int = 365, sizes: dict[str, int | None] | None = None) -> DataFrame:
    """Daily sales targets of stores, resellers and channels.

    The channel matches by name with hyphens removed from the dimension side
    (null on a miss); store and reseller match the target name exactly (-1 on
    a miss). Several matches give several rows. The annual amount is divided
    by ``days`` (365, leap years too) and rounded half up.
    """
    ch = members(dims["dim_channel"], "channel_key").select(
        "channel_key", F.replace(F.col("channel_name"), F.lit("-"), F.lit("")).alias("_ch"))
    st = members(dims["dim_store"], "store_key").select("store_key", F.col("store_name").alias("_st"))
    rs = members(dims["dim_reseller"], "reseller_key").select(
        "reseller_key", F.col("reseller_name").alias("_rs"))
    sizes = sizes or {}
    t = sales_target
    t = t.join(bounded_broadcast(ch, known_rows=sizes.get("dim_channel")),
               t["channel_name"] == ch["_ch"], "left")
    t = t.join(bounded_broadcast(st, known_rows=sizes.get("dim_store")),
               t["target_name"] == st["_st"], "left")
    t = t.join(bounded_broadcast(rs, known_rows=sizes.get("dim_reseller")),
               t["target_name"] == rs["_rs"], "left")
    t = t.select(
        F.coalesce("store_key", F.lit(-1)).cast("long").alias("store_key"),
        F.coalesce("reseller_key", F.lit(-1)).cast("long").alias("reseller_key"),
        F.col("channel_key").cast("long"),
        "year",
        per_day_rounded(F.col("target_sales_amount"), days).alias("sales_target_amount"),
    )
    return spread_over_calendar(t, dims["dim_date"]).select(
        "store_key", "reseller_key", "channel_key", F.col("date_key").cast("int"),
        "sales_target_amount")


def fact_product_target(product_target: DataFrame, dims: dict[str, DataFrame],
                        days: int = 365, sizes: dict[str, int | None] | None = None) -> DataFrame:
    """Daily product quantity targets; the product key is null when the product is unknown."""
    prod = members(dims["dim_product"], "product_key").select(
        "product_key", F.col("product_id").alias("_pid"))
    known = (sizes or {}).get("dim_product")
    t = product_target.join(bounded_broadcast(prod, known_rows=known),
                            product_target["product_id"] == prod["_pid"], "left")
    t = t.select(F.col("product_key").cast("long"), "year",
                 per_day_rounded(F.col("target_sales_qty"), days).alias("product_target_qty"))
    return spread_over_calendar(t, dims["dim_date"]).select(
        "product_key", F.col("date_key").cast("int"), "product_target_qty")


def spread_exact(product_target: DataFrame) -> DataFrame:
    """Spread each annual product target over the real days of its year, adding back exactly.

    A year of n days (365 or 366) and quantity q gives every day
    ``floor(q / n)``, and the first ``q mod n`` days one more. The days are
    generated inside each task from the row itself.
    """
    t = product_target.where(F.col("year").isNotNull() & F.col("target_sales_qty").isNotNull())
    first = F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31))
    days = t.select(
        "product_id", "target_sales_qty",
        (F.datediff(last, first) + 1).alias("_n"),
        F.posexplode(F.sequence(first, last)).alias("_i", "date"),
    )
    # Whole-number division: doubles would spread very large quantities wrongly.
    share = F.expr("(target_sales_qty - pmod(target_sales_qty, _n)) div _n"
                   " + IF(_i < pmod(target_sales_qty, _n), 1, 0)")
    return days.select("product_id", "date", share.cast("long").alias("target_qty"))
