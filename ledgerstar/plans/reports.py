"""The warehouse's published reports and staging queries.

Each report takes a :class:`~ledgerstar.plans.warehouse.Warehouse` and
returns a lazy DataFrame over its saved tables. Facts are aggregated first
and joined to their (small, broadcast) dimension members by surrogate key,
so shuffles carry pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import TOTAL, percent, ratio
from ..operators.lookups import bounded_broadcast
from .dimensions import members
from .warehouse import Warehouse, daily_sales_frame

DEFAULT_STORES = (5, 8)
DEFAULT_TYPES = ("Men's Casual", "Women's Casual")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _sum(col: str, alias: str, cast: str = TOTAL):
    return F.sum(col).cast(cast).alias(alias)


def daily_sales_vs_target(wh: Warehouse, stores=DEFAULT_STORES,
                          include_empty_days: bool = False) -> DataFrame:
    """Daily sales of the listed store numbers per channel beside the store's daily target.

    Sales are summed per day, channel and store member, then matched to the
    store's target rows of that day on date and store only (each channel of a
    store is compared with the store's whole target). Days without a target
    row vanish. ``target_met`` is 1 only when sales exceed the target.
    ``include_empty_days=True`` also lists target days without sales, with a
    zero amount and no channel, as misses.
    """
    store = wh.small("dim_store", wh.table("dim_store").where(F.col("store_number").isin(list(stores)))
                              .select("store_key", "store_name", "store_number"))
    sums = (wh.table("fact_sales").join(store.select("store_key"), "store_key")
            .groupBy("date_key", "channel_key", "store_key")
            .agg(_sum("sale_amount", "daily_sale_amount")))
    targets = wh.table("fact_sales_target").select("date_key", "store_key", "sales_target_amount")
    channel = wh.small("dim_channel", members(wh.table("dim_channel"), "channel_key")
                                .select("channel_key", "channel_name"))
    cal = wh.small("dim_date", wh.table("dim_date").select(
        "date_key", "year", "month", F.dayofmonth("date").alias("day")))
    if include_empty_days:
        targets = targets.join(store.select("store_key"), "store_key")
        sums = sums.join(targets, ["date_key", "store_key"], "right").select(
            "date_key", "channel_key", "store_key",
            F.coalesce("daily_sale_amount", F.lit(0).cast(TOTAL)).cast(TOTAL)
            .alias("daily_sale_amount"), "sales_target_amount")
        joined = sums
    else:
        joined = sums.join(targets, ["date_key", "store_key"], "inner")
    joined = (joined.join(channel, "channel_key", "left")
              .join(store, "store_key", "inner")
              .join(cal, "date_key", "left"))
    return joined.select(
        "channel_key", "channel_name", "store_key", "store_name", "store_number", "year", "month",
        "day", "daily_sale_amount", "sales_target_amount",
        F.when(F.col("daily_sale_amount") > F.col("sales_target_amount"), 1).otherwise(0)
        .alias("target_met"),
    ).orderBy("year", "month", "day")


def yearly_store_contribution(wh: Warehouse, product_types=DEFAULT_TYPES) -> DataFrame:
    """Each store and product type's yearly amount and quantity, and its share of the year.

    Shares are taken after the filter and partitioned by year alone, so each
    year's rows sum to 100 across stores and types together. The share
    window runs over aggregated rows (stores x types per year).
    """
    s = daily_sales_frame(wh).where(
        (F.col("store_number") > -1) & F.col("product_type").isin(list(product_types)))
    loc = wh.small("dim_location", wh.table("dim_location").select(
        F.col("location_key").alias("store_location_key"), "city", "state_province"))
    g = (s.join(loc, "store_location_key", "left")
         .groupBy("year", "store_key", "store_name", "store_number", "city", "state_province",
                  "product_type")
         .agg(_sum("sale_amount", "yearly_sale_amount"), _sum("sale_qty", "yearly_sale_qty", "long")))
    year = Window.partitionBy("year")
    return g.select(
        "store_key", "store_name", "store_number", F.col("year").cast("int"), "city",
        "state_province", "product_type", "yearly_sale_amount",
        percent(F.col("yearly_sale_amount"), F.sum("yearly_sale_amount").over(year))
        .alias("sale_amount_pct"),
        "yearly_sale_qty",
        percent(F.col("yearly_sale_qty"), F.sum("yearly_sale_qty").over(year)).alias("sale_qty_pct"),
    ).orderBy(F.col("year").asc_nulls_last(), "store_number")


def weekday_sales_trends(wh: Warehouse, stores=DEFAULT_STORES) -> DataFrame:
    """Total and mean amount and quantity per store, product type, weekday and quarter.

    Means are per fact row (sales line), not per day. Sorted Monday to
    Sunday, then by store number and product category.
    """
    s = daily_sales_frame(wh).where(F.col("store_number").isin(list(stores)))
    g = s.groupBy("store_name", "store_number", "product_type", "product_category",
                  F.col("day_name").alias("day"), "day_number_in_week", "year_quarter", "year",
                  "quarter").agg(
        _sum("sale_amount", "total_sale_amount"),
        F.count(F.lit(1)).alias("_n"),
        _sum("sale_qty", "total_sale_qty", "long"),
    )
    return g.select(
        "store_name", "store_number", "product_type", "product_category", "day",
        F.col("year_quarter").cast("int"), F.col("year").cast("int"), F.col("quarter").cast("int"),
        "total_sale_amount", ratio(F.col("total_sale_amount"), F.col("_n")).alias("avg_sale_amount"),
        "total_sale_qty", ratio(F.col("total_sale_qty"), F.col("_n")).alias("avg_sale_qty"),
        "day_number_in_week",
    ).orderBy(F.col("day_number_in_week").asc_nulls_last(), "store_number",
              "product_category").drop("day_number_in_week")


def quantity_vs_target(wh: Warehouse, product_types=DEFAULT_TYPES, start=None,
                       end=None) -> DataFrame:
    """Yearly actual and target quantity per listed product type, with a Total row per year.

    Targets are the sums of the rounded daily targets. Actuals drive the
    join: a type-year without sales is absent; one without a target has a
    null target. Totals are computed from the report's own rows. ``start``
    and ``end`` (dates, inclusive) limit both sales and targets to the same
    days, so a year with missing months is compared like for like.
    """
    types = list(product_types)
    prod = wh.small("dim_product", members(wh.table("dim_product"), "product_key")
                             .where(F.col("product_type").isin(types))
                             .select("product_key", "product_type"))
    cal = wh.table("dim_date").select("date_key", "year", "date")
    if start is not None or end is not None:
        cal = cal.where((F.col("date") >= F.lit(start)) if start is not None else F.lit(True))
        cal = cal.where((F.col("date") <= F.lit(end)) if end is not None else F.lit(True))
        cal = wh.small("dim_date", cal.select("date_key", "year"))
        within = cal.select("date_key")
    else:
        cal = wh.small("dim_date", cal.select("date_key", "year"))
        within = None
    sales = wh.table("fact_sales")
    goals = wh.table("fact_product_target")
    if within is not None:
        sales, goals = sales.join(within, "date_key", "left_semi"), goals.join(
            within, "date_key", "left_semi")
    actual = (sales.join(prod, "product_key").join(cal, "date_key", "left")
              .groupBy("product_type", "year").agg(_sum("sale_qty", "actual_qty", "long")))
    target = (goals.join(prod, "product_key").join(cal, "date_key", "left")
              .groupBy("product_type", "year").agg(_sum("product_target_qty", "target_qty", "long")))
    rows = actual.join(target, (actual["product_type"] == target["product_type"])
                       & (actual["year"] == target["year"]), "left").select(
        actual["product_type"], actual["year"].cast("int").alias("year"), "actual_qty", "target_qty")
    totals = rows.groupBy("year").agg(
        F.sum("actual_qty").cast("long").alias("actual_qty"),
        F.sum("target_qty").cast("long").alias("target_qty"),
    ).select(F.lit("Total").alias("product_type"), "year", "actual_qty", "target_qty")
    return rows.unionByName(totals).distinct()


def store_targets(wh: Warehouse, names=("Store Number 5", "Store Number 8")) -> DataFrame:
    """Staged annual target rows whose target name is one of ``names`` (exact text)."""
    return wh.extract("sales_target").where(F.col("target_name").isin(list(names)))


def store_sales_sample(wh: Warehouse, store_ids=(5, 8), n: int = 10) -> DataFrame:
    """Up to ``n`` staged sales lines of the listed store ids (ids, not store numbers).

    The sample is the first ``n`` lines in line order, planned as a top-k, so
    it repeats from run to run.
    """
    h = wh.extract("sales_header").where(F.col("store_id").isin(list(store_ids)))
    d = wh.extract("sales_detail")
    rows = d.join(h.select("sales_header_id", "date", "store_id"), "sales_header_id", "inner")
    return rows.orderBy("sales_detail_id", "sales_header_id", "product_id", "sales_quantity",
                        "sales_amount", "date", "store_id").limit(n).select(
        "product_id", "sales_quantity", "sales_amount", "date", "store_id")


def product_count_by_type(wh: Warehouse) -> DataFrame:
    """Number of product names per product category and type (a shared name counts each time)."""
    p, t, c = wh.extract("product"), wh.extract("product_type"), wh.extract("product_category")
    joined = (p.select("product", "product_type_id")
              .join(t.select("product_type_id", "product_category_id", "product_type"),
                    "product_type_id")
              .join(c.select("product_category_id", "product_category"), "product_category_id"))
    return joined.groupBy("product_category", "product_type").agg(
        F.count("product").alias("num")).select("num", "product_type", "product_category")


def channel_listing(wh: Warehouse) -> DataFrame:
    """Channels with their category id and category name."""
    ch, cc = wh.extract("channel"), wh.extract("channel_category")
    return ch.join(cc.select("channel_category_id", "channel_category"), "channel_category_id") \
        .select("channel_id", "channel_category_id", "channel", "channel_category")


#: Names under which the reports are published, with the report at its default parameters.
REPORT_VIEWS = {
    "daily_sales_target_v": daily_sales_vs_target,
    "yearly_contribution_per_store_v": yearly_store_contribution,
    "day_week_trends_per_store_v": weekday_sales_trends,
    "qty_target_w_m_casual_v": quantity_vs_target,
}


def publish_report_views(wh: Warehouse) -> list[str]:
    """Register the four sales reports as named session views; a refresh registers them anew."""
    for name, report in REPORT_VIEWS.items():
        report(wh).createOrReplaceTempView(name)
    return list(REPORT_VIEWS)
