"""Sales analytics over the star: rankings, attainment, trends, customers and baskets.

All reports read the saved star through :class:`Warehouse`. Facts are
aggregated before any window, so every window partition holds aggregated
rows (products, days or months of one store), never raw sales lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import TOTAL, percent, ratio
from ..operators.keys import number_within
from ..operators.lookups import bounded_broadcast
from ..operators.versions import latest_version
from .dimensions import members
from .facts import AUDIT
from .warehouse import Warehouse, daily_sales_frame


def _sum(col, alias: str, cast: str = TOTAL):
    return F.sum(col).cast(cast).alias(alias)


def _store_sales(wh: Warehouse) -> DataFrame:
    """Dated fact rows of real store members."""
    return daily_sales_frame(wh).where((F.col("store_key") > -1) & F.col("date_key").isNotNull())


def _dated(wh: Warehouse) -> DataFrame:
    return daily_sales_frame(wh).where(F.col("date_key").isNotNull())


# -- rankings -------------------------------------------------------------------

def top_products_per_store(wh: Warehouse, k: int = 10) -> DataFrame:
    """The products with the ``k`` highest yearly amounts per store (dense rank, ties kept)."""
    g = _store_sales(wh).groupBy("store_key", "year", "product_key").agg(
        _sum("sale_amount", "amount"))
    w = Window.partitionBy("store_key", "year").orderBy(F.col("amount").desc())
    ranked = g.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    names = wh.small("dim_product", wh.table("dim_product").select("product_key", "product_name"))
    return ranked.join(names, "product_key", "left").select(
        "store_key", F.col("year").cast("int"), "product_key", "product_name", "amount",
        F.col("rank").cast("int"))


def store_sales_rank(wh: Warehouse) -> DataFrame:
    """Stores ranked by yearly amount within their state and across the chain."""
    loc = wh.small("dim_location", wh.table("dim_location").select(
        F.col("location_key").alias("store_location_key"), "state_province"))
    g = (_store_sales(wh).groupBy("store_key", "store_number", "store_location_key", "year")
         .agg(_sum("sale_amount", "amount")).join(loc, "store_location_key", "left"))
    by_state = Window.partitionBy("state_province", "year").orderBy(F.col("amount").desc())
    by_year = Window.partitionBy("year").orderBy(F.col("amount").desc())
    return g.select("store_key", "store_number", "state_province", F.col("year").cast("int"),
                    "amount", F.rank().over(by_state).cast("int").alias("state_rank"),
                    F.rank().over(by_year).cast("int").alias("chain_rank"))


def location_sales_by_state(wh: Warehouse) -> DataFrame:
    """Yearly amount, quantity and profit per country, state and city of the selling location."""
    loc = wh.small("dim_location", wh.table("dim_location").select(
        "location_key", "country", "state_province", "city"))
    g = _dated(wh).groupBy("location_key", "year").agg(
        _sum("sale_amount", "total_amount"), _sum("sale_qty", "total_qty", "long"),
        _sum("sale_total_profit", "total_profit"), F.count(F.lit(1)).alias("line_count"))
    return g.join(loc, "location_key", "left").groupBy(
        "country", "state_province", "city", "year").agg(
        _sum("total_amount", "total_amount"), _sum("total_qty", "total_qty", "long"),
        _sum("total_profit", "total_profit"), _sum("line_count", "line_count", "long")).select(
        "country", "state_province", "city", F.col("year").cast("int"), "total_amount",
        "total_qty", "total_profit", "line_count")


# -- baskets --------------------------------------------------------------------

def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Number of sales with one, two, three ... lines, per channel."""
    per_sale = daily_sales_frame(wh).groupBy("sales_header_id", "channel_name").agg(
        F.count(F.lit(1)).alias("lines"))
    return per_sale.groupBy("channel_name", "lines").agg(
        F.count(F.lit(1)).alias("header_count")).select(
        "channel_name", F.col("lines").cast("long"), "header_count")


def basket_summary_per_store(wh: Warehouse) -> DataFrame:
    """Average sale value, lines and units per sale for each store and month."""
    per_sale = _store_sales(wh).groupBy("store_key", "year", "month", "sales_header_id").agg(
        F.sum("sale_amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
        F.sum("sale_qty").alias("units"))
    return per_sale.groupBy("store_key", "year", "month").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("amount").alias("_amount"), F.sum("lines").alias("_lines"),
        F.sum("units").alias("_units")).select(
        "store_key", F.col("year").cast("int"), F.col("month").cast("int"), "sale_count",
        ratio(F.col("_amount"), F.col("sale_count")).alias("avg_basket_amount"),
        ratio(F.col("_lines"), F.col("sale_count")).alias("avg_lines"),
        ratio(F.col("_units"), F.col("sale_count")).alias("avg_units"))


# -- profitability --------------------------------------------------------------

def product_profitability(wh: Warehouse) -> DataFrame:
    """Yearly revenue, profit, units and realised margin per product, ranked by profit."""
    g = (_dated(wh).where(F.col("product_key") > -1)
         .groupBy("product_key", "product_name", "year")
         .agg(_sum("sale_amount", "revenue"), _sum("sale_total_profit", "profit"),
              _sum("sale_qty", "units", "long")))
    w = Window.partitionBy("year").orderBy(F.col("profit").desc())
    return g.select("product_key", "product_name", F.col("year").cast("int"), "revenue", "profit",
                    "units", ratio(F.col("profit"), F.col("revenue")).alias("realised_margin"),
                    F.rank().over(w).cast("int").alias("profit_rank"))


def margin_by_type_and_channel(wh: Warehouse) -> DataFrame:
    """Monthly revenue, profit and margin per product type and channel."""
    g = _dated(wh).groupBy("product_type", "channel_name", "year", "month").agg(
        _sum("sale_amount", "revenue"), _sum("sale_total_profit", "profit"))
    return g.select("product_type", "channel_name", F.col("year").cast("int"),
                    F.col("month").cast("int"), "revenue", "profit",
                    ratio(F.col("profit"), F.col("revenue")).alias("margin"))


def price_realization_by_product(wh: Warehouse) -> DataFrame:
    """Share of each product's lines sold at the retail price, the wholesale price or another price."""
    lines = latest_version(wh.extract("sales_detail"), "sales_detail_id").where(
        F.col("sales_quantity").isNotNull() & (F.col("sales_quantity") > 0)
        & F.col("sales_amount").isNotNull())
    prod = wh.small("dim_product", members(wh.table("dim_product"), "product_key").select(
        "product_id", "retail_price", "wholesale_price"))
    j = lines.join(prod, "product_id", "inner")
    qty, amount = F.col("sales_quantity"), F.col("sales_amount")
    band = (F.when(amount == F.col("retail_price") * qty, "retail")
            .when(amount == F.col("wholesale_price") * qty, "wholesale").otherwise("other"))
    return j.groupBy("product_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(qty).cast("long").alias("units"))


# -- daily store series -----------------------------------------------------------

def _store_days(wh: Warehouse) -> DataFrame:
    return _store_sales(wh).groupBy("store_key", "date_key", "date", "day_name",
                                    "day_number_in_week").agg(_sum("sale_amount", "day_amount"))


def daily_sales_anomalies(wh: Warehouse, z: float = 3.0) -> DataFrame:
    """Store days whose amount lies more than ``z`` standard deviations from that weekday's mean."""
    days = _store_days(wh)
    stats = days.groupBy("store_key", "day_number_in_week").agg(
        F.avg(F.col("day_amount").cast("double")).alias("mean_amount"),
        F.stddev_pop(F.col("day_amount").cast("double")).alias("_sd"))
    j = days.join(stats, ["store_key", "day_number_in_week"])
    score = (F.col("day_amount").cast("double") - F.col("mean_amount")) / F.col("_sd")
    return j.where((F.col("_sd") > 0) & (F.abs(F.col("day_amount").cast("double")
                                               - F.col("mean_amount")) > F.lit(z) * F.col("_sd"))) \
        .select("store_key", "date_key", "day_name", "day_amount", "mean_amount",
                score.alias("z_score"))


def moving_average_store_sales(wh: Warehouse, days: int = 7) -> DataFrame:
    """Seven-day moving average of each store's daily amount over every day of its range.

    Each store's days from its first to its last dated sale are generated in
    place (``sequence``), days without sales count 0, and the window covers
    the day and the six days before it within the range.
    """
    sums = _store_days(wh).select("store_key", "date", "day_amount")
    span = sums.groupBy("store_key").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    every = span.select("store_key", F.explode(F.sequence("_first", "_last")).alias("date"))
    filled = every.join(sums, ["store_key", "date"], "left").select(
        "store_key", "date",
        F.coalesce(F.col("day_amount"), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("day_amount"))
    w = Window.partitionBy("store_key").orderBy("date").rowsBetween(-(days - 1), 0)
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "date"))
    return filled.join(cal, "date", "left").select(
        "store_key", "date_key", "day_amount",
        F.avg(F.col("day_amount").cast("double")).over(w).alias("avg_7d"))


# -- attainment -------------------------------------------------------------------

def _dated_targets(wh: Warehouse) -> DataFrame:
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "date", "year", "month"))
    return wh.table("fact_sales_target").join(cal, "date_key", "inner")


def monthly_store_attainment(wh: Warehouse) -> DataFrame:
    """Monthly store sales against the sum of the store's daily targets."""
    actual = _store_sales(wh).groupBy("store_key", "year", "month").agg(
        _sum("sale_amount", "actual_amount"))
    target = (_dated_targets(wh).where(F.col("store_key") > -1)
              .groupBy("store_key", "year", "month")
              .agg(F.sum("sales_target_amount").cast("long").alias("target_amount")))
    j = actual.join(target, ["store_key", "year", "month"], "full")
    stores = wh.small("dim_store", members(wh.table("dim_store"), "store_key")
                               .select("store_key", "store_number"))
    return j.join(stores, "store_key", "left").select(
        "store_key", "store_number", F.col("year").cast("int"), F.col("month").cast("int"),
        "actual_amount", "target_amount",
        percent(F.col("actual_amount"), F.col("target_amount")).alias("attainment_pct"))


def ytd_store_attainment(wh: Warehouse) -> DataFrame:
    """Year-to-date running sales and running target per store and day.

    Covers every calendar day of each year in which the store has a target
    row; running sums restart each 1 January.
    """
    targets = _dated_targets(wh).where(F.col("store_key") > -1)
    day_target = targets.groupBy("store_key", "date_key").agg(
        F.sum("sales_target_amount").cast("long").alias("day_target"))
    years = targets.select("store_key", "year").distinct()
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "date", "year"))
    grid = years.join(cal, "year")
    day_amount = _store_sales(wh).groupBy("store_key", "date_key").agg(
        _sum("sale_amount", "day_amount"))
    j = (grid.join(day_amount, ["store_key", "date_key"], "left")
         .join(day_target, ["store_key", "date_key"], "left")
         .select("store_key", "date_key", "date", "year",
                 F.coalesce("day_amount", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("day_amount"),
                 F.coalesce("day_target", F.lit(0)).cast("long").alias("day_target")))
    w = Window.partitionBy("store_key", "year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0)
    return j.select("store_key", "date_key", "day_amount",
                    F.sum("day_amount").over(w).cast(TOTAL).alias("ytd_amount"),
                    "day_target", F.sum("day_target").over(w).cast("long").alias("ytd_target"))


def _full_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where null keys match each other."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(r, cond, "full")
    return j.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
                    *[c for c in left.columns if c not in keys],
                    *[c for c in right.columns if c not in keys])


def channel_yearly_attainment(wh: Warehouse) -> DataFrame:
    """Yearly sales per channel against the channel's summed daily targets."""
    actual = _dated(wh).groupBy("channel_key", "year").agg(_sum("sale_amount", "actual_amount"))
    target = _dated_targets(wh).groupBy("channel_key", "year").agg(
        F.sum("sales_target_amount").cast("long").alias("target_amount"))
    j = _full_null_safe(actual, target, ["channel_key", "year"])
    ch = wh.small("dim_channel", members(wh.table("dim_channel"), "channel_key")
                           .select("channel_key", "channel_name"))
    return j.join(ch, "channel_key", "left").select(
        "channel_key", "channel_name", F.col("year").cast("int"), "actual_amount", "target_amount")


def reseller_yearly_attainment(wh: Warehouse) -> DataFrame:
    """Yearly sales per reseller against its summed daily targets, with percent attained."""
    actual = _dated(wh).where(F.col("reseller_key") > -1).groupBy("reseller_key", "year").agg(
        _sum("sale_amount", "actual_amount"))
    target = (_dated_targets(wh).where(F.col("reseller_key") > -1)
              .groupBy("reseller_key", "year")
              .agg(F.sum("sales_target_amount").cast("long").alias("target_amount")))
    j = actual.join(target, ["reseller_key", "year"], "full")
    rs = wh.small("dim_reseller", members(wh.table("dim_reseller"), "reseller_key")
                           .select("reseller_key", "reseller_name"))
    return j.join(rs, "reseller_key", "left").select(
        "reseller_key", "reseller_name", F.col("year").cast("int"), "actual_amount",
        "target_amount", percent(F.col("actual_amount"), F.col("target_amount"))
        .alias("attainment_pct"))


def product_monthly_attainment(wh: Warehouse) -> DataFrame:
    """Monthly quantity sold per product against its summed daily quantity targets."""
    actual = (_dated(wh).where(F.col("product_key") > -1)
              .groupBy("product_key", "year", "month")
              .agg(F.sum("sale_qty").cast("long").alias("actual_qty")))
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "year", "month"))
    target = (wh.table("fact_product_target").where(F.col("product_key").isNotNull())
              .join(cal, "date_key", "inner").groupBy("product_key", "year", "month")
              .agg(F.sum("product_target_qty").cast("long").alias("target_qty")))
    j = actual.join(target, ["product_key", "year", "month"], "full")
    prod = wh.small("dim_product", members(wh.table("dim_product"), "product_key")
                             .select("product_key", "product_id"))
    return j.join(prod, "product_key", "left").select(
        "product_key", "product_id", F.col("year").cast("int"), F.col("month").cast("int"),
        "actual_qty", "target_qty")


def target_coverage_gaps(wh: Warehouse) -> DataFrame:
    """Products sold in a year without a quantity target, and targeted products without sales."""
    from .facts import current_lines
    from ..functions.dates import sale_year

    lines = current_lines(wh.extract("sales_header"), wh.extract("sales_detail"))
    sold = (lines.where(F.col("sales_detail_id").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", sale_year("date").cast("long").alias("year"))
            .where(F.col("year").isNotNull())
            .groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("line_count")))
    targeted = wh.extract("product_target").groupBy("product_id", "year").agg(
        F.sum("target_sales_qty").cast("long").alias("target_qty"))
    j = sold.join(targeted, ["product_id", "year"], "full")
    gap = (F.when(F.col("target_qty").isNull() & F.col("line_count").isNotNull(), "no_target")
           .when(F.col("line_count").isNull(), "no_sales"))
    return j.select("product_id", F.col("year").cast("long"), gap.alias("gap"),
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    "target_qty").where(F.col("gap").isNotNull())


# -- rollups and period comparisons -------------------------------------------------

ROLLUP_LEVELS = {
    "type": ("year", "quarter", "month", "product_category", "product_type"),
    "category": ("year", "quarter", "month", "product_category"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "all": (),
}


def sales_rollup_by_period_and_category(wh: Warehouse) -> DataFrame:
    """Amount, quantity, profit and lines over year, quarter, month, category and type, with subtotals.

    One grouping-sets aggregation (a single expand and shuffle); ``level``
    names the set each row belongs to.
    """
    cols = ["year", "quarter", "month", "product_category", "product_type"]
    s = daily_sales_frame(wh)
    sets = [[F.col(c) for c in level] for level in ROLLUP_LEVELS.values()]
    g = s.groupingSets(sets, *cols).agg(
        _sum("sale_amount", "total_amount"), _sum("sale_qty", "total_qty", "long"),
        _sum("sale_total_profit", "total_profit"), F.count(F.lit(1)).alias("line_count"),
        F.grouping_id(*cols).alias("_gid"))
    level = None
    for name, members_ in ROLLUP_LEVELS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in members_)
        level = (F.when(F.col("_gid") == gid, name) if level is None
                 else level.when(F.col("_gid") == gid, name))
    return g.select(level.alias("level"), F.col("year").cast("int"), F.col("quarter").cast("int"),
                    F.col("month").cast("int"), "product_category", "product_type",
                    "total_amount", "total_qty", "total_profit", "line_count")


def store_year_over_year(wh: Warehouse) -> DataFrame:
    """Monthly store sales beside the same month of the previous year, with growth."""
    g = _store_sales(wh).groupBy("store_key", "store_number", "year", "month").agg(
        _sum("sale_amount", "amount"))
    prior = g.select("store_key", (F.col("year") + 1).alias("year"), "month",
                     F.col("amount").alias("prior_amount"))
    j = g.join(prior, ["store_key", "year", "month"], "left")
    return j.select("store_key", "store_number", F.col("year").cast("int"),
                    F.col("month").cast("int"), "amount", "prior_amount",
                    percent(F.col("amount") - F.col("prior_amount"), F.col("prior_amount"))
                    .alias("growth_pct"))


def product_type_year_over_year(wh: Warehouse) -> DataFrame:
    """Quantity and amount per product type and month beside the same month a year earlier."""
    g = _dated(wh).groupBy("product_type", "year", "month").agg(
        F.sum("sale_qty").cast("long").alias("qty"), _sum("sale_amount", "amount"))
    prior = g.select("product_type", (F.col("year") + 1).alias("year"), "month",
                     F.col("qty").alias("prior_qty"), F.col("amount").alias("prior_amount"))
    j = g.join(prior, ["product_type", "year", "month"], "left")
    return j.select("product_type", F.col("year").cast("int"), F.col("month").cast("int"), "qty",
                    "amount", "prior_qty", "prior_amount",
                    percent(F.col("qty") - F.col("prior_qty"), F.col("prior_qty"))
                    .alias("qty_growth_pct"))


def channel_mix_per_store(wh: Warehouse) -> DataFrame:
    """Each channel's share of a store's yearly sales."""
    g = _store_sales(wh).groupBy("store_key", "store_number", "year", "channel_name").agg(
        _sum("sale_amount", "amount"))
    total = F.sum("amount").over(Window.partitionBy("store_key", "year"))
    return g.select("store_key", "store_number", F.col("year").cast("int"), "channel_name",
                    "amount", percent(F.col("amount"), total).alias("share_pct"))


# -- customers ------------------------------------------------------------------------

def _customer_sales(wh: Warehouse) -> DataFrame:
    cust = wh.small("dim_customer", members(wh.table("dim_customer"), "customer_key")
                             .select("customer_key", "customer_id"))
    return _dated(wh).where(F.col("customer_key") > -1).join(cust, "customer_key", "inner")


def customer_rfm(wh: Warehouse, as_of: dt.date = dt.date(2014, 10, 31)) -> DataFrame:
    """Recency (days), frequency (sales) and monetary value of each known customer as of a date."""
    s = _customer_sales(wh).where(F.col("date") <= F.lit(as_of))
    return s.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency_days"),
        F.count_distinct("sales_header_id").alias("frequency"),
        _sum("sale_amount", "monetary"))


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Monthly cohorts by first purchase and how many of them buy in each later month."""
    active = _customer_sales(wh).select(
        "customer_id", F.trunc("date", "month").alias("activity_month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    j = active.join(first, "customer_id")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    g = j.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return g.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers", "cohort_size")


def _with_customer_ids(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Add ``customer_id`` to fact rows; only rows of known customers go through the join.

    Most sales have no known customer (key -1); keeping them out of the join
    stops them from piling into one task when the dimension is too large to
    broadcast.
    """
    cust = wh.small("dim_customer", members(wh.table("dim_customer"), "customer_key")
                    .select("customer_key", "customer_id"))
    known = rows.where(F.col("customer_key") > -1).join(cust, "customer_key", "left")
    unknown = rows.where(~(F.col("customer_key") > -1) | F.col("customer_key").isNull()) \
        .withColumn("customer_id", F.lit(None).cast("string"))
    return known.unionByName(unknown)


def distinct_shoppers_per_store_month(wh: Warehouse) -> DataFrame:
    """Exact distinct known customers and distinct sales per store and month."""
    s = _with_customer_ids(wh, _store_sales(wh))
    return s.groupBy("store_key", "year", "month").agg(
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_distinct("sales_header_id").alias("sales")).select(
        "store_key", F.col("year").cast("int"), F.col("month").cast("int"),
        "distinct_customers", "sales")


def approx_distinct_shoppers_per_store_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Distinct known customers per store and month from a HyperLogLog++ sketch (1% error)."""
    s = _with_customer_ids(wh, _store_sales(wh))
    return s.groupBy("store_key", "year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")).select(
        "store_key", F.col("year").cast("int"), F.col("month").cast("int"), "approx_customers")


def new_vs_returning_customers(wh: Warehouse) -> DataFrame:
    """Per store and month, distinct buying customers new to the chain and returning ones."""
    s = _customer_sales(wh)
    first = s.groupBy("customer_id").agg(F.min(F.trunc("date", "month")).alias("_first"))
    visits = (s.where(F.col("store_key") > -1)
              .select("store_key", "year", "month", "customer_id",
                      F.trunc("date", "month").alias("_m")).distinct()
              .join(first, "customer_id"))
    is_new = F.col("_m") == F.col("_first")
    return visits.groupBy("store_key", "year", "month").agg(
        F.sum(is_new.cast("long")).alias("new_customers"),
        F.sum((~is_new).cast("long")).alias("returning_customers")).select(
        "store_key", F.col("year").cast("int"), F.col("month").cast("int"), "new_customers",
        "returning_customers")


# -- distributions ----------------------------------------------------------------------

QUANTILES = (50, 90, 99)


def line_amount_quantiles(wh: Warehouse, percents=QUANTILES) -> DataFrame:
    """Exact median and upper percentiles of line amount per store and year.

    The q-quantile of n sorted amounts is the smallest with 1-based position
    >= q * n. Amounts are counted per value first, so each window holds the
    distinct amounts of one store-year rather than its lines.
    """
    s = _store_sales(wh).select("store_key", "year", "sale_amount")
    counts = s.groupBy("store_key", "year", "sale_amount").agg(F.count(F.lit(1)).alias("_c"))
    grp = Window.partitionBy("store_key", "year")
    cum = counts.select(
        "*",
        F.sum("_c").over(grp.orderBy("sale_amount").rowsBetween(Window.unboundedPreceding, 0))
        .alias("_cum"),
        F.sum("_c").over(grp).alias("line_count"))
    aggs = []
    for p in percents:
        # Smallest position >= p% of n, in exact integer arithmetic.
        need = F.floor((F.col("line_count") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("sale_amount"))).alias(f"p{p}"))
    return cum.groupBy("store_key", "year", "line_count").agg(*aggs).select(
        "store_key", F.col("year").cast("int"), F.col("line_count").cast("long"),
        *[F.col(f"p{p}").cast("decimal(18,2)") for p in percents])


def approx_line_amount_quantiles(wh: Warehouse, percents=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Median and upper percentiles of line amount per store and year, within 1% of rank.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at most
    n / ``accuracy``, so small groups get the exact rank.
    """
    qs = [p / 100 for p in percents]
    groups = _store_sales(wh).groupBy("store_key", "year").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.percentile_approx("sale_amount", qs, accuracy).alias("_q"))
    return groups.select(
        "store_key", F.col("year").cast("int"), F.col("line_count").cast("long"),
        *[F.col("_q")[i].cast("decimal(18,2)").alias(f"p{p}") for i, p in enumerate(percents)])


def approx_top_products(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts.

    Counts are exact: a per-product count is a map-side combined aggregation
    whose output is bounded by the number of products; the total line count
    is one more aggregate, and only that number reaches the driver.
    """
    lines = wh.extract("sales_detail")
    n = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    threshold = Decimal(str(share)) * n
    return counts.where(
        F.col("product_id").isNotNull()
        & (F.col("approx_lines").cast("decimal(38,6)") >= F.lit(threshold).cast("decimal(38,6)"))
    ).select("product_id", F.col("approx_lines").cast("long"))


# -- sampling ------------------------------------------------------------------------------

def sales_sample_by_store(wh: Warehouse, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) fact rows from each store's n rows, uniformly, repeatably.

    Every row gets a pseudo-random number in [0, 1) from a hash of the seed
    and its identity; a store's sample is its rows with the smallest numbers.
    Only candidates below a per-store threshold (the fraction plus six
    standard deviations) are ranked, and a store whose candidates would not
    fill its sample (about one in a billion) takes all its rows instead, so
    the result stays exact. Ranks come from a range-partitioned sort, so a
    store holding a large share of the rows is still spread over many tasks.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    whole = wh.table("fact_sales")
    columns = ["store_key", "sales_header_id", "sales_detail_id", "product_key", "sale_amount", "sale_qty"]
    # The hash takes in every column, so rows that differ only elsewhere are drawn apart.
    mantissa = F.xxhash64(F.lit(seed), *whole.columns).bitwiseAND(F.lit((1 << 53) - 1))
    keyed = whole.select(*columns, (mantissa.cast("double") / float(1 << 53)).alias("_u"))
    f = Decimal(str(fraction))
    need = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(f)).cast("long")
    sizes = keyed.groupBy("store_key").agg(F.count(F.lit(1)).alias("_n")).select(
        "store_key", "_n", need.alias("_k"),
        F.least(F.lit(1.0), F.lit(fraction) + 6 * F.sqrt(F.lit(fraction * (1 - fraction))
                                                        / F.col("_n")) + 1 / F.col("_n"))
        .alias("_t"))
    # One row per store key of the fact: bounded by the store dimension.
    sizes = wh.small("dim_store", sizes.persist())
    cand = keyed.join(sizes, "store_key").where(F.col("_u") < F.col("_t"))
    short = (cand.groupBy("store_key").agg(F.count(F.lit(1)).alias("_c"))
             .join(sizes, "store_key", "right")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k")).select("store_key"))
    thresholds = sizes.join(wh.small("dim_store", short.withColumn("_short", F.lit(True))),
                            "store_key", "left").select(
        "store_key", "_k",
        F.when(F.col("_short"), F.lit(1.01)).otherwise(F.col("_t")).alias("_t"))
    cand = keyed.join(wh.small("dim_store", thresholds), "store_key").where(
        F.col("_u") < F.col("_t"))
    ranked = number_within(cand.drop("_t"), ["store_key"], ["_u"], "_rank")
    return ranked.where(F.col("_rank") <= F.col("_k")).select(*columns)


# -- market baskets ---------------------------------------------------------------------------

def _product_baskets(wh: Warehouse) -> DataFrame:
    from ..operators.baskets import basket_items

    return basket_items(daily_sales_frame(wh).where(F.col("product_key") > -1),
                        "sales_header_id", "product_id")


def product_pair_affinity(wh: Warehouse, min_support: int) -> DataFrame:
    """Product pairs bought in the same sale in at least ``min_support`` sales."""
    from ..operators.baskets import pair_affinity

    # Items are products with a member, so the product dimension bounds them.
    return pair_affinity(_product_baskets(wh), min_support, wh.rows("dim_product"))


def frequent_product_sets(wh: Warehouse, min_support: float = 0.001) -> DataFrame:
    """Product sets bought together in at least a ``min_support`` share of sales."""
    from ..operators.baskets import frequent_item_sets

    return frequent_item_sets(_product_baskets(wh), min_support)


def product_association_rules(wh: Warehouse, min_support: float = 0.001,
                              min_confidence: float = 0.2) -> DataFrame:
    """Rules 'buyers of these products also buy that one' above support and confidence."""
    from ..operators.baskets import association_rules

    return association_rules(_product_baskets(wh), min_support, min_confidence)
