"""Forward-looking analytics: trends, forecasts, segments, bonuses and target suggestions.

These reports turn the star into recommendations. Each is a distributed
aggregation over the saved facts; any window runs over aggregated rows of
one store or product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import TOTAL, percent
from ..operators.lookups import bounded_broadcast
from .analytics import _customer_sales, _dated, _dated_targets, _store_sales
from .dimensions import members
from .warehouse import Warehouse, daily_sales_frame


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def sales_trend_fit(wh: Warehouse) -> DataFrame:
    """Least-squares line through each store's monthly amounts (empty months count 0).

    The fit needs only six sums per store (n, Sx, Sy, Sxy, Sxx, Syy), so it
    is one aggregation over the store's months.
    """
    monthly = _store_sales(wh).groupBy("store_key", F.trunc("date", "month").alias("m")).agg(
        F.sum("sale_amount").cast("double").alias("y"))
    span = monthly.groupBy("store_key").agg(F.min("m").alias("_a"), F.max("m").alias("_b"))
    months = span.select("store_key", "_a", F.explode(
        F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    pts = months.join(monthly, ["store_key", "m"], "left").select(
        "store_key", (_month_index(F.col("m")) - _month_index(F.col("_a"))).cast("double").alias("x"),
        F.coalesce("y", F.lit(0.0)).alias("y"))
    s = pts.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    n, sx, sy, sxy, sxx, syy = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx", "syy"))
    den = n * sxx - sx * sx
    slope = F.when(n <= 1, F.lit(0.0)).otherwise((n * sxy - sx * sy) / den)
    intercept = F.when(n <= 1, sy).otherwise((sy - slope * sx) / n)
    sst = syy - sy * sy / n
    sse = (syy - 2 * slope * sxy - 2 * intercept * sy + slope * slope * sxx
           + 2 * slope * intercept * sx + n * intercept * intercept)
    r2 = F.when(sst > 1e-9 * F.greatest(F.lit(1.0), syy), 1 - sse / sst)
    return s.select("store_key", F.col("n").cast("int").alias("months"), slope.alias("slope"),
                    intercept.alias("intercept"), r2.alias("r2"))


def daily_sales_forecast(wh: Warehouse, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast each store's daily amount for the days after its last sale.

    The forecast for a day is the mean amount of the same weekday over the
    store's last ``weeks`` weeks of history (days without sales count 0),
    scaled by the store's fitted monthly trend. It is set beside the store's
    daily target for comparison.
    """
    days = _store_sales(wh).groupBy("store_key", "date").agg(
        F.sum("sale_amount").alias("amount"))
    last = days.groupBy("store_key").agg(F.max("date").alias("_last"))
    window_days = last.select("store_key", "_last", F.explode(F.sequence(
        F.date_sub("_last", 7 * weeks - 1), F.col("_last"))).alias("date"))
    hist = window_days.join(days, ["store_key", "date"], "left").select(
        "store_key", "_last", F.weekday("date").alias("_wd"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"))
    profile = hist.groupBy("store_key", "_last", "_wd").agg(F.avg("amount").alias("_base"))
    trend = sales_trend_fit(wh).select("store_key", "slope", "intercept", "months")
    ahead = last.select("store_key", "_last", F.explode(F.sequence(
        F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("date"))
    j = (ahead.withColumn("_wd", F.weekday("date"))
         .join(profile, ["store_key", "_last", "_wd"], "left")
         .join(trend, "store_key", "left"))
    level = F.col("intercept") + F.col("slope") * (F.col("months") - 1)
    months_ahead = F.months_between("date", "_last")
    growth = F.when(level > 0, (level + F.col("slope") * months_ahead) / level).otherwise(1.0)
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("_base"), F.lit(0.0)) * growth)
    targets = (wh.table("fact_sales_target").where(F.col("store_key") > -1)
               .groupBy("store_key", "date_key").agg(
                   F.sum("sales_target_amount").cast("long").alias("day_target")))
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "date"))
    return (j.select("store_key", "date", F.round(forecast, 2).alias("forecast_amount"))
            .join(cal, "date", "left").join(targets, ["store_key", "date_key"], "left")
            .select("store_key", "date_key", "date", "forecast_amount", "day_target"))


SEGMENTS = (
    # (segment, minimum recency score, minimum frequency score, minimum monetary score)
    ("Champions", 4, 4, 3),
    ("Loyal", 3, 3, 2),
    ("Big Spenders", 1, 1, 4),
    ("Recent", 4, 1, 1),
    ("At Risk", 1, 3, 1),
    ("Hibernating", 1, 1, 1),
)


def customer_segments(wh: Warehouse, as_of: dt.date = dt.date(2014, 10, 31)) -> DataFrame:
    """Score customers 1-4 on recency, frequency and value, and name their segment.

    Quartile cut points come from one global ``percentile_approx`` per
    measure (a mergeable sketch), so no window runs over all customers; only
    the nine cut points reach the driver.
    """
    from .analytics import customer_rfm

    rfm = customer_rfm(wh, as_of)
    # Nine cut points (three quartiles of three measures) from mergeable sketches.
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75], 10000).alias("r"),
        F.percentile_approx("frequency", [0.25, 0.5, 0.75], 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), [0.25, 0.5, 0.75], 10000)
        .alias("m")).first()

    def score(col, points, higher_is_better=True):
        points = points or []
        s = F.lit(1)
        for p in points:
            s = s + (col > F.lit(p)).cast("int")
        return s if higher_is_better else F.lit(len(points) + 2) - s

    scored = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                        score(F.col("recency_days"), cuts["r"] if cuts else None, False)
                        .alias("r_score"),
                        score(F.col("frequency"), cuts["f"] if cuts else None).alias("f_score"),
                        score(F.col("monetary").cast("double"), cuts["m"] if cuts else None)
                        .alias("m_score"))
    seg = None
    for name, r, f, m in SEGMENTS:
        cond = (F.col("r_score") >= r) & (F.col("f_score") >= f) & (F.col("m_score") >= m)
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
    return scored.withColumn("segment", seg)


def store_bonus_recommendation(wh: Warehouse, base_rate: float = 0.01,
                               excess_rate: float = 0.05) -> DataFrame:
    """Recommend a yearly bonus per store from sales against target.

    A year's target counts up to the last day that has sales anywhere, so a year
    that isn't over yet is held against the targets of the same days. A store
    that meets this target earns ``base_rate`` of it
    plus ``excess_rate`` of the amount above it; a store that misses earns
    nothing. Stores are also ranked by attainment within the year.
    """
    actual = _store_sales(wh).groupBy("store_key", "year").agg(
        F.sum("sale_amount").cast(TOTAL).alias("actual_amount"))
    # One row for each year of the calendar.
    covered = F.broadcast(_dated(wh).groupBy("year").agg(F.max("date_key").alias("last_day")))
    target = (_dated_targets(wh).where(F.col("store_key") > -1).join(covered, "year")
              .where(F.col("date_key") <= F.col("last_day")).groupBy("store_key", "year")
              .agg(F.sum("sales_target_amount").cast("long").alias("target_amount")))
    j = actual.join(target, ["store_key", "year"], "inner")
    stores = wh.small("dim_store", members(wh.table("dim_store"), "store_key")
                               .select("store_key", "store_name", "store_number"))
    att = percent(F.col("actual_amount"), F.col("target_amount"))
    met = F.col("actual_amount") >= F.col("target_amount")
    excess = F.col("actual_amount").cast("double") - F.col("target_amount").cast("double")
    bonus = F.when(met, F.col("target_amount") * base_rate + excess * excess_rate).otherwise(0.0)
    w = Window.partitionBy("year").orderBy(F.col("attainment_pct").desc_nulls_last())
    return (j.join(stores, "store_key", "left")
            .select("store_key", "store_name", "store_number", F.col("year").cast("int"),
                    "actual_amount", "target_amount", att.alias("attainment_pct"),
                    met.alias("target_met"),
                    F.round(bonus, 2).cast("decimal(18,2)").alias("bonus_amount"))
            .withColumn("attainment_rank", F.rank().over(w).cast("int")))


def next_year_target_suggestion(wh: Warehouse, growth: float = 0.05) -> DataFrame:
    """Suggest next year's store amount and product quantity targets.

    The basis is the year's sales scaled to twelve months (a year with fewer
    months of data is annualised). The suggestion is the larger of the
    current target and the annualised actual grown by ``growth``, so a store
    or product that beat its target gets a higher one.
    """
    stores = members(wh.table("dim_store"), "store_key")
    s = _store_sales(wh).groupBy("store_key", "year").agg(
        F.sum("sale_amount").cast("double").alias("actual"),
        F.count_distinct("month").alias("months"))
    st = (_dated_targets(wh).where(F.col("store_key") > -1).groupBy("store_key", "year")
          .agg(F.sum("sales_target_amount").cast("double").alias("target")))
    store_rows = (s.join(st, ["store_key", "year"], "left")
                  .join(wh.small("dim_store", stores.select("store_key", "store_name")), "store_key")
                  .select(F.lit("store").alias("entity_type"),
                          F.col("store_name").alias("entity"), "year", "actual", "months", "target"))
    cal = wh.small("dim_date", wh.table("dim_date").select("date_key", "year", "month"))
    prod = wh.small("dim_product", members(wh.table("dim_product"), "product_key")
                             .select("product_key", "product_id"))
    p = (_dated(wh).where(F.col("product_key") > -1).groupBy("product_key", "year")
         .agg(F.sum("sale_qty").cast("double").alias("actual"),
              F.count_distinct("month").alias("months")))
    pt = (wh.table("fact_product_target").where(F.col("product_key").isNotNull())
          .join(cal, "date_key").groupBy("product_key", "year")
          .agg(F.sum("product_target_qty").cast("double").alias("target")))
    product_rows = (p.join(pt, ["product_key", "year"], "left").join(prod, "product_key")
                    .select(F.lit("product").alias("entity_type"),
                            F.col("product_id").cast("string").alias("entity"), "year", "actual",
                            "months", "target"))
    rows = store_rows.unionByName(product_rows)
    annual = F.col("actual") * 12 / F.col("months")
    suggested = F.greatest(annual * (1 + growth), F.coalesce(F.col("target"), F.lit(0.0)))
    return rows.select(
        "entity_type", "entity", (F.col("year") + 1).cast("int").alias("target_year"),
        F.col("actual").alias("basis_actual"), F.col("target").alias("basis_target"),
        percent(F.col("actual"), F.col("target")).alias("attainment_pct"),
        F.round(annual, 2).alias("annualised_actual"),
        F.round(suggested).cast("long").alias("suggested_target"))


def sales_change_drivers(wh: Warehouse, year: int = 2014, months: tuple[int, int] = (1, 10)) -> DataFrame:
    """Each product type's change in sales against the year before, split into volume, price and assortment.

    Both years count the same ``months`` (first and last). Products sold in both
    years changed by quantity at the old mean price (volume); all others came or went
    (assortment). The price effect is the rest, so the effects add up to the cent.
    """
    sales = daily_sales_frame(wh).where(F.col("year").isin(year - 1, year) & F.col("month").between(*months))
    sums = {f"{name}{i}": F.sum(F.when(F.col("year") == year - 1 + i, F.col(column)).otherwise(0)).alias(f"{name}{i}")
            for name, column in (("a", "sale_amount"), ("q", "sale_qty")) for i in (0, 1)}
    products = sales.groupBy("product_type", "product_id").agg(*sums.values())
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    # Narrow decimals leave the quotient nine decimal places.
    grown = (F.col("q1") - F.col("q0")).cast("decimal(12,0)") * F.col("a0").cast("decimal(18,2)")
    volume = F.round(F.sum(F.when(both, grown / F.col("q0").cast("decimal(12,0)")).otherwise(0)), 2)
    effects = products.groupBy("product_type").agg(
        F.sum("a0").alias("prior_amount"), F.sum("a1").alias("amount"), volume.alias("volume_effect"),
        F.sum(F.when(both, 0).otherwise(F.col("a1") - F.col("a0"))).alias("assortment_effect"))
    price = F.col("amount") - F.col("prior_amount") - F.col("volume_effect") - F.col("assortment_effect")
    named = effects.withColumn("price_effect", price)
    return named.select("product_type", *[F.col(c).cast("decimal(28,2)").alias(c) for c in (
        "prior_amount", "amount", "volume_effect", "price_effect", "assortment_effect")])
