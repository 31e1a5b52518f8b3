"""Customers as they were: every version with its time, and sales placed where the customer lived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import sale_year
from .facts import current_details, current_headers
from .warehouse import Warehouse

SHOWN = ["first_name", "last_name", "gender", "email", "address", "city", "state_province", "country", "postal_code"]


def customer_versions(shopper: DataFrame) -> DataFrame:
    """Every version of each customer with the time for which it was valid.

    Versions are the distinct rows of a customer, the first delivered one first. The
    first is valid from its creation, later ones from their change, each until the
    next. The last one is current and is the row that ``latest_version`` picks.
    """
    versions = shopper.distinct()
    rest = [c for c in shopper.columns if c not in ("customer_id", "modified_date", "created_date")]
    order = [F.col(c).asc_nulls_first() for c in ("modified_date", "created_date", *rest)]
    in_order = Window.partitionBy("customer_id").orderBy(*order)
    numbered = versions.withColumn("version", F.row_number().over(in_order))
    since = F.when(F.col("version") == 1, F.col("created_date")).otherwise(F.col("modified_date"))
    following = Window.partitionBy("customer_id").orderBy("version")
    return numbered.withColumn("valid_from", since).select(
        "customer_id", "version", *SHOWN, "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        F.lead("version").over(following).isNull().alias("is_current"))


def customer_history(wh: Warehouse) -> DataFrame:
    """Every version of each customer received so far (see :func:`customer_versions`)."""
    return customer_versions(wh.received("shopper"))


def as_of(facts: DataFrame, versions: DataFrame, key: str, day: str, columns: list[str]) -> DataFrame:
    """Join each row of ``facts`` to the version of its ``key`` that was valid on ``day``.

    That is the highest version that began on or before the day, or the first one for
    an earlier day. Rows whose key has no version are dropped. The versions of a key
    travel as one sorted list, so each fact row meets one row and is never multiplied,
    and adaptive execution can split a key with very many facts.
    """
    version = F.struct("version", F.to_date("valid_from").alias("since"), *columns)
    listed = versions.groupBy(key).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["version"] == 1) | (v["since"] <= F.col(day)))
    found = facts.join(listed, key).withColumn("_valid", F.element_at(valid, -1))
    return found.select(*facts.columns, *[F.col(f"_valid.{c}").alias(c) for c in columns])


def customer_sales_by_home_city(wh: Warehouse) -> DataFrame:
    """Sales of known customers per year and the place where they lived at the time of the sale."""
    lines = current_details(wh.received("sales_detail")).groupBy("sales_header_id").agg(
        F.sum(F.coalesce("sales_amount", F.lit(0))).alias("amount"))
    headers = current_headers(wh.received("sales_header")).where("customer_id IS NOT NULL")
    headers = headers.withColumn("year", sale_year("date", wh.sale_years)).where("year IS NOT NULL")
    day = F.make_date("year", F.month("date"), F.dayofmonth("date"))
    sales = headers.select("sales_header_id", "customer_id", F.col("year").cast("int").alias("year"), day.alias("day"))
    place = ["country", "state_province", "city"]
    placed = as_of(sales.join(lines, "sales_header_id"), customer_history(wh), "customer_id", "day", place)
    per_customer = placed.groupBy(*place, "year", "customer_id").agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
    return per_customer.groupBy(*place, "year").agg(
        F.sum("sales").alias("sale_count"), F.count("*").alias("customer_count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"))
