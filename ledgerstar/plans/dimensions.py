"""Dimension builds: each checks required columns, assigns surrogate keys and adds the Unknown member.

Every builder returns ``(dimension, rejects)``. ``rejects`` holds the source
rows that could not enter the dimension, with a ``reason`` naming the null
required columns. Keys are dense integers from 1 in natural-key order, so a
rebuild over the same inputs gives the same keys.

Builders take an optional ``cache`` list: the checked source rows, which
both outputs are filtered from, are then persisted once and appended to it
so the caller can release them after writing both outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import split_required
from ..operators.keys import surrogate_key, with_unknown_member
from ..operators.versions import latest_version

ADDRESS = ["address", "city", "postal_code", "state_province", "country"]


def _checked(df: DataFrame, cache: list | None) -> DataFrame:
    if cache is None:
        return df
    df = df.persist()
    cache.append(df)
    return df


def members(dim: DataFrame, key: str) -> DataFrame:
    """The real members of a dimension (without the Unknown row)."""
    return dim.where(F.col(key) > 0)


def channel_members(channel: DataFrame, channel_category: DataFrame) -> DataFrame:
    """Channels with their category, without keys; a channel whose category is missing is left out."""
    return channel.join(channel_category.select("channel_category_id", "channel_category"),
                        "channel_category_id", "inner").select(
        "channel_id", "channel_category_id", F.col("channel").alias("channel_name"),
        "channel_category")


def dim_channel(channel: DataFrame, channel_category: DataFrame, cache: list | None = None):
    """Channels with their category; a channel whose category is missing is left out."""
    joined = _checked(channel_members(channel, channel_category), cache)
    ok, rejects = split_required(joined, joined.columns)
    keyed = surrogate_key(ok, ["channel_id"], "channel_key")
    cols = ["channel_key", "channel_id", "channel_category_id", "channel_name", "channel_category"]
    return with_unknown_member(keyed.select(*cols)), rejects


def current_addresses(store: DataFrame, shopper: DataFrame, reseller: DataFrame,
                      repeated: DataFrame | None = None):
    """Latest version of every store, shopper and reseller row, reduced to its address.

    ``repeated`` are the customer ids with several shopper rows, if they are few.
    """
    sources = [("store", store, "store_id"), ("shopper", shopper, "customer_id"),
               ("reseller", reseller, "reseller_id")]
    return [
        (name, latest_version(df, key, repeated=repeated if df is shopper else None).select(F.lit(name).alias("source"),
                                              F.col(key).cast("string").alias("source_id"),
                                              *ADDRESS))
        for name, df, key in sources
    ]


def location_members(store: DataFrame, shopper: DataFrame, reseller: DataFrame,
                     cache: list | None = None, repeated: DataFrame | None = None):
    """Distinct complete addresses (without keys) and the source rows rejected for missing parts."""
    parts = current_addresses(store, shopper, reseller, repeated)
    unioned = _checked(reduce(DataFrame.unionByName, [df for _, df in parts]), cache)
    ok, rejects = split_required(unioned, ADDRESS)
    return ok.select(*ADDRESS).distinct(), rejects


def dim_location(store: DataFrame, shopper: DataFrame, reseller: DataFrame,
                 cache: list | None = None, repeated: DataFrame | None = None):
    """Every distinct full address of stores, customers and resellers, plus Unknown."""
    distinct, rejects = location_members(store, shopper, reseller, cache, repeated)
    keyed = surrogate_key(distinct, ADDRESS, "location_key")
    dim = keyed.select("location_key", *ADDRESS)
    return with_unknown_member(dim), rejects


def _by_street(rows: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Attach every location member whose street text equals the row's address."""
    loc = members(dim_loc, "location_key").select(
        "location_key", F.col("address").alias("_street"))
    return rows.join(loc, rows["address"] == loc["_street"], "inner").drop("_street")


STORE_REQUIRED = ["store_id", "store_number", "store_manager"]
STORE_ATTRIBUTES = ["location_key", "store_id", "store_name", "store_number", "store_manager"]


def store_members(store: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Stores with their location (matched by street alone) and a generated name, without keys."""
    name = F.concat(F.lit("Store Number "), F.col("store_number").cast("string"))
    return _by_street(store, dim_loc).withColumn("store_name", name).select(*STORE_ATTRIBUTES)


def dim_store(store: DataFrame, dim_loc: DataFrame, cache: list | None = None):
    """Stores with their location (matched by street alone) and a generated name."""
    ok, rejects = split_required(_checked(store, cache), STORE_REQUIRED)
    keyed = surrogate_key(store_members(ok, dim_loc), ["store_id", "location_key"], "store_key")
    return with_unknown_member(keyed.select("store_key", *STORE_ATTRIBUTES)), rejects


CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "gender"]
CUSTOMER_ATTRIBUTES = ["location_key", "customer_id", "full_name", "first_name", "last_name",
                       "gender"]


def located_customers(current: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Current customers with their location (matched by street alone) and full name, without keys."""
    name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return _by_street(current, dim_loc).withColumn("full_name", name).select(*CUSTOMER_ATTRIBUTES)


def customer_members(shopper: DataFrame, dim_loc: DataFrame, cache: list | None = None,
                     repeated: DataFrame | None = None):
    """Customer members without keys, and the shopper rows rejected for missing columns."""
    current = _checked(latest_version(shopper, "customer_id", repeated=repeated), cache)
    ok, rejects = split_required(current, CUSTOMER_REQUIRED)
    return located_customers(ok, dim_loc), rejects


def dim_customer(shopper: DataFrame, dim_loc: DataFrame, cache: list | None = None,
                 repeated: DataFrame | None = None):
    """Latest version of each customer with location key and full name."""
    matched, rejects = customer_members(shopper, dim_loc, cache, repeated)
    keyed = surrogate_key(matched, ["customer_id", "location_key"], "customer_key")
    return with_unknown_member(keyed.select("customer_key", *CUSTOMER_ATTRIBUTES)), rejects


RESELLER_REQUIRED = ["reseller_id", "reseller_name", "contact_name", "phone", "email"]
RESELLER_ATTRIBUTES = ["location_key", *RESELLER_REQUIRED]


def reseller_members(reseller: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Resellers with their location (matched by street alone) and contact details, without keys."""
    return _by_street(reseller, dim_loc).select(*RESELLER_ATTRIBUTES)


def dim_reseller(reseller: DataFrame, dim_loc: DataFrame, cache: list | None = None):
    """Resellers with their location and contact details."""
    renamed = _checked(reseller.withColumnRenamed("contact", "contact_name"), cache)
    ok, rejects = split_required(renamed, RESELLER_REQUIRED)
    keyed = surrogate_key(reseller_members(ok, dim_loc), ["reseller_id", "location_key"], "reseller_key")
    return with_unknown_member(keyed.select("reseller_key", *RESELLER_ATTRIBUTES)), rejects


PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_type_id", "product_category_id", "product_name",
    "product_type", "product_category", "retail_price", "wholesale_price", "cost",
    "retail_profit", "wholesale_unit_profit", "margin",
]


def product_members(product: DataFrame, product_type: DataFrame, product_category: DataFrame,
                    corrected: bool = False) -> DataFrame:
    """Every product with its type and category, unit profits and margin, null where unknown; without keys.

    As the source system defines it, the wholesale unit profit is the unit
    cost; ``corrected=True`` uses wholesale price minus cost instead. Margin
    is a fraction of the retail price, null for a price of 0.
    """
    types = product_type.select("product_type_id", F.col("product_category_id").alias("_cat"),
                                "product_type")
    cats = product_category.select(F.col("product_category_id").alias("_cid"), "product_category")
    joined = (product.join(types, "product_type_id", "left")
              .join(cats, F.col("_cat") == F.col("_cid"), "left"))
    price, cost, wholesale = F.col("price"), F.col("cost"), F.col("wholesale_price")
    return joined.select(
        "product_id", "product_type_id", F.col("_cid").alias("product_category_id"),
        F.col("product").alias("product_name"), "product_type", "product_category",
        price.alias("retail_price"), wholesale.alias("wholesale_price"), cost.alias("cost"),
        (price - cost).cast("decimal(18,2)").alias("retail_profit"),
        ((wholesale - cost) if corrected else cost).cast("decimal(18,2)").alias(
            "wholesale_unit_profit"),
        F.try_divide((price - cost).cast("double"), F.nullif(price, F.lit(0)).cast("double"))
        .alias("margin"),
    )


def dim_product(product: DataFrame, product_type: DataFrame, product_category: DataFrame,
                corrected: bool = False, cache: list | None = None):
    """Products with their type and category, unit profits and margin.

    A product without a type or category, without prices or cost, or with a
    price of 0 is rejected.
    """
    shaped = _checked(product_members(product, product_type, product_category, corrected), cache)
    ok, rejects = split_required(shaped, [c for c in shaped.columns])
    keyed = surrogate_key(ok, ["product_id"], "product_key")
    return with_unknown_member(keyed.select(*PRODUCT_COLUMNS)), rejects
