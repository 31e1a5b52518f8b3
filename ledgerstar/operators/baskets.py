"""Market-basket operators: pair affinity, frequent item sets and association rules."""

from __future__ import annotations

import math
import uuid
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpoint_dir
from ..sources.tables import TableStore
from .lookups import bounded_broadcast


def basket_items(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) pairs with a non-null item."""
    return df.where(F.col(item).isNotNull()).select(
        F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()


def pair_affinity(items: DataFrame, min_support: int, item_bound: int | None = None) -> DataFrame:
    """Pairs of items in at least ``min_support`` baskets, with confidence and lift.

    ``items`` holds distinct ``(basket, item)`` rows. Only items that are
    themselves in ``min_support`` baskets can form such a pair, so baskets are
    cut down to those items before pairs are formed (the Apriori bound), and
    pairs are counted with map-side combine. ``item_bound`` is a known upper
    bound on the number of distinct items (it spares counting them before
    broadcasting per-item tables).
    """
    n_baskets = items.select("basket").distinct().count()
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = item_counts.where(F.col("baskets") >= min_support)
    kept = items.join(bounded_broadcast(frequent.select("item"), known_rows=item_bound), "item")
    a = kept.select("basket", F.col("item").alias("product_a"))
    b = kept.select("basket", F.col("item").alias("product_b"))
    pairs = (a.join(b, "basket").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= min_support))
    fa = frequent.select(F.col("item").alias("product_a"), F.col("baskets").alias("_na"))
    fb = frequent.select(F.col("item").alias("product_b"), F.col("baskets").alias("_nb"))
    j = (pairs.join(bounded_broadcast(fa, known_rows=item_bound), "product_a")
         .join(bounded_broadcast(fb, known_rows=item_bound), "product_b"))
    sup = F.col("support").cast("double")
    return j.select(
        "product_a", "product_b", F.col("support").cast("long"),
        (sup / F.col("_na")).alias("confidence_ab"),
        (sup / F.col("_nb")).alias("confidence_ba"),
        (sup * F.lit(float(n_baskets)) / (F.col("_na").cast("double") * F.col("_nb")))
        .alias("lift"))


def min_count(min_support: float, n: int) -> int:
    """``ceil(min_support * n)`` in exact decimal arithmetic."""
    return int(math.ceil(Decimal(str(min_support)) * n))


def basket_arrays(items: DataFrame) -> DataFrame:
    """One row per basket with its items as an ascending array."""
    return items.groupBy("basket").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _save_frequent_sets(items: DataFrame, min_support: float) -> TableStore:
    """Save the baskets and their frequent sets (tables ``baskets`` and ``sets``) in a new folder.

    Single items and pairs are counted with map-side combine. Larger sets can only
    be in baskets that have three frequent pairs, and only among the items of
    these pairs, so parallel FP-growth gets no more than that.
    """
    spark = items.sparkSession
    store = TableStore(spark, f"{checkpoint_dir(spark)}/ledgerstar-baskets/{uuid.uuid4().hex}")
    store.write(basket_arrays(items), "baskets")
    baskets, need = store.read("baskets"), max(min_count(min_support, store.rows("baskets")), 1)
    enough = F.col("support_count") >= need
    count = F.count(F.lit(1)).alias("support_count")

    store.write(baskets.select(F.explode("items").alias("a")).groupBy("a").agg(count).where(enough), "items")
    single = store.read("items")
    frequent = bounded_broadcast(single.select("a"), known_rows=store.rows("items"))
    pairs = baskets.select("basket", "items", F.posexplode("items").alias("place", "a")).join(frequent, "a", "left_semi")
    pairs = pairs.select("basket", "a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
    pairs = pairs.join(frequent.withColumnRenamed("a", "b"), "b", "left_semi")
    store.write(pairs.groupBy("a", "b").agg(count).where(enough), "pairs")
    double = store.read("pairs")
    held = pairs.join(bounded_broadcast(double.select("a", "b"), known_rows=store.rows("pairs")), ["a", "b"], "left_semi")
    several = held.groupBy("basket").agg(F.collect_list(F.array("a", "b")).alias("pairs")).where(F.size("pairs") >= 3)
    store.write(several.select(F.array_distinct(F.flatten("pairs")).alias("items")), "larger")

    sets = single.select(F.array("a").alias("items"), "support_count").union(
        double.select(F.array("a", "b"), "support_count"))
    left = store.rows("larger")
    if left >= need:
        # FP-growth keeps sets with count >= ceil(minSupport * n) in doubles; half a basket less gives exactly ``need``.
        model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / left).fit(store.read("larger"))
        sets = sets.union(model.freqItemsets.where(F.size("items") >= 3).select(F.array_sort("items"), "freq"))
    store.write(sets.select("items", F.size("items").cast("int").alias("size"), F.col("support_count").cast("long")), "sets")
    return store


def frequent_item_sets(items: DataFrame, min_support: float) -> DataFrame:
    """Every item set contained in at least ``ceil(min_support * N)`` of the N baskets."""
    return _save_frequent_sets(items, min_support).read("sets")


def association_rules(items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules X\\{y} -> y from frequent sets X, with support count, confidence and lift.

    Every part of a frequent set is frequent too, so all counts come from the sets.
    """
    store = _save_frequent_sets(items, min_support)
    sets, n = store.read("sets"), store.rows("baskets")
    rules = sets.where("size >= 2").select("items", F.col("support_count").alias("support"), F.explode("items").alias("consequent"))
    rules = rules.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "support")
    before = sets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("_before"))
    alone = sets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support_count").alias("_alone"))
    confidence = F.col("support") / F.col("_before")
    return rules.join(before, "antecedent").join(alone, "consequent").where(confidence >= min_confidence).select(
        "antecedent", F.col("consequent").cast("long"), F.col("support").cast("long"), confidence.alias("confidence"),
        (confidence * F.lit(float(n)) / F.col("_alone")).alias("lift"))
