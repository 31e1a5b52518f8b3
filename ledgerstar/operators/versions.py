"""Reducing repeated and corrected source rows to one current version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    keys: str | list[str],
    order: tuple[str, ...] = ("modified_date", "created_date"),
    repeated: DataFrame | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    A null in an ordering column counts as oldest. Rows repeated in full
    collapse into one. Remaining ties are broken by the other columns so
    the choice never depends on how the input is split.

    Runs as one aggregation with a map-side part (``max`` of a struct), so only
    one candidate per key and input partition crosses the shuffle. Spark sorts
    by key on both sides of that shuffle, since a struct can't be held in its
    hash aggregation.

    ``repeated`` holds the keys that come more than once (see :func:`repeated_keys`),
    if they are few enough to broadcast. Then only their rows are compared; all
    others pass as they are, without shuffle or sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if repeated is not None:
        few = F.broadcast(repeated.select(*[F.col(k).alias(f"_repeated_{k}") for k in keys]))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_repeated_{k}")) for k in keys])
        once = df.join(few, same, "left_anti")
        return once.unionByName(latest_version(df.join(few, same, "left_semi"), keys, order))
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = []
    for i, c in enumerate(order):
        ranking += [F.col(c).isNotNull().alias(f"_has{i}"), F.col(c).alias(f"_ord{i}")]
    place = {c: f"_ord{i}" for i, c in enumerate(order)}
    best = F.max(F.struct(*ranking, *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"_best.{place.get(c, c)}").alias(c) for c in df.columns]
    )


def repeated_keys(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """Keys that more than one row of ``df`` has; null counts as a key. Only keys and counts are shuffled."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*keys)
