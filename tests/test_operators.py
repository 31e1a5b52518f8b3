import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.operators.checks import (
    duplicate_keys,
    null_counts,
    orphan_keys,
    require_not_null,
    split_required,
)
from ledgerstar.operators.keys import number_within, surrogate_key, with_unknown_member
from ledgerstar.operators.versions import latest_version, repeated_keys
from ledgerstar.sources.extracts import bind_by_position

T0 = dt.datetime(2014, 1, 1, 9, 0)


def test_latest_version_prefers_modified_then_created(spark):
    rows = [
        (1, "a", T0, None),
        (1, "b", T0, T0 + dt.timedelta(days=2)),   # latest by modified_date
        (1, "c", T0 + dt.timedelta(days=5), None),  # newer creation but never modified
        (2, "x", T0, None),
        (2, "x", T0, None),                          # full copy
        (3, "p", T0, T0),
        (3, "q", T0 + dt.timedelta(hours=1), T0),    # tie on modified, later created wins
    ]
    df = spark.createDataFrame(rows, "id long, v string, created_date timestamp_ntz, "
                                     "modified_date timestamp_ntz")
    got = {r.id: r.v for r in latest_version(df, "id").collect()}
    assert got == {1: "b", 2: "x", 3: "q"}
    assert latest_version(df, "id").columns == df.columns


def test_only_repeated_keys_are_compared(spark):
    rows = [(1, "2020-01-01", "a"), (1, None, "b"), (2, None, "c"), (3, "2020-01-02", "d"), (3, "2020-01-02", "e"),
            (None, "2020-01-01", "f"), (None, "2020-01-03", "g"), (4, "2020-01-01", "h"), (4, "2020-01-01", "h")]
    df = spark.createDataFrame(rows, "id long, modified_date string, v string").withColumn("created_date", F.lit(None).cast("string"))
    repeated = repeated_keys(df, "id").localCheckpoint()
    assert {r.id for r in repeated.collect()} == {1, 3, 4, None}
    current = latest_version(df, "id", repeated=repeated)
    assert current.columns == df.columns
    assert sorted(map(str, current.collect())) == sorted(map(str, latest_version(df, "id").collect()))
    assert {r.v for r in current.collect()} == {"a", "c", "e", "g", "h"}


def test_surrogate_key_matches_row_number(spark):
    values = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)] + ["K", "é", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    want = {r.k: r.n for r in df.select(
        "k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    got = {r.k: r.key for r in surrogate_key(df, ["k"], "key").collect()}
    assert got == want


def test_number_within_spreads_a_hot_group(spark):
    # One group holds most rows; the numbering must still be 1..n within every group.
    rows = [(0 if i % 10 else i % 7 + 1, (i * 104729) % 100003) for i in range(5000)]
    df = spark.createDataFrame(rows, "g long, u long")
    out = number_within(df, ["g"], ["u"], "rn", partitions=16, with_group_size="n").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.u, r.rn, r.n))
    for g, items in by_group.items():
        items.sort()
        assert [rn for _, rn, _ in items] == list(range(1, len(items) + 1))
        assert {n for _, _, n in items} == {len(items)}


def test_split_required_adds_up_and_names_reasons(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", 1.0)],
                               "id long, s string, x double")
    ok, bad = split_required(df, ["s", "x"])
    assert ok.count() + bad.count() == df.count()
    assert {r.id: r.reason for r in bad.collect()} == {1: "x", 2: "s,x"}


def test_unknown_member_values(spark):
    df = spark.createDataFrame([(1, "a", Decimal("1.50"))], "k long, s string, m decimal(18,2)")
    unknown = with_unknown_member(df).where("k = -1").collect()[0]
    assert (unknown.k, unknown.s, unknown.m) == (-1, "Unknown", Decimal("-1.00"))


def test_duplicate_and_orphan_audits(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")],
                               "id long, v string")
    got = {(r.key_value, r.row_count, r.distinct_versions)
           for r in duplicate_keys(df, "t", ["id"]).collect()}
    assert got == {("1", 3, 2), (None, 1, 1)}
    parent = spark.createDataFrame([(1,)], "pid long")
    orphans = orphan_keys(df, "id", parent, "pid", "t.id", "p.pid").collect()
    assert [(r.orphan_value, r.row_count) for r in orphans] == [("2", 1)]


def test_null_counts_reports_zero_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "a long, b string")
    got = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df, "t", ["a", "b"]).collect()}
    assert got == {"a": (0, 2), "b": (1, 2)}


def test_required_columns_stop_a_write(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    with pytest.raises(Exception, match="null required column: s"):
        require_not_null(df, ["s"]).write.parquet(str(tmp_path / "out"))
    assert require_not_null(df, ["id"]).dtypes == df.dtypes


def test_composite_keys_with_the_separator_stay_apart(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("x", "y"), ("x", "y"), ("x", None)], "k string, l string")
    got = {tuple(r) for r in duplicate_keys(df, "t", ["k", "l"]).collect()}
    assert got == {("t", "x|y", 2, 1), ("t", None, 1, 1)}


def test_values_that_do_not_fit_are_refused(spark):
    whole = spark.createDataFrame([(12.0,), (None,)], "x double")
    assert [r.n for r in bind_by_position(whole, T.StructType().add("n", "long")).collect()] == [12, None]
    with pytest.raises(Exception, match="does not fit bigint"):
        bind_by_position(spark.createDataFrame([(12.7,)], "x double"), T.StructType().add("n", "long")).collect()


def test_few_rows_are_numbered_in_few_partitions(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 60)
    try:
        numbered = surrogate_key(spark.range(90, 0, -1), ["id"])
        assert numbered.rdd.getNumPartitions() < 10
        assert all(r.id == r.surrogate_key for r in numbered.collect())
    finally:
        spark.conf.set(setting, before)
