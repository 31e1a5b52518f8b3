import datetime as dt

import pytest

from ledgerstar.plans.calendar import COLUMNS, dim_date
from ledgerstar.plans.facts import spread_exact
from ledgerstar.sources.extracts import ExtractShapeError, bind_by_position, csv_source
from ledgerstar.sources.schemas import SCHEMAS


def test_calendar_columns_and_attributes(spark):
    cal = dim_date(spark, years=(2012, 2013), fiscal_start_month=7,
                   holidays=(dt.date(2013, 12, 24),))
    assert cal.columns == list(COLUMNS) and len(COLUMNS) == 35
    assert cal.count() == 366 + 365
    rows = {r.date: r for r in cal.collect()}
    d = rows[dt.date(2013, 11, 28)]
    assert d.us_holiday_flag and d.day_name == "Thursday" and d.day_number_in_week == 4
    assert rows[dt.date(2013, 5, 27)].us_holiday_flag          # last Monday of May
    assert rows[dt.date(2013, 12, 24)].second_holiday_flag
    assert rows[dt.date(2013, 1, 1)].date_key == 20130101
    assert rows[dt.date(2013, 1, 31)].month_end_flag
    assert rows[dt.date(2013, 1, 2)].week_begin_date == dt.date(2012, 12, 31)
    assert rows[dt.date(2013, 6, 30)].fiscal_year == 2013
    assert rows[dt.date(2013, 7, 1)].fiscal_year == 2014 and rows[dt.date(2013, 7, 1)].fiscal_month == 1
    assert rows[dt.date(2013, 7, 1)].fiscal_week == 1


def test_exact_spread_adds_back(spark):
    t = spark.createDataFrame([(1, "p", 2012, 1000), (1, "p", 2012, 1000), (2, None, 2013, 364),
                               (3, "q", None, 5)], SCHEMAS["product_target"])
    rows = spread_exact(t).collect()
    per = {}
    for r in rows:
        per.setdefault(r.product_id, []).append(r)
    assert len(per[1]) == 2 * 366 and sum(r.target_qty for r in per[1]) == 2000
    assert sum(r.target_qty for r in per[2]) == 364 and len(per[2]) == 365
    days = sorted(per[2], key=lambda r: r.date)
    assert days[0].target_qty == 1 and days[-1].target_qty == 0     # 364 over 365 days
    assert 3 not in per                                              # no year, no days
    jan = sorted((r for r in per[1]), key=lambda r: r.date)
    assert jan[0].target_qty == 3 and jan[-1].target_qty == 2    # 1000 = 268 x 3 + 98 x 2


def test_csv_source_keeps_quotes_backslashes_and_blanks(spark, tmp_path):
    # Made-up channel rows in the source's CSV style: CRLF, quoted field with a doubled quote.
    text = ("ChannelID,ChannelCategoryID,Channel,CreatedDate,CreatedBy,ModifiedDate,ModifiedBy\r\n"
            '1,1,"Say ""hi""",2013-01-01 10:00:00,corp\\etl,,\r\n'
            "2,,On-line,2013-01-01 10:00:00,corp\\etl,,")
    path = tmp_path / "channel.csv"
    path.write_text(text, encoding="utf-8")
    rows = csv_source(spark, str(path), SCHEMAS["channel"]).orderBy("channel_id").collect()
    assert rows[0].channel == 'Say "hi"' and rows[0].created_by == "corp\\etl"
    assert rows[1].channel_category_id is None and rows[1].modified_date is None
    assert rows[0].created_date == dt.datetime(2013, 1, 1, 10, 0)


def test_bind_by_position_refuses_wrong_shape(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    with pytest.raises(ExtractShapeError):
        bind_by_position(df, SCHEMAS["channel"], "channel")


def test_csv_extracts_load_into_a_warehouse_folder(spark, tmp_path):
    from ledgerstar.sources.extracts import read_csv_extracts, write_parquet_extracts

    # Made-up category file whose header names differ from the warehouse's.
    path = tmp_path / "ChannelCategory-1.csv"
    path.write_text("﻿CatID,Cat,Created,By,Modified,ModBy\r\n"
                    "1,Direct,2013-01-01 00:00:00,corp\\x,,\r\n", encoding="utf-8")
    loaded = read_csv_extracts(spark, {"channel_category": str(path)})
    write_parquet_extracts(loaded, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out" / "channel_category.parquet")).collect()
    assert [(r.channel_category_id, r.channel_category) for r in back] == [(1, "Direct")]


def test_csv_load_keeps_texts_and_refuses_misfits(spark, tmp_path):
    from ledgerstar.plans.staging import load_csv_extracts
    from ledgerstar.sources.schemas import EXTRACTS
    from ledgerstar.sources.tables import TableStore

    # Made-up files: a header row for every extract, and channel categories with awkward texts.
    for name in EXTRACTS:
        (tmp_path / f"{name}.csv").write_text(",".join(f.name for f in SCHEMAS[name].fields) + "\n")
    awkward = ["two\nlines", "return\r\nfeed", " blanks ", "", None, 'say "hi"', "a,b", "back\\slash", "é"]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in awkward]
    lines = [f"{i},{text},0013-05-04 10:00:00.000123,x,,\n" for i, text in enumerate(quoted)]
    path = tmp_path / "channel_category.csv"
    path.write_bytes(("any,header,will,do,here,too\n" + "".join(lines)).encode())
    profile = {(r.table_name, r.column_name): r for r in load_csv_extracts(spark, str(tmp_path), str(tmp_path / "t")).collect()}
    store = TableStore(spark, str(tmp_path / "t"))
    rows = store.read("channel_category").orderBy("channel_category_id").collect()
    assert [r.channel_category for r in rows] == awkward
    assert {r.created_date for r in rows} == {dt.datetime(13, 5, 4, 10, 0, 0, 123)}
    found = profile["channel_category", "channel_category"]
    assert (found.row_count, found.null_count, found.text_length) == (9, 1, sum(len(t or "") for t in awkward))
    assert profile["channel", "channel"].text_length == 0 and profile["channel", "channel_id"].text_length is None

    path.write_text("a,b,c,d,e,f\nnot a number,x,,,,\n")
    with pytest.raises(Exception, match="not a number"):
        load_csv_extracts(spark, str(tmp_path), str(tmp_path / "t"))
    assert store.read("channel_category").count() == 9
