import datetime as dt

from ledgerstar.plans.history import as_of, customer_versions
from ledgerstar.sources.schemas import SCHEMAS


def row(customer, city, created, modified=None):
    """A made-up customer row."""
    return (customer, 1, "Dee", "Buyer", "F", None, "1 Elm Street", city, "IL", "USA", 1, None, created, "x", modified, None)


DAY = [dt.datetime(2013, month, 10, 9, 30) for month in range(1, 13)]
ROWS = [row("C1", "Third", DAY[0], DAY[8]), row("C1", "First", DAY[0]), row("C1", "Second", DAY[0], DAY[4]),
        row("C1", "First", DAY[0]), row("C2", "Only", DAY[3])]


def test_versions_follow_each_other(spark):
    versions = customer_versions(spark.createDataFrame(ROWS, SCHEMAS["shopper"])).orderBy("customer_id", "version").collect()
    assert [(r.customer_id, r.version, r.city, r.valid_from, r.valid_to, r.is_current) for r in versions] == [
        ("C1", 1, "First", DAY[0], DAY[4], False), ("C1", 2, "Second", DAY[4], DAY[8], False),
        ("C1", 3, "Third", DAY[8], None, True), ("C2", 1, "Only", DAY[3], None, True)]


def test_facts_meet_the_version_of_their_day(spark):
    versions = customer_versions(spark.createDataFrame(ROWS, SCHEMAS["shopper"]))
    days = [("C1", dt.date(2012, 1, 1)), ("C1", dt.date(2013, 5, 9)), ("C1", dt.date(2013, 5, 10)), ("C1", dt.date(2014, 1, 1)),
            ("C2", dt.date(2013, 1, 1)), ("C3", dt.date(2013, 1, 1)), (None, dt.date(2013, 1, 1))]
    placed = as_of(spark.createDataFrame(days, "customer_id string, day date"), versions, "customer_id", "day", ["city"])
    assert sorted((r.customer_id, r.day, r.city) for r in placed.collect()) == [
        (*day, city) for day, city in zip(days, ["First", "First", "Second", "Third", "Only"])]
