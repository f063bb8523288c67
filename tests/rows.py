"""Small landed rows built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from orderlake import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour, minutes=minute)


def order(seq, oid, cust=1, prod=10, qty="1", price="10.00", date="2024-01-01",
          channel="web", note=None, file="f1.json", at=None):
    return (seq, oid, cust, prod, qty, price, date, channel, note, file, at or ts(0, seq % 24))


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_FEED)


def customer(cid, first="Ann", last="Lee", email="a@example.com", signup="2020-01-01", age="30",
             file="c1.csv", at=None):
    return (cid, first, last, email, signup, age, file, at or ts(0))


def exports(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_EXPORTS)


def product(pid, name="Mug", category="Kitchen", price="12.00", file="p1.xml", at=None):
    return (pid, name, category, price, file, at or ts(0))


def catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG_ENTRIES)
