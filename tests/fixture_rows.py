"""A hand-worked set of nine listings and the run stamps used with it.

All rows are made up for the tests. Expected values were worked out by hand
from the cleaning, matching and scoring rules.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from dinerlake.context import RunContext
from dinerlake.sources.tables import FEED_SCHEMA, LISTING_SCHEMA

CTX = RunContext("test-run", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))

BRONZE_SCHEMA = T.StructType([T.StructField("raw_id", T.StringType())] + LISTING_SCHEMA.fields)


def d(x):
    return None if x is None else Decimal(x)


ROWS = [
    ("raw-01", "Pizza", "10 King St W\nToronto, ON M5V 3A8", "  Pizza   Place ", "(416) 555-0101", "$11-30",
     "https://WWW.Pizza.example/menu", "https://www.yelp.ca/biz/pizza-place?osq=x", d("43.65"), d("-79.38")),
    ("raw-02", "Italian", "10 King St W\r\nToronto, ON m5v3a8", "PIZZA PLACE", "+1 416 555 0101", "Under $10",
     None, None, d("43.64"), d("-79.37")),
    ("raw-03", None, None, "Pizza Place Express", "4165550101", "$61+", None, None, None, None),
    ("raw-04", "Noodles", "5 Bay St Toronto, ON M4W", "Noodle Bar", "555-0199", "$31 - 60",
     "noodle.example/a/b", "https://maps.example/biz/noodle-bar", d("43.0"), d("-79.0")),
    ("raw-05", "Noodles", "5 Bay St\nToronto, ON M4W", "noodle bar", None, "$20-$45", None,
     "https://www.yelp.ca/adredir?x=1", d("43.7"), None),
    ("raw-06", "Ramen", "5 BAY St Toronto, ON M4W", "Noodle Bar", "24165550101", "Above $61",
     "HTTP://Noodle.example/", None, d("45.5"), d("-73.57")),
    ("raw-07", "Cafe", None, "Corner Cafe", None, "Under $15", None, None, None, None),
    ("raw-08", None, None, None, None, None, None, None, None, None),
    ("raw-09", "Sushi", "Unit B2C, 9 Elm St", "Sushi Go", "647.555.0102", "$75+", "http://sushi.example:8080?x=1",
     "https://www.yelp.ca/biz/sushi-go#top", d("43.123456785"), d("-79.5")),
]


def bronze(spark):
    return spark.createDataFrame(ROWS, BRONZE_SCHEMA)


def made_up_feed(spark):
    """The nine fixture listings spread over three files, with one exact copy
    and one redelivery (made up for the tests)."""
    utc = dt.timezone.utc
    files = [
        ("f1.csv", dt.datetime(2024, 1, 10, tzinfo=utc)),
        ("f2.csv", dt.datetime(2024, 1, 20, tzinfo=utc)),
        ("f3.csv", dt.datetime(2024, 2, 1, tzinfo=utc)),
    ]
    rows = []
    for i, r in enumerate(ROWS):
        f, at = files[i % 3]
        observed = at - dt.timedelta(days=2 if i != 4 else 30)
        rows.append((i, f, f"batch-{f}", at, observed, *r[1:]))
    rows.append(rows[0])
    rows.append((1, "f3.csv", "batch-f3.csv", files[2][1], rows[1][4], *ROWS[1][1:]))
    return spark.createDataFrame(rows, FEED_SCHEMA)
