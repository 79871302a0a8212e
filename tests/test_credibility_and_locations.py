"""Credible attributes, ratings at delivery and locations, each against a plain computation."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from dinerlake import jobs
from dinerlake.operators import locations
from dinerlake.operators.credibility import _statements, credible_attributes
from dinerlake.operators.enrich import rating_at_delivery
from tests.compare import diff


def plain_credibility(rows, sender_of):
    """rows: (entity, file, values by attribute)"""
    stated = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for entity, file, values in rows:
        for a, v in enumerate(values):
            if v:
                stated[entity, a][v][sender_of.get(file)] += 1
    trust = defaultdict(lambda: 1_000_000)
    before = None
    for _ in range(50):
        chosen = {k: min(vs, key=lambda v: (-sum(n * trust[s] for s, n in vs[v].items()), v)) for k, vs in stated.items()}
        total, right = defaultdict(int), defaultdict(int)
        for k, vs in stated.items():
            for v, by in vs.items():
                for s, n in by.items():
                    total[s] += n
                    right[s] += n if v == chosen[k] else 0
        trust.update({s: (2_000_000 * right[s] + total[s]) // (2 * total[s]) for s in total})
        if chosen == before:
            break
        before = chosen
    return {e: tuple(chosen.get((e, a)) for a in range(4)) for e in {r[0] for r in rows}}, {s: trust[s] / 1e6 for s in total}


def test_credible_attributes_see_through_a_bad_sender(spark, tmp_path):
    # Made-up listings: two good senders, and a bad one that states most of the values.
    rng = random.Random(4)
    sender_of = {f"f{i}": ("good-a", "good-b", "bad", None)[i % 4] for i in range(7)}
    rows = []
    for e in range(60):
        for _ in range(rng.randint(1, 9)):
            file = f"f{rng.randrange(9)}"
            lies = sender_of.get(file) == "bad" and rng.random() < 0.7
            rows.append((f"e{e}", file, tuple(rng.choice(["", None, f"x{rng.randrange(2)}" if lies else f"true{e}"]) if rng.random() < 0.5 else f"{'x' if lies else 'true'}{e}" for _ in range(4))))
    rows.append(("silent", "f1", (None, "", None, None)))
    schema = "restaurant_id string, source_file string, name_clean string, address_clean string, website_domain string, price_band string"
    keyed = spark.createDataFrame([(e, f, *v) for e, f, v in rows], schema)
    manifest = spark.createDataFrame(list(sender_of.items()), "source_file string, sender string")
    chosen, trust = credible_attributes(keyed, manifest, str(tmp_path))
    want, want_trust = plain_credibility(rows, sender_of)
    assert {r[0]: tuple(r[1:]) for r in chosen.collect()} == want
    assert dict(tuple(r) for r in trust.collect()) == want_trust


def test_rating_at_delivery_equals_trying_every_answer(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

    def time():
        return start + dt.timedelta(hours=6 * rng.randrange(60))

    records = [(i, time(), rng.choice(["hot", "hot", "a", "b", "none", None])) for i in range(400)]
    answers = [(i, rng.choice(["hot", "a", "b"]), rng.choice(["success", "failed"]), time() if i % 9 else None, Decimal(rng.randint(10, 50)) / 10 if i % 5 else None, i, rng.choice([True, False, None])) for i in range(150)]
    answers += answers[:20]
    df = spark.createDataFrame(records, "record_id long, delivered_at timestamp, biz_slug string")
    log = spark.createDataFrame(answers, "response_id long, biz_slug string, status string, responded_at timestamp, rating decimal(2,1), review_count int, is_closed boolean")
    want = []
    for i, at, slug in records:
        known = [a for a in answers if a[1] == slug and a[2] == "success" and a[3] and a[3] <= at]
        best = max(known, key=lambda a: (a[3], a[0]), default=(None,) * 7)
        want.append((i, at, slug, best[0], best[3], best[4], best[5], bool(best[6])))
    assert not any(diff(rating_at_delivery(df, log).collect(), want))


def metres(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return Decimal(2 * 6371008.8 * math.asin(math.sqrt(h))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_nearest_restaurants_equal_all_pairs(spark, tmp_path):
    rng = random.Random(2)
    points = [(f"r{i}", round(43.65 + rng.gauss(0, 0.002), 8), round(-79.4 + rng.gauss(0, 0.002), 8)) for i in range(150)]
    points += [(f"far{i}", round(rng.uniform(43, 44), 8), round(rng.uniform(-80, -79), 8)) for i in range(15)]
    points += [(f"same{i:02}", 43.7, -79.5) for i in range(12)] + [("edge", 43.0, -80.0), ("corner", 44.0, -79.0)]
    df = spark.createDataFrame([(i, Decimal(str(a)), Decimal(str(b))) for i, a, b in points], "business_id string, latitude decimal(10,8), longitude decimal(11,8)")
    want = []
    for p in points:
        near = sorted((metres(p, q), q[0]) for q in points if q is not p)[:5]
        want += [(p[0], r, q, d) for r, (d, q) in enumerate(near, 1)]
    assert not any(diff(locations.nearest_restaurants(df, str(tmp_path / "all")).collect(), want))
    few = locations.nearest_restaurants(df.where("business_id IN ('edge', 'corner')"), str(tmp_path / "few")).collect()
    assert {(r.business_id, r.neighbour_id) for r in few} == {("edge", "corner"), ("corner", "edge")}
    assert locations.nearest_restaurants(df.where("false"), str(tmp_path / "none")).collect() == []


def test_first_search_cells_shrink_as_points_grow_denser(spark):
    def width(side):
        grid = spark.range(side * side).selectExpr(f"(id % {side}) / ({side} - 1) AS lat", f"(id div {side}) / ({side} - 1) AS lon")
        return locations.first_cell(grid)[0]

    assert width(64) == width(16) / 4


REPAIRED_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_feed ORDER BY record_id, delivered_at, source_file),
a AS (SELECT record_id, restaurant_latitude lat, restaurant_longitude lon,
        regexp_extract(upper(regexp_replace(restaurant_address, '\\s+', ' ', 'g')), '[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]') found FROM r),
b AS (SELECT *, CASE WHEN found <> '' THEN left(found, 3) || ' ' || right(found, 3) END postal,
        coalesce(lat BETWEEN 43 AND 44 AND lon BETWEEN -80 AND -79, false) own,
        coalesce(lon BETWEEN 43 AND 44 AND lat BETWEEN -80 AND -79, false) swapped FROM a),
m AS (SELECT postal, quantile_disc(round(lat, 8), 0.5) mlat, quantile_disc(round(lon, 8), 0.5) mlon FROM b WHERE own AND postal IS NOT NULL GROUP BY 1)
SELECT record_id, CASE WHEN own THEN round(lat, 8) WHEN swapped THEN round(lon, 8) ELSE mlat END,
  CASE WHEN own THEN round(lon, 8) WHEN swapped THEN round(lat, 8) ELSE mlon END,
  CASE WHEN own THEN 'own' WHEN swapped THEN 'swapped' WHEN mlat IS NOT NULL THEN 'postal_code' END
FROM b LEFT JOIN m USING (postal)
"""


def test_repaired_locations_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing_feed AS SELECT * FROM read_parquet('{odd}/listing_feed.parquet')")
    want = con.execute(REPAIRED_SQL).fetchall()
    got = jobs.repair_locations(spark, odd).collect()
    assert not any(diff(got, want)) and {r.location_source for r in got} == {"own", "swapped", "postal_code", None}


def test_statements_are_counted_in_one_aggregation(spark):
    keyed = spark.sql("SELECT 'e' restaurant_id, 'f' source_file, 'n' name_clean, 'a' address_clean, 'w' website_domain, 'b' price_band")
    counted = _statements(keyed, spark.sql("SELECT 'f' source_file, 's' sender"))
    assert counted._jdf.queryExecution().analyzed().toString().count("Aggregate [") == 1
    assert {(r.attribute, r.value, r.sender, r.n) for r in counted.collect()} == {
        ("name", "n", "s", 1), ("address", "a", "s", 1), ("website_domain", "w", "s", 1), ("price_band", "b", "s", 1)}
