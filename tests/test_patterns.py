"""Common attribute sets and quality changes against trying everything. All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np

from dinerlake.operators import patterns


def test_common_sets_equal_counting_every_subset(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        category = rng.choice([None, "", "Pizza, Thai ", " pizza", "Vegan,,Thai", "Thai"])
        rows.append((f"k{rng.randrange(250)}", category, rng.choice(["$1-2", "$61+", None]), rng.choice(["M5V", "M4C", None])))
    keyed = spark.createDataFrame(rows, "match_key string, category string, price_band string, fsa string")
    held = {}
    for key, category, band, fsa in rows:
        items = {f"category={c.strip().lower()}" for c in (category or "").split(",") if c.strip()}
        items |= {f"{n}={v}" for n, v in (("price_band", band), ("fsa", fsa)) if v}
        held.setdefault(key, set()).update(items)
    counts = Counter(s for items in held.values() for n in range(2, len(items) + 1) for s in combinations(sorted(items), n))
    got = patterns.common_attribute_sets(keyed, str(tmp_path / "a"), share=0.06).collect()
    needed = max(math.ceil(0.06 * len(held)), 10)
    assert {tuple(r.items): r.entities for r in got} == {s: n for s, n in counts.items() if n >= needed}
    assert patterns.common_attribute_sets(keyed.where("false"), str(tmp_path / "b")).collect() == []


def price(rows, bad, cuts):
    total = 3 * math.log(len(rows)) * len(cuts)
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        n, k = sum(rows[a:b]), sum(bad[a:b])
        total -= sum(x * math.log(x / n) for x in (k, n - k) if x)
    return total


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(3)
    for trial in range(12):
        rows = [rng.randint(1, 30) for _ in range(9)]
        bad = [sum(rng.random() < (0.1 if i < 4 or trial % 3 else 0.8) for _ in range(n)) for i, n in enumerate(rows)]
        every = [list(c) for n in range(9) for c in combinations(range(1, 9), n)]
        want = min(every, key=lambda c: (round(price(rows, bad, c), 9), len(c), c))
        assert patterns.cheapest_cuts(np.array(rows), np.array(bad)) == want


def test_a_broken_export_is_dated(spark):
    rows = []
    for day in range(60):
        at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        for i in range(20):
            for sender in "ab":
                phone = not (sender == "a" and 20 <= day < 40 and i % 2)
                rows.append((sender, at, phone, "1" if phone else None, i > 1, 43.5, 1, 2))
    schema = "source_file string, delivered_at timestamp, phone_valid boolean, phone_e164 string, geo_valid boolean, latitude double, price_min int, price_max int"
    manifest = spark.createDataFrame([("a", "partner")], "source_file string, sender string")
    got = patterns.sender_quality_changes(spark.createDataFrame(rows, schema), manifest).orderBy("changed_on").collect()
    assert [(r.sender, r.defect, r.changed_on.isoformat(), float(r.rate_before), float(r.rate_after)) for r in got] == [
        ("partner", "missing_phone", "2024-05-21", 0.0, 50.0),
        ("partner", "missing_phone", "2024-06-10", 50.0, 0.0),
    ]
