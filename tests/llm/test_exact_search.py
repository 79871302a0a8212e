"""Exact search against multiplying all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from dinerlake.llm import exact_search

ROWS = "vec_id long, embedding array<float>, length string"


def expected(rows, step, k):
    ints = {
        i: [math.floor(256 * float(np.float32(x))) for x in v]
        for i, v, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in ints:
        if q % step == 0:
            found = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(found[:k], 1)}
    return out


@pytest.mark.parametrize("block_rows", [100, 20_000])
def test_equals_all_products(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    # Lengths differ, directions cluster, and some rows repeat.
    base = rng.normal(size=(6, 12)) * [4, 3, 2, 1, 1, 1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1]
    x = base[rng.integers(6, size=400)] * rng.uniform(0.1, 3, (400, 1)) + rng.normal(size=(400, 12)) * 0.1
    x[200:210] = x[0]
    rows = [(i, [float(f) for f in v], "x") for i, v in enumerate(x)]
    rows += [(400, None, "x"), (410, [1.0, None] * 6, "x"), (420, [float("nan")] * 12, "x"), (430, [float("inf")] * 12, "x")]
    rows += [(440, [0.0] * 12, "x"), (450, [1.0, 2.0], "x"), (460, [], "x")]
    df = spark.createDataFrame(rows, ROWS)
    got = exact_search.largest_products(df, "vec_id % 10 = 0", str(tmp_path)).collect()
    assert {tuple(r) for r in got} == expected(rows, 10, 5)


def test_few_rows_large_values_and_no_rows(spark, tmp_path):
    rows = [(0, [3e6, 1.0], "x"), (1, [5e6, 1.0], "x"), (2, [1e30, 1.0], "x")]
    got = exact_search.largest_products(spark.createDataFrame(rows, ROWS), "vec_id = 0", str(tmp_path / "a")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3_000_000 * 5_000_000 * 256 * 256 + 256 * 256)]
    for i, none in enumerate([[], [(0, None, "x")], rows[:1]]):
        df = spark.createDataFrame(none, ROWS)
        assert exact_search.largest_products(df, "vec_id = 0", str(tmp_path / str(i))).collect() == []
