"""Rows that surely lack a partner are told apart without losing any."""

from dinerlake.llm.key_filter import split_by_keys


def test_every_row_lands_in_one_part_and_matches_are_possible(spark):
    # Made-up rows; "slot", "word" and "bits" are also names that the filter uses itself.
    rows = spark.createDataFrame([(i if i else None, i, "a", i) for i in range(500)], "id long, slot long, word string, bits long")
    keys = spark.range(490, 520)
    possible, others = split_by_keys(rows, keys, "id")
    assert possible.columns == others.columns == rows.columns
    found, left = {r.slot for r in possible.collect()}, {r.slot for r in others.collect()}
    assert found | left == set(range(500)) and not found & left
    assert set(range(490, 500)) <= found and len(found) < 20


def test_no_keys(spark):
    possible, others = split_by_keys(spark.range(5), spark.range(0), "id")
    assert possible.count() == 0 and others.count() == 5
