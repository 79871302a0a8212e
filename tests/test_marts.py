"""Reports over golden entities, against answers worked out by hand. All entities are made up for the tests."""

from dinerlake.operators import marts
from dinerlake.sources.tables import read_table, write_table


def test_presence_flags_need_a_value_and_both_coordinates(spark):
    rows = [
        ("all", "+14165550101", 43.6, -79.4, "a.example"),
        ("no longitude", None, 43.6, None, "a.example"),
        ("no latitude", "+14165550101", None, -79.4, None),
        ("zero", None, 0.0, 0.0, ""),
        ("none", None, None, None, None),
    ]
    columns = "restaurant_id string, canonical_phone_e164 string, canonical_latitude double, canonical_longitude double"
    golden = spark.createDataFrame(rows, columns + ", canonical_website_domain string")
    got = {r.restaurant_id: (r.has_phone, r.has_geo, r.has_website) for r in marts.presence_flags(golden).collect()}
    assert got == {
        "all": (True, True, True),
        "no longitude": (False, False, True),
        "no latitude": (True, False, False),
        "zero": (False, True, True),
        "none": (False, False, False),
    }


def test_a_write_replaces_the_table_in_full(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5).toDF("old"), path)
    write_table(spark.createDataFrame([("a",), (None,)], "new string"), path)
    got = read_table(spark, path)
    assert got.columns == ["new"] and sorted(map(str, (r.new for r in got.collect()))) == ["None", "a"]


def test_an_entity_counts_once_for_each_of_its_categories(spark):
    rows = [(["bar", "pizza"], 3), (["pizza"], 2), ([None, "bar"], 1), ([], 9), (None, 9)]
    golden = spark.createDataFrame(rows, "categories array<string>, source_count long")
    got = {tuple(r) for r in marts.category_entity_counts(golden).collect()}
    assert got == {("bar", 2, 4), ("pizza", 2, 5), (None, 1, 1)}
