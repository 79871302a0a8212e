"""Grouping listing records by the business they describe, with learned evidence.

A record gives several keys, such as its place (house number and street), its phone or
its name near a point. How far records that share a key belong together is learned per
kind of key from records whose business is known, and separately by how widely the key
is spread: a phone seen at one place is good evidence, the same kind of phone seen at a
hundred places is a chain's call centre. Only keys of kinds and spreads that prove
right link records; the groups are the connected components.

Pairs of records are never formed: a key with n records stands for n (n - 1) / 2 of
them, and links lead to the least record of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.functions import text
from dinerlake.functions.rates import percent
from dinerlake.operators.components import connected_components
from dinerlake.sources.tables import materialize

# Share of right pairs from which a kind of key links records, and the pairs it must be seen on.
LEAST_PRECISION = 0.95
LEAST_PAIRS = 20
# Spreads of this size and above are judged together.
WIDEST = 6

# Key kind: its parts, and the attribute whose distinct values measure how widely it is spread.
KEY_KINDS = {
    "place": (["place"], "name"),
    "phone": (["phone"], "place"),
    "domain": (["domain"], "place"),
    "name": (["name"], "place"),
    "name_nearby": (["name", "cell"], "place"),
    "phone_nearby": (["phone", "cell"], "place"),
    "domain_nearby": (["domain", "cell"], "place"),
    "name_place": (["name", "place"], "phone"),
    "phone_place": (["phone", "place"], "name"),
}


def known_business() -> Column:
    """The business that a record's listing URL names, NULL if it names none."""
    return F.nullif(F.split_part(text.business_id("restaurant_yelp_url"), F.lit("#"), F.lit(1)), F.lit(""))


def matching_attributes(records: DataFrame) -> DataFrame:
    """(record_id, name, place, phone, domain, cell): the compared attributes, NULL where missing.

    The place is the house number and the first word of the street, which survives unit
    prefixes, missing commas and abbreviated street types. A cell is about a kilometre wide.
    """
    digits = F.right(F.regexp_replace(F.split_part(F.lower("restaurant_phone"), F.lit("x"), F.lit(1)), r"\D", ""), F.lit(10))
    lat, lon = "restaurant_latitude", "restaurant_longitude"
    cell = F.concat_ws(" ", F.round(lat, 2).cast("string"), F.round(lon, 2).cast("string"))
    host = F.regexp_extract(F.lower("restaurant_website"), r"^\s*(?:https?://)?(?:www\.)?([^/?#\s]+)", 1)
    street = F.regexp_extract(F.lower("restaurant_address"), r"(?:^|[,\n\r])\s*(\d+\s+[^\s,]+)", 1)
    return records.select(
        "record_id",
        F.nullif(F.trim(F.regexp_replace(F.lower("restaurant_name"), r"[^\p{L}\p{N}]+", " ")), F.lit("")).alias("name"),
        F.nullif(F.regexp_replace(street, r"\s+", " "), F.lit("")).alias("place"),
        F.when(F.length(digits) == 10, digits).alias("phone"),
        F.nullif(host, F.lit("")).alias("domain"),
        F.when(text.geo_valid(lat, lon), cell).alias("cell"),
    )


def record_keys(attributes: DataFrame) -> DataFrame:
    """(record_id, kind, key, other): every key a record gives, ``other`` being what its spread is counted in."""
    keys = []
    for kind, (parts, other) in KEY_KINDS.items():
        whole = F.when(F.forall(F.array(*parts), lambda x: x.isNotNull()), F.to_json(F.array(*parts)))
        keys.append(F.struct(F.lit(kind).alias("kind"), whole.alias("key"), F.col(other).alias("other")))
    return attributes.select("record_id", F.inline(F.array(*keys))).where("key IS NOT NULL")


def key_spreads(keys: DataFrame) -> DataFrame:
    """(kind, key, spread, least, most): keys that several records give, with their least and greatest record."""
    values = keys.groupBy("kind", "key", "other").agg(F.min("record_id").alias("least"), F.max("record_id").alias("most"))
    spread = F.least(F.count("other"), F.lit(WIDEST)).cast("int")
    found = values.groupBy("kind", "key").agg(spread.alias("spread"), F.min("least").alias("least"), F.max("most").alias("most"))
    return found.where("least != most")


def learn_key_precision(keys: DataFrame, spreads: DataFrame, labels: DataFrame) -> DataFrame:
    """(kind, spread, pairs, precision): of the labelled pairs that share such a key, how many share the business.

    ``labels`` holds (record_id, business). At most ``len(KEY_KINDS) * (WIDEST + 1)`` rows.
    """
    n = F.col("n").cast("double")
    pairs = n * (n - 1) / 2
    labelled = keys.join(labels, "record_id").groupBy("kind", "key", "business").agg(F.count(F.lit(1)).alias("n"))
    per_key = labelled.groupBy("kind", "key").agg(F.sum(pairs).alias("right"), F.sum("n").alias("n"))
    per_key = per_key.join(spreads, ["kind", "key"])
    found = per_key.groupBy("kind", "spread").agg(F.sum("right").alias("right"), F.sum(pairs).alias("pairs"))
    return found.where("pairs > 0").select("kind", "spread", "pairs", (F.col("right") / F.col("pairs")).alias("precision"))


def match_businesses(records: DataFrame, labels: DataFrame, workdir: str) -> DataFrame:
    """(record_id, group_id) for every record: groups of one business, named by their least record.

    ``records`` holds feed rows with one row per record_id, ``labels`` the businesses to
    learn from as (record_id, business). Records without a name, place, phone or domain
    stand alone. The learned precisions are kept as ``learned`` in ``workdir``.
    """
    keys = materialize(record_keys(matching_attributes(records)), f"{workdir}/keys")
    spreads = materialize(key_spreads(keys), f"{workdir}/spreads")
    learned = materialize(learn_key_precision(keys, spreads, labels), f"{workdir}/learned")
    trusted = learned.where((F.col("precision") >= LEAST_PRECISION) & (F.col("pairs") >= LEAST_PAIRS))
    links = keys.join(spreads.join(trusted, ["kind", "spread"], "left_semi"), ["kind", "key"])
    links = links.where("record_id != least").select(F.col("record_id").alias("src"), F.col("least").alias("dst"))
    groups = connected_components(links, f"{workdir}/components")
    found = records.select("record_id").join(groups.withColumnRenamed("node", "record_id"), "record_id", "left")
    return found.select("record_id", F.coalesce("root", "record_id").alias("group_id"))


def matching_accuracy(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: pairs that share a group, a business and both among ``labels``, with precision and recall in percent."""
    n = F.col("n").cast("decimal(20,0)")
    pairs = F.sum(F.call_function("div", n * (n - 1), F.lit(2)))
    counts = groups.join(labels, "record_id").groupBy("group_id", "business").agg(F.count(F.lit(1)).alias("n"))
    sums = [
        counts.select(F.lit("both").alias("shared"), "n"),
        counts.groupBy("group_id").agg(F.sum("n").alias("n")).select(F.lit("group").alias("shared"), "n"),
        counts.groupBy("business").agg(F.sum("n").alias("n")).select(F.lit("business").alias("shared"), "n"),
    ]
    total = sums[0].union(sums[1]).union(sums[2]).groupBy().pivot("shared", ["group", "business", "both"]).agg(pairs)
    group, business, both = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("group", "business", "both"))
    return total.select(
        group.alias("grouped_pairs"), business.alias("true_pairs"), both.alias("correct_pairs"),
        percent(both, group).alias("precision_rate"), percent(both, business).alias("recall_rate"),
    )
