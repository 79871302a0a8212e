"""The most credible value of each attribute, and how reliable each sender is.

Both follow from each other, so they are estimated in turn: values count by the
reliability of the senders that state them, and a sender is as reliable as the share of
its statements that agree with the chosen values. Statements are counted per entity,
value and sender first, so a chain's many rows weigh little, and entities on which all
senders agree take no part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.sources.tables import materialize

ATTRIBUTES = {
    "name": "name_clean",
    "address": "address_clean",
    "website_domain": "website_domain",
    "price_band": "price_band",
}
MOST_ROUNDS = 50
# Reliabilities are whole millionths, so sums do not depend on the order of rows.
FULL = 1_000_000


def _statements(keyed: DataFrame, manifest: DataFrame) -> DataFrame:
    """(restaurant_id, attribute, value, sender, n), with a NULL value where nothing is stated."""
    stated = [F.struct(F.lit(a).alias("attribute"), F.nullif(c, F.lit("")).alias("value")) for a, c in ATTRIBUTES.items()]
    sent = keyed.join(manifest.select("source_file", "sender"), "source_file", "left")
    sent = sent.select("restaurant_id", "sender", F.inline(F.array(*stated)))
    counts = sent.groupBy("restaurant_id", "attribute", "value", "sender").agg(F.count(F.lit(1)).alias("n"))
    # Senders are joined by a key that is never NULL.
    return counts.withColumn("sender_key", F.to_json(F.array("sender")))


def credible_attributes(keyed: DataFrame, manifest: DataFrame, workdir: str) -> tuple[DataFrame, DataFrame]:
    """Per entity the chosen name, address, website_domain and price_band; and (sender, reliability) from 0 to 1.

    ``keyed`` holds clean records with restaurant_id and source_file, one per listing.
    Rows of files missing from the manifest count as one sender. Ties go to the least
    value in binary order. Rounds end when no choice changes, or after MOST_ROUNDS.
    """
    entity = ["restaurant_id", "attribute"]
    statements = materialize(_statements(keyed, manifest), f"{workdir}/statements")
    values = statements.groupBy(*entity).agg(F.min("value").alias("value"), (F.min("value") != F.max("value")).alias("contested"))
    contested = statements.where("value IS NOT NULL").join(values.where("contested").select(*entity), entity)
    contested = materialize(contested, f"{workdir}/contested")
    totals = statements.where("value IS NOT NULL").groupBy("sender_key", "sender").agg(F.sum("n").alias("stated"))
    disputed = contested.groupBy("sender_key").agg(F.sum("n").alias("disputed"))
    totals = totals.join(disputed, "sender_key", "left").fillna(0, ["disputed"])
    senders = materialize(totals.withColumn("reliability", F.lit(FULL).cast("long")), f"{workdir}/senders-0")
    chosen = None
    for k in range(1, MOST_ROUNDS + 1):
        support = contested.join(senders.select("sender_key", "reliability"), "sender_key")
        support = support.groupBy(*entity, "value").agg(F.sum(F.col("n") * F.col("reliability")).alias("support"))
        before, chosen = chosen, support.groupBy(*entity).agg(F.min_by("value", F.struct(-F.col("support"), "value")).alias("value"))
        chosen = materialize(chosen, f"{workdir}/chosen-{k}")
        right = contested.join(chosen, [*entity, "value"], "left_semi").groupBy("sender_key").agg(F.sum("n").alias("right"))
        agreed = F.col("stated") - F.col("disputed") + F.coalesce("right", F.lit(0))
        share = F.call_function("div", 2 * FULL * agreed + F.col("stated"), 2 * F.col("stated"))
        senders = senders.drop("reliability").join(right, "sender_key", "left").withColumn("reliability", share).drop("right")
        senders = materialize(senders, f"{workdir}/senders-{k}")
        if before is not None and chosen.join(before, [*entity, "value"], "left_anti").isEmpty():
            break
    settled = values.where("contested IS NULL OR NOT contested").select(*entity, "value").unionByName(chosen)
    columns = [F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in ATTRIBUTES]
    return settled.groupBy("restaurant_id").agg(*columns), senders.select("sender", (F.col("reliability") / FULL).alias("reliability"))
