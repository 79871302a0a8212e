"""A lazily materialized build of the listing layers for one job run.

Stamping and cleaning are narrow projections of the feed and are planned with
whatever reads them, so a one-pass report writes no copy of the feed. Jobs that
join layers on entity ids ask for ``pin_ids``: the stamped feed is then stored
once, because an entity without name or phone takes its id from a random row id.
The golden layer is stored on first use because several reports read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.context import RunContext, new_workspace
from dinerlake.operators.clean import CLEAN_COLUMNS, with_clean_columns
from dinerlake.operators.enrich import enrichment_status, placeholder_attributes
from dinerlake.operators.ingest import BRONZE_COLUMNS, stamp_ingestion
from dinerlake.operators.resolve import golden_records, keyed_records, record_crosswalk
from dinerlake.sources.tables import materialize, read_table


ENTITY_COLUMNS = ["restaurant_id", "canonical_name", "canonical_phone_e164", "canonical_yelp_url"]


def table_file(data_dir: str, name: str) -> str:
    """Path of a delivered table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class ListingBuild:
    """The layers of one run over one delivered feed."""

    def __init__(
        self,
        spark: SparkSession,
        feed: DataFrame,
        ctx: RunContext | None = None,
        workspace: str | None = None,
        pin_ids: bool = False,
    ):
        self.spark = spark
        self.feed = feed
        self.ctx = ctx or RunContext.from_session(spark)
        self.workspace = workspace or new_workspace(spark, "build")
        self.pin_ids = pin_ids

    @classmethod
    def from_dir(
        cls, spark: SparkSession, data_dir: str, ctx: RunContext | None = None, pin_ids: bool = False
    ) -> ListingBuild:
        return cls(spark, read_table(spark, table_file(data_dir, "listing_feed")), ctx, pin_ids=pin_ids)

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    @cached_property
    def stamped(self) -> DataFrame:
        """The feed with raw_id, load_batch_id and ingested_at; stored once if ids are pinned."""
        stamped = stamp_ingestion(self.feed, self.ctx)
        return materialize(stamped, self.path("stamped")) if self.pin_ids else stamped

    @property
    def bronze(self) -> DataFrame:
        return self.stamped.select(*BRONZE_COLUMNS)

    @property
    def clean_wide(self) -> DataFrame:
        """Stamped feed rows with every clean column added (feed columns kept)."""
        return with_clean_columns(self.stamped, self.ctx)

    @property
    def clean(self) -> DataFrame:
        return self.clean_wide.select(*CLEAN_COLUMNS)

    @property
    def keyed(self) -> DataFrame:
        """Clean rows (feed columns kept) with match_key, match_tier and restaurant_id."""
        return keyed_records(self.clean_wide)

    @property
    def golden_once(self) -> DataFrame:
        """The golden layer planned in place, for a report that reads it once."""
        return golden_records(self.clean, self.ctx)

    @cached_property
    def golden(self) -> DataFrame:
        return materialize(self.golden_once, self.path("golden"))

    @cached_property
    def entities(self) -> DataFrame:
        """The golden ids with the attributes that ``businesses`` reads, for reports that need no others."""
        return materialize(self.golden_once.select(*ENTITY_COLUMNS), self.path("entities"))

    def businesses(self, golden: DataFrame) -> DataFrame:
        """(restaurant_id, yelp_business_id) of every record, under the ids that the stored ``golden`` holds.

        Only a record without phone and name takes its id from the random row id. It is
        an entity of its own, so golden has its business id, and no row id need be pinned.
        """
        records = self.feed.withColumn("raw_id", F.lit(None).cast("string"))
        named = keyed_records(with_clean_columns(records, self.ctx)).where("match_tier < 4")
        unnamed = golden.where("canonical_phone_e164 IS NULL AND canonical_name IS NULL")
        return named.select("restaurant_id", "yelp_business_id").unionByName(
            unnamed.select("restaurant_id", F.col("canonical_yelp_url").alias("yelp_business_id"))
        )

    @property
    def crosswalk(self) -> DataFrame:
        return record_crosswalk(self.clean, self.ctx)

    @property
    def enriched(self) -> DataFrame:
        return placeholder_attributes(self.golden, self.ctx)

    @property
    def status(self) -> DataFrame:
        return enrichment_status(self.golden, self.ctx)
