"""Runnable jobs over a data folder of delivered tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the delivered tables
as ``<name>.parquet`` (``listing_feed``, ``feed_files``,
``provider_responses``, ``check_suite``). Jobs read whole tables, run the
library's operators and return a DataFrame. Jobs that publish a table write
it under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) and return the stored table.

Run stamps come from the session (see ``RunContext.from_session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.context import RunContext, new_workspace
from dinerlake.functions import text
from dinerlake.operators import clean as C
from dinerlake.operators import enrich as N
from dinerlake.operators import feeds as FD
from dinerlake.operators import locations
from dinerlake.operators import marts as D
from dinerlake.operators import patterns
from dinerlake.operators import quality as Q
from dinerlake.operators import resolve as E
from dinerlake.operators.components import linked_components
from dinerlake.operators.credibility import ATTRIBUTES
from dinerlake.operators.credibility import credible_attributes as credible
from dinerlake.operators.fuzzy import similar_name_pairs
from dinerlake.operators.ingest import stamp_ingestion as stamp
from dinerlake.operators.matching import known_business, match_businesses, matching_accuracy
from dinerlake.plans import refresh as R
from dinerlake.plans.build import ListingBuild, table_file
from dinerlake.plans.dimension_history import DimensionHistory
from dinerlake.sources.tables import materialize, read_table, write_table


def _feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, table_file(data_dir, "listing_feed"), columns)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_file(data_dir, name))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` whole to a fresh folder and return the stored table."""
    return materialize(df, f"{new_workspace(spark, name)}/{name}")


# --- per-record standardization on the feed ---------------------------------------


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing names with whitespace collapsed, trimmed and lower-cased."""
    df = _feed(spark, data_dir, ["record_id", "restaurant_name"])
    return C.normalize_name(df)


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing addresses on one line, whitespace runs collapsed, case kept."""
    df = _feed(spark, data_dir, ["record_id", "restaurant_address"])
    return C.normalize_address(df)


def extract_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Canadian postal code of each clean address, as 'A1A 1A1'."""
    df = C.normalize_address(_feed(spark, data_dir, ["record_id", "restaurant_address"]))
    return C.extract_postal_code(df).select("record_id", "address_clean", "full_postal_code")


def extract_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward sortation area of each clean address."""
    df = C.normalize_address(_feed(spark, data_dir, ["record_id", "restaurant_address"]))
    return C.extract_fsa(df).select("record_id", "address_clean", "fsa")


def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw phone reduced to its digits."""
    return C.phone_digits(_feed(spark, data_dir, ["record_id", "restaurant_phone"]))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone in E.164 form by digit count, with the constant country code."""
    return C.normalize_phone(_feed(spark, data_dir, ["record_id", "restaurant_phone"]))


def validate_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each phone normalizes to an E.164 number."""
    df = C.validate_phone(C.normalize_phone(_feed(spark, data_dir, ["record_id", "restaurant_phone"])))
    return df.select("record_id", "restaurant_phone", "phone_valid")


def classify_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price kind of each raw price text: under, range, plus or unparsed."""
    return C.classify_price(_feed(spark, data_dir, ["record_id", "restaurant_price_range"]))


def parse_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum price of each raw price text; unreadable gives NULLs."""
    return C.parse_price_bounds(_feed(spark, data_dir, ["record_id", "restaurant_price_range"]))


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band label of each raw price text."""
    return C.price_band(_feed(spark, data_dir, ["record_id", "restaurant_price_range"]))


def website_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case host part of each raw website."""
    return C.website_domain(_feed(spark, data_dir, ["record_id", "restaurant_website"]))


def validate_listing_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing URL contains the listing-site marker."""
    return C.validate_listing_url(_feed(spark, data_dir, ["record_id", "restaurant_yelp_url"]))


def extract_business_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business id after '/biz/' in each listing URL."""
    return C.extract_business_id(_feed(spark, data_dir, ["record_id", "restaurant_yelp_url"]))


def validate_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw coordinate pair lies in the city box."""
    df = _feed(spark, data_dir, ["record_id", "restaurant_latitude", "restaurant_longitude"])
    return C.validate_geo(df)


def fix_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates rounded to eight decimals for storage; too large gives NULL."""
    df = _feed(spark, data_dir, ["record_id", "restaurant_latitude", "restaurant_longitude"])
    return C.fix_coordinates(df).select("record_id", "latitude", "longitude")


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six per-record quality flags."""
    df = C.with_clean_columns(_feed(spark, data_dir), RunContext.from_session(spark))
    return df.select("record_id", "dq_flags")


def text_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven text macros applied to the listing columns."""
    df = _feed(spark, data_dir)
    price = F.col("restaurant_price_range")
    return df.select(
        "record_id",
        text.collapse_whitespace("restaurant_address").alias("collapsed"),
        text.strip_line_breaks("restaurant_address").alias("no_breaks"),
        text.digits_only("restaurant_phone").alias("digits"),
        text.is_price_range(price).alias("is_range"),
        text.is_price_plus(price).alias("is_plus"),
        text.price_range_min(price).alias("range_min"),
        text.price_range_max(price).alias("range_max"),
        text.all_digits_int(price).alias("all_digits"),
        text.strip_http("restaurant_website").alias("no_scheme"),
        text.strip_path("restaurant_website").alias("no_path"),
        text.business_id("restaurant_yelp_url").alias("biz_id"),
    )


# --- sources and sinks -----------------------------------------------------------


def read_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed projected to record_id, restaurant_name and restaurant_phone."""
    return read_table(
        spark, table_file(data_dir, "listing_feed"), ["record_id", "restaurant_name", "restaurant_phone"]
    )


def write_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed written whole to a fresh table path, read back."""
    path = f"{new_workspace(spark, 'write_table')}/listing_feed"
    write_table(_feed(spark, data_dir), path)
    return read_table(spark, path)


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage columns on feed rows, with the record id as row id."""
    ctx = RunContext.from_session(spark)
    df = _feed(spark, data_dir, ["record_id", "source_file"])
    return stamp(df, ctx, id_col="record_id")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze table: every feed row with a random row id and run stamps."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, build.bronze, R.BRONZE)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows without a restaurant name."""
    df = _feed(spark, data_dir, ["record_id", "source_file", "restaurant_name"])
    return Q.check_not_null(df, "restaurant_name")


# --- clean layer -------------------------------------------------------------------


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver clean table."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, build.clean, R.CLEAN)


def clean_listings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings in strict mode: raises on an unreadable price or an
    overflowing coordinate, and writes nothing."""
    C.check_strict(_feed(spark, data_dir))
    clean = ListingBuild.from_dir(spark, data_dir).clean
    return clean.select("raw_id", "price_min", "price_max", "latitude", "longitude")


# --- entity resolution ---------------------------------------------------------------


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup key and tier of each clean record."""
    build = ListingBuild.from_dir(spark, data_dir)
    return E.match_key(build.clean).select("raw_id", "match_key", "match_tier")


def entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity id (UUIDv5 of the match key) of each clean record."""
    build = ListingBuild.from_dir(spark, data_dir)
    return E.keyed_records(build.clean).select("raw_id", "match_key", "restaurant_id")


def survive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving attributes per entity, each its own maximum."""
    return E.survive_attributes(ListingBuild.from_dir(spark, data_dir).keyed)


def collect_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct categories per entity, NULL kept last."""
    return E.collect_categories(ListingBuild.from_dir(spark, data_dir).keyed)


def price_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum, highest maximum and greatest band per entity."""
    return E.price_envelope(ListingBuild.from_dir(spark, data_dir).keyed)


def source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records merged into each entity."""
    return E.source_count(ListingBuild.from_dir(spark, data_dir).keyed)


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence score of each entity from its surviving attributes."""
    return E.confidence_score(E.survive_attributes(ListingBuild.from_dir(spark, data_dir).keyed))


def explain_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reason and fixed score of each clean record."""
    return E.explain_match(ListingBuild.from_dir(spark, data_dir).clean)


def entity_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses, their surviving name and record count."""
    return E.entity_record_counts(ListingBuild.from_dir(spark, data_dir).clean)


def hot_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty match keys holding the most records."""
    return E.hot_match_keys(ListingBuild.from_dir(spark, data_dir).clean)


def entity_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names, addresses, phones and business ids merged into each entity."""
    return E.entity_merge_audit(ListingBuild.from_dir(spark, data_dir).keyed)


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored golden entity table."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, E.golden_records(build.clean, build.ctx), R.GOLDEN)


def record_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored record-to-entity crosswalk."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, build.crosswalk, R.CROSSWALK)


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary (first sorted) category of each entity."""
    return D.primary_category(E.collect_categories(ListingBuild.from_dir(spark, data_dir).keyed))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone, coordinate and website presence per entity."""
    return D.presence_flags(ListingBuild.from_dir(spark, data_dir).golden_once)


def linked_entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records clustered transitively over entities, shared valid phones and exact
    name-and-address pairs."""
    build = ListingBuild.from_dir(spark, data_dir)
    return linked_components(build.keyed, build.path("components"))


def fuzzy_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct entity names with trigram similarity of at least 0.8."""
    build = ListingBuild.from_dir(spark, data_dir)
    return similar_name_pairs(build.golden, threshold=0.8, workdir=build.path("fuzzy"))


# --- enrichment ------------------------------------------------------------------------


def placeholder_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored placeholder enrichment table."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, build.enriched, R.ENRICHED)


def enrichment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored enrichment status table (success on the first attempt)."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, build.status, R.STATUS)


def provider_latest_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider's latest response per business id, with attempts."""
    return N.provider_latest_response(_table(spark, data_dir, "provider_responses"))


def provider_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider's response times and timeout share per day."""
    return N.provider_response_latency(_table(spark, data_dir, "provider_responses"))


def _provider_status(spark: SparkSession, data_dir: str) -> DataFrame:
    build = ListingBuild.from_dir(spark, data_dir)
    responses = _table(spark, data_dir, "provider_responses")
    return N.provider_enrichment_status(build.entities, build.businesses(build.entities), responses, build.ctx)


def provider_enrichment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored status table from real provider responses."""
    return _stored(spark, _provider_status(spark, data_dir), R.STATUS)


def provider_entity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dimension with ratings from the provider's latest success."""
    build = ListingBuild.from_dir(spark, data_dir)
    enriched = N.provider_enriched(build.businesses(build.golden), _table(spark, data_dir, "provider_responses"), build.ctx)
    return _stored(spark, D.entity_dimension(build.golden, enriched, build.ctx), R.DIMENSION)


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities still needing enrichment."""
    return N.enrichment_backlog(_provider_status(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider status rows in total and by success, failure and pending."""
    return Q.status_counts(_provider_status(spark, data_dir))


def enrichment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider success and failure rates, pending as a count."""
    return Q.enrichment_rates(_provider_status(spark, data_dir))


# --- gold and quality ----------------------------------------------------------------------


def entity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored restaurant dimension with placeholder enrichment."""
    build = ListingBuild.from_dir(spark, data_dir)
    return _stored(spark, D.entity_dimension(build.golden, build.enriched, build.ctx), R.DIMENSION)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, clean and golden."""
    build = ListingBuild.from_dir(spark, data_dir)
    return Q.layer_counts(build.bronze, build.clean, build.golden_once)


def defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records with each snapshot defect."""
    return Q.defect_counts(ListingBuild.from_dir(spark, data_dir).clean)


def defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot defect rates of the clean table."""
    return Q.defect_rates(ListingBuild.from_dir(spark, data_dir).clean)


def dedup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of raw records removed by merging."""
    build = ListingBuild.from_dir(spark, data_dir)
    return Q.dedup_rate(build.bronze, build.golden_once)


def quality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored one-row quality snapshot of a run."""
    build = ListingBuild.from_dir(spark, data_dir)
    kpi = Q.quality_snapshot(build.bronze, build.clean, build.golden, build.status, build.ctx)
    return _stored(spark, kpi, R.KPI)


def fsa_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot defect rates per forward sortation area."""
    return Q.fsa_quality_rates(ListingBuild.from_dir(spark, data_dir).clean)


def batch_quality_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record, entity, dedup and defect figures per delivery batch."""
    return Q.batch_quality_kpi(ListingBuild.from_dir(spark, data_dir).keyed)


def category_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and records per category of the golden table."""
    return D.category_entity_counts(ListingBuild.from_dir(spark, data_dir).golden_once)


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and records by confidence score and merge reason."""
    return D.confidence_distribution(ListingBuild.from_dir(spark, data_dir).clean)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids repeated in the crosswalk, with their counts."""
    build = ListingBuild.from_dir(spark, data_dir)
    return Q.check_unique(build.crosswalk, "restaurant_id")


# --- refresh, checks and reconciliation -------------------------------------------------------


def _refreshed(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, RunContext]:
    ctx = RunContext.from_session(spark)
    out_dir = new_workspace(spark, "refresh")
    counts = R.refresh_all(spark, _feed(spark, data_dir), out_dir, ctx)
    return out_dir, counts, ctx


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the eight tables; row count per table."""
    return _refreshed(spark, data_dir)[1]


def refresh_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full refresh, rebuild only the dimension and the KPI snapshot
    from the stored tables."""
    out_dir, _, ctx = _refreshed(spark, data_dir)
    return R.refresh_selected(spark, [R.DIMENSION, R.KPI], out_dir, ctx)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks over freshly refreshed tables."""
    out_dir, _, _ = _refreshed(spark, data_dir)
    return Q.run_checks(R.stored_tables(spark, out_dir), _table(spark, data_dir, "check_suite"))


def run_checks_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the golden table's declared checks."""
    out_dir, _, _ = _refreshed(spark, data_dir)
    return Q.run_checks(
        R.stored_tables(spark, out_dir), _table(spark, data_dir, "check_suite"), select=R.GOLDEN
    )


def crosswalk_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and entity agreement between the refreshed layers."""
    out_dir, _, _ = _refreshed(spark, data_dir)
    t = R.stored_tables(spark, out_dir)
    return Q.crosswalk_reconciliation(t[R.BRONZE], t[R.CLEAN], t[R.CROSSWALK], t[R.GOLDEN])


# --- delivery-level jobs ----------------------------------------------------------------------


def feed_manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files against the manifest; rows of files that fail are written
    to a quarantine folder and kept out of the bronze table written beside it."""
    feed = _feed(spark, data_dir)
    report = _stored(spark, FD.feed_manifest_validation(feed, _table(spark, data_dir, "feed_files")), "manifest")
    accepted, quarantined = FD.quarantine_split(feed, report)
    out = new_workspace(spark, "quarantine")
    write_table(quarantined, f"{out}/quarantine")
    write_table(ListingBuild(spark, accepted, workspace=out).bronze, f"{out}/{R.BRONZE}")
    return report


def feed_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per record id, from its earliest delivery."""
    return FD.feed_redelivery_dedup(_feed(spark, data_dir))


def sender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants that each listing partner supplies, supplies alone and supplied first."""
    return FD.sender_coverage(ListingBuild.from_dir(spark, data_dir).keyed, _table(spark, data_dir, "feed_files"))


def entity_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of merging, judged by business ids, without redelivered records."""
    feed = FD.feed_redelivery_dedup(_feed(spark, data_dir))
    return E.entity_match_accuracy(ListingBuild(spark, feed).keyed)


def learned_business_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records grouped by business, learned from half of the businesses that listing URLs name.

    The accuracy on the other half is stored beside the result, as ``accuracy``.
    """
    workdir = new_workspace(spark, "business_matching")
    columns = ["record_id", "source_file", "delivered_at", "restaurant_name", "restaurant_address", "restaurant_phone"]
    columns += ["restaurant_website", "restaurant_yelp_url", "restaurant_latitude", "restaurant_longitude"]
    records = materialize(FD.feed_redelivery_dedup(_feed(spark, data_dir, columns)), f"{workdir}/records")
    known = records.select("record_id", known_business().alias("business")).where("business IS NOT NULL")
    learning = F.md5("business") < "8"
    groups = materialize(match_businesses(records, known.where(learning), workdir), f"{workdir}/groups")
    write_table(matching_accuracy(groups, known.where(~learning)), f"{workdir}/accuracy")
    return groups


def credible_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's most credible attributes; the senders' reliability is stored beside them."""
    workdir = new_workspace(spark, "credible_attributes")
    keyed = ListingBuild.from_dir(spark, data_dir).keyed
    # Only what is compared is sent between tasks.
    keyed = keyed.select("record_id", "source_file", "delivered_at", "restaurant_id", *ATTRIBUTES.values())
    keyed = FD.feed_redelivery_dedup(keyed)
    chosen, reliability = credible(keyed, _table(spark, data_dir, "feed_files"), workdir)
    write_table(reliability, f"{workdir}/reliability")
    return chosen


def rating_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating, review count and closed flag known when each listing was delivered."""
    columns = ["record_id", "source_file", "delivered_at", "restaurant_yelp_url"]
    records = C.extract_business_id(FD.feed_redelivery_dedup(_feed(spark, data_dir, columns)), out="biz_slug")
    return N.rating_at_delivery(records, _table(spark, data_dir, "provider_responses"))


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usable location for every listing that has or can be given one."""
    return locations.repair_locations(FD.feed_redelivery_dedup(_feed(spark, data_dir)))


def nearest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other restaurants of each restaurant, with their distance."""
    columns = ["record_id", "source_file", "delivered_at", "observed_at"]
    columns += ["restaurant_yelp_url", "restaurant_latitude", "restaurant_longitude"]
    points = locations.restaurant_points(FD.feed_redelivery_dedup(_feed(spark, data_dir, columns)))
    return locations.nearest_restaurants(points, new_workspace(spark, "nearest_restaurants"))


def common_attribute_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories, price bands and areas that often occur together in a restaurant."""
    keyed = ListingBuild.from_dir(spark, data_dir).keyed
    return patterns.common_attribute_sets(keyed, new_workspace(spark, "attribute_sets"))


def exact_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of feed rows equal in all nine listing fields."""
    return FD.exact_duplicate_listings(_feed(spark, data_dir))


def approx_monthly_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per delivery month."""
    return FD.approx_monthly_entities(ListingBuild.from_dir(spark, data_dir).keyed)


def approx_fsa_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per forward sortation area."""
    return FD.approx_fsa_entities(ListingBuild.from_dir(spark, data_dir).keyed)


def approx_dedup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dedup rate from an estimated entity count."""
    return FD.approx_dedup_rate(ListingBuild.from_dir(spark, data_dir).keyed)


# --- incremental and history ----------------------------------------------------------------------


def incremental_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built by appending the delivered files one run each, in delivery order."""
    from dinerlake.plans.incremental import BronzeAppender

    appender = BronzeAppender(spark, new_workspace(spark, "incremental_bronze"))
    appender.run(_feed(spark, data_dir), _table(spark, data_dir, "feed_files"))
    return appender.bronze()


def incremental_golden_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden maintained by merging each delivered file's records into it."""
    from dinerlake.plans.incremental import BronzeAppender, GoldenUpserter, delivery_schedule

    root = new_workspace(spark, "incremental_golden")
    feed, manifest = _feed(spark, data_dir), _table(spark, data_dir, "feed_files")
    appender = BronzeAppender(spark, root)
    appender.run(feed, manifest)
    upserter = GoldenUpserter(spark, root)
    upserter.run(appender, delivery_schedule(feed, manifest))
    return upserter.golden()


def daily_quality_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI history: one cumulative snapshot per delivery day."""
    from dinerlake.plans.history import HISTORY_SCHEMA, append_history, daily_snapshots

    build = ListingBuild.from_dir(spark, data_dir)
    path = f"{build.workspace}/gold_quality_kpi_history"
    append_history(daily_snapshots(build.keyed, build.ctx), path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*Q.SNAPSHOT_COLUMNS)


def entity_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each restaurant's published attributes, with its validity dates."""
    history = DimensionHistory(spark, new_workspace(spark, "dimension_history"))
    history.add(ListingBuild.from_dir(spark, data_dir).keyed)
    return history.table()


# --- streams ------------------------------------------------------------------------------------------


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze ingested from the feed as a stream, exactly once."""
    from dinerlake.streaming.streams import stream_bronze

    root = new_workspace(spark, "stream_bronze")
    stream_bronze(spark, table_file(data_dir, "listing_feed"), f"{root}/bronze", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/bronze").select(*_bronze_columns())


def stream_entity_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record counts per entity over the feed stream."""
    from dinerlake.streaming.streams import stream_entity_counts

    root = new_workspace(spark, "stream_entity_counts")
    stream_entity_counts(spark, table_file(data_dir, "listing_feed"), f"{root}/counts", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/counts")


def stream_daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per observation day from the stream, on-time and late."""
    from dinerlake.streaming.streams import stream_daily_counts

    root = new_workspace(spark, "stream_daily_counts")
    return stream_daily_counts(spark, table_file(data_dir, "listing_feed"), root).result()


def stream_provider_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest provider response per business id, maintained from the response stream."""
    from dinerlake.streaming.streams import stream_latest_response

    root = new_workspace(spark, "stream_provider_latest")
    responses = table_file(data_dir, "provider_responses")
    stream_latest_response(spark, responses, f"{root}/latest", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/latest")


def _bronze_columns() -> list[str]:
    from dinerlake.operators.ingest import BRONZE_COLUMNS

    return BRONZE_COLUMNS
