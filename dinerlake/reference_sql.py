"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes, over the delivered tables registered as views under
their own names (``listing_feed``, ``feed_files``, ``provider_responses``),
exactly what the job of the same name returns. The tests run both and
compare. Jobs whose rows carry random row ids or run stamps have none.

Whitespace is spelled out as the class ``[\\t\\n\\x0B\\f\\r ]`` because DuckDB's
``\\s`` leaves out the vertical tab, and ``trim`` is given the space
explicitly because DuckDB's default also strips no-break spaces.
"""

from __future__ import annotations

WS = r"[\t\n\x0B\f\r ]"


def _pct(n: str, d: str) -> str:
    """100 n / d rounded half up to two decimals, 0 when d is 0 (integer arithmetic)."""
    return (
        f"CASE WHEN ({d}) > 0 THEN CAST(((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 AS DECIMAL(5,2)) "
        f"ELSE CAST(0 AS DECIMAL(5,2)) END"
    )


def _uuid5(key: str) -> str:
    """Version-5 UUID of a text in the nil namespace, from DuckDB's sha1."""
    h = f"sha1(unhex(repeat('0', 32)) || encode({key}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"substr('89ab', ((position(substr({h}, 17, 1) IN '0123456789abcdef') - 1) % 4) + 1, 1) || "
        f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )


# Every clean column of the feed, one row per feed row.
CLEAN_FEED_CTE = rf"""
base AS (
  SELECT *,
    lower(trim(regexp_replace(restaurant_name, '{WS}+', ' ', 'g'), ' ')) AS name_clean,
    trim(regexp_replace(restaurant_address, '{WS}+', ' ', 'g'), ' ') AS address_clean,
    regexp_replace(restaurant_phone, '[^0-9]', '', 'g') AS phone_digits,
    CASE WHEN lower(restaurant_price_range) LIKE 'under%' THEN 'under'
         WHEN regexp_matches(restaurant_price_range, '[0-9]+{WS}*[-–]{WS}*[0-9]+') THEN 'range'
         WHEN regexp_matches(restaurant_price_range, '[0-9]+\+') THEN 'plus'
         ELSE 'unparsed' END AS price_kind,
    regexp_replace(CASE WHEN contains(restaurant_price_range, '-') THEN restaurant_price_range
                        ELSE replace(restaurant_price_range, '–', '-') END, '[^0-9-]', '', 'g') AS range_text,
    TRY_CAST(regexp_replace(restaurant_price_range, '[^0-9]', '', 'g') AS INTEGER) AS all_digits,
    nullif(lower(split_part(regexp_replace(restaurant_website, '^https?://', ''), '/', 1)), '') AS website_domain,
    coalesce(contains(lower(restaurant_yelp_url), 'yelp.'), false) AS yelp_url_valid,
    nullif(regexp_extract(restaurant_yelp_url, '/biz/([^/?]+)', 1), '') AS yelp_business_id,
    TRY_CAST(restaurant_latitude AS DECIMAL(10,8)) AS latitude,
    TRY_CAST(restaurant_longitude AS DECIMAL(11,8)) AS longitude,
    coalesce(restaurant_latitude BETWEEN 43 AND 44 AND restaurant_longitude BETWEEN -80 AND -79, false) AS geo_valid
  FROM listing_feed
),
bounds AS (
  SELECT *,
    CASE price_kind WHEN 'under' THEN 0
                    WHEN 'range' THEN TRY_CAST(split_part(range_text, '-', 1) AS INTEGER)
                    WHEN 'plus' THEN all_digits END AS lo_raw,
    CASE price_kind WHEN 'under' THEN all_digits
                    WHEN 'range' THEN TRY_CAST(split_part(range_text, '-', 2) AS INTEGER) END AS hi_raw,
    CASE WHEN length(phone_digits) = 10 THEN '+1' || phone_digits
         WHEN length(phone_digits) = 11 AND left(phone_digits, 1) = '1' THEN '+' || phone_digits END AS phone_e164,
    nullif(regexp_extract(upper(address_clean), '[A-Z][0-9][A-Z]{WS}?[0-9][A-Z][0-9]', 0), '') AS postal_raw
  FROM base
),
clean AS (
  SELECT *,
    phone_e164 IS NOT NULL AS phone_valid,
    CASE WHEN (price_kind = 'under' AND hi_raw IS NOT NULL)
           OR (price_kind = 'range' AND lo_raw IS NOT NULL AND hi_raw IS NOT NULL)
           OR (price_kind = 'plus' AND lo_raw IS NOT NULL) THEN lo_raw END AS price_min,
    CASE WHEN (price_kind = 'under' AND hi_raw IS NOT NULL)
           OR (price_kind = 'range' AND lo_raw IS NOT NULL AND hi_raw IS NOT NULL) THEN hi_raw END AS price_max,
    left(postal_raw, 3) || ' ' || right(postal_raw, 3) AS full_postal_code,
    coalesce(left(postal_raw, 3), nullif(regexp_extract(upper(address_clean), '[A-Z][0-9][A-Z]', 0), '')) AS fsa
  FROM bounds
),
clean_full AS (
  SELECT *,
    CASE WHEN price_min IS NOT NULL OR price_max IS NOT NULL THEN
      CASE price_kind WHEN 'under' THEN 'Under $10'
                      WHEN 'range' THEN '$' || split_part(range_text, '-', 1) || '-' || split_part(range_text, '-', 2)
                      WHEN 'plus' THEN '$61+' END END AS price_band,
    CASE WHEN phone_valid AND phone_e164 IS NOT NULL THEN 1
         WHEN name_clean IS NOT NULL AND address_clean IS NOT NULL THEN 2
         WHEN name_clean IS NOT NULL THEN 3 ELSE 4 END AS match_tier
  FROM clean
),
keyed AS (
  SELECT *,
    CASE match_tier WHEN 1 THEN phone_e164
                    WHEN 2 THEN md5(name_clean || '|' || address_clean)
                    WHEN 3 THEN md5(name_clean) END AS match_key
  FROM clean_full
)
"""


def _with_clean(tail: str) -> str:
    return "WITH " + CLEAN_FEED_CTE + tail


NORMALIZE_NAME_SQL = _with_clean("SELECT record_id, restaurant_name, name_clean FROM keyed")
NORMALIZE_ADDRESS_SQL = _with_clean("SELECT record_id, restaurant_address, address_clean FROM keyed")
EXTRACT_POSTAL_CODE_SQL = _with_clean("SELECT record_id, address_clean, full_postal_code FROM keyed")
EXTRACT_FSA_SQL = _with_clean("SELECT record_id, address_clean, fsa FROM keyed")
PHONE_DIGITS_SQL = _with_clean("SELECT record_id, restaurant_phone, phone_digits FROM keyed")
NORMALIZE_PHONE_SQL = _with_clean("SELECT record_id, restaurant_phone, phone_e164, 'CA' AS phone_country FROM keyed")
VALIDATE_PHONE_SQL = _with_clean("SELECT record_id, restaurant_phone, phone_valid FROM keyed")
CLASSIFY_PRICE_SQL = _with_clean("SELECT record_id, restaurant_price_range, price_kind FROM keyed")
PARSE_PRICE_BOUNDS_SQL = _with_clean("SELECT record_id, restaurant_price_range, price_min, price_max FROM keyed")
PRICE_BAND_SQL = _with_clean("SELECT record_id, restaurant_price_range, price_band FROM keyed")
WEBSITE_DOMAIN_SQL = _with_clean("SELECT record_id, restaurant_website, website_domain FROM keyed")
VALIDATE_LISTING_URL_SQL = _with_clean("SELECT record_id, restaurant_yelp_url, yelp_url_valid FROM keyed")
EXTRACT_BUSINESS_ID_SQL = _with_clean("SELECT record_id, restaurant_yelp_url, yelp_business_id FROM keyed")
VALIDATE_GEO_SQL = _with_clean(
    "SELECT record_id, restaurant_latitude, restaurant_longitude, geo_valid FROM keyed"
)
FIX_COORDINATES_SQL = _with_clean("SELECT record_id, latitude, longitude FROM keyed")
QUALITY_FLAGS_SQL = _with_clean(
    """SELECT record_id, struct_pack(
         missing_phone := phone_e164 IS NULL,
         invalid_phone := NOT phone_valid,
         missing_geo := restaurant_latitude IS NULL OR restaurant_longitude IS NULL,
         invalid_geo := NOT geo_valid,
         price_parse_failed := price_min IS NULL AND price_max IS NULL,
         bad_yelp_url := restaurant_yelp_url IS NOT NULL AND NOT yelp_url_valid) AS dq_flags
       FROM keyed"""
)

TEXT_HELPERS_SQL = rf"""
SELECT record_id,
  regexp_replace(restaurant_address, '{WS}+', ' ', 'g') AS collapsed,
  replace(replace(restaurant_address, chr(13), ' '), chr(10), ' ') AS no_breaks,
  regexp_replace(restaurant_phone, '[^0-9]', '', 'g') AS digits,
  regexp_matches(restaurant_price_range, '[0-9]+{WS}*[-–]{WS}*[0-9]+') AS is_range,
  regexp_matches(restaurant_price_range, '[0-9]+\+') AS is_plus,
  TRY_CAST(split_part(regexp_replace(restaurant_price_range, '[^0-9-]', '', 'g'), '-', 1) AS INTEGER) AS range_min,
  TRY_CAST(split_part(regexp_replace(restaurant_price_range, '[^0-9-]', '', 'g'), '-', 2) AS INTEGER) AS range_max,
  TRY_CAST(regexp_replace(restaurant_price_range, '[^0-9]', '', 'g') AS INTEGER) AS all_digits,
  regexp_replace(restaurant_website, '^https?://', '') AS no_scheme,
  split_part(restaurant_website, '/', 1) AS no_path,
  nullif(regexp_extract(restaurant_yelp_url, '/biz/([^/?]+)', 1), '') AS biz_id
FROM listing_feed
"""

READ_TABLE_SQL = "SELECT record_id, restaurant_name, restaurant_phone FROM listing_feed"
WRITE_TABLE_SQL = "SELECT * FROM listing_feed"
CHECK_NOT_NULL_SQL = (
    "SELECT record_id, source_file, restaurant_name FROM listing_feed WHERE restaurant_name IS NULL"
)

EXACT_DUPLICATE_LISTINGS_SQL = """
SELECT category, restaurant_address, restaurant_name, restaurant_phone, restaurant_price_range,
       restaurant_website, restaurant_yelp_url, restaurant_latitude, restaurant_longitude,
       count(*) AS row_count, count(DISTINCT record_id) AS record_count
FROM listing_feed
GROUP BY ALL
HAVING count(*) >= 2
"""

FEED_REDELIVERY_DEDUP_SQL = """
SELECT record_id, source_file, batch_id, delivered_at, observed_at, category, restaurant_address,
       restaurant_name, restaurant_phone, restaurant_price_range, restaurant_website, restaurant_yelp_url,
       restaurant_latitude, restaurant_longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY delivered_at, source_file) AS rn
  FROM listing_feed
) WHERE rn = 1
"""

FEED_MANIFEST_VALIDATION_SQL = """
WITH loaded AS (SELECT source_file, count(*) AS loaded_rows FROM listing_feed GROUP BY 1),
declared AS (SELECT source_file, sum(declared_rows)::BIGINT AS declared_rows FROM feed_files GROUP BY 1)
SELECT coalesce(d.source_file, l.source_file) AS source_file,
       d.declared_rows,
       coalesce(l.loaded_rows, 0) AS loaded_rows,
       CASE WHEN d.source_file IS NOT NULL AND l.source_file IS NOT NULL AND d.declared_rows = l.loaded_rows THEN 'ok'
            WHEN d.source_file IS NOT NULL AND l.source_file IS NOT NULL THEN 'count_mismatch'
            WHEN l.source_file IS NOT NULL THEN 'not_in_manifest'
            ELSE 'missing_file' END AS status
FROM declared d FULL OUTER JOIN loaded l ON d.source_file = l.source_file
"""

PROVIDER_LATEST_RESPONSE_SQL = """
WITH distinct_responses AS (
  SELECT DISTINCT ON (response_id) * FROM provider_responses WHERE biz_slug IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY biz_slug ORDER BY requested_at DESC, response_id DESC) AS rn,
    count(*) OVER (PARTITION BY biz_slug) AS attempts,
    max(CASE WHEN status = 'success' THEN responded_at END) OVER (PARTITION BY biz_slug) AS last_success_at
  FROM distinct_responses
)
SELECT biz_slug, response_id, attempt, status, requested_at, responded_at, rating, review_count,
       is_closed, error_message, attempts, last_success_at
FROM ranked WHERE rn = 1
"""

DEFECT_COUNTS_SQL = _with_clean(
    """SELECT count(*) AS clean_count,
         count(*) FILTER (WHERE NOT phone_valid) AS missing_phone,
         count(*) FILTER (WHERE phone_e164 IS NOT NULL AND NOT phone_valid) AS invalid_phone,
         count(*) FILTER (WHERE NOT geo_valid) AS missing_geo,
         count(*) FILTER (WHERE latitude IS NOT NULL AND NOT geo_valid) AS invalid_geo,
         count(*) FILTER (WHERE price_min IS NULL AND price_max IS NULL) AS price_parse_failed
       FROM keyed"""
)


def _rates_from(counts: str, total: str) -> str:
    return ", ".join(
        f"{_pct(n, total)} AS {n}_rate"
        for n in ("missing_phone", "invalid_phone", "missing_geo", "invalid_geo", "price_parse_failed")
    )


DEFECT_RATES_SQL = (
    "WITH c AS (" + DEFECT_COUNTS_SQL + ") SELECT " + _rates_from("c", "clean_count") + " FROM c"
)

FSA_QUALITY_RATES_SQL = _with_clean(
    """, g AS (
       SELECT fsa, count(*) AS clean_count,
         count(*) FILTER (WHERE NOT phone_valid) AS missing_phone,
         count(*) FILTER (WHERE phone_e164 IS NOT NULL AND NOT phone_valid) AS invalid_phone,
         count(*) FILTER (WHERE NOT geo_valid) AS missing_geo,
         count(*) FILTER (WHERE latitude IS NOT NULL AND NOT geo_valid) AS invalid_geo,
         count(*) FILTER (WHERE price_min IS NULL AND price_max IS NULL) AS price_parse_failed
       FROM keyed GROUP BY fsa)
     SELECT fsa, clean_count, """
    + _rates_from("g", "clean_count")
    + " FROM g"
)

# Distinct entities: tiers 1 to 3 by key, each row-id-keyed record on its own.
_ENTITY_COUNT = "(count(DISTINCT match_key) + count(*) FILTER (WHERE match_tier = 4))"

LAYER_COUNTS_SQL = _with_clean(
    f"SELECT count(*) AS raw_count, count(*) AS clean_count, {_ENTITY_COUNT} AS golden_count FROM keyed"
)

DEDUP_RATE_SQL = _with_clean(
    f", c AS (SELECT count(*) AS r, {_ENTITY_COUNT} AS g FROM keyed) SELECT {_pct('r - g', 'r')} AS dedup_rate FROM c"
)

BATCH_QUALITY_KPI_SQL = _with_clean(
    f""", g AS (
       SELECT batch_id, count(*) AS raw_count, {_ENTITY_COUNT} AS golden_count,
         count(*) FILTER (WHERE NOT phone_valid) AS missing_phone,
         count(*) FILTER (WHERE phone_e164 IS NOT NULL AND NOT phone_valid) AS invalid_phone,
         count(*) FILTER (WHERE NOT geo_valid) AS missing_geo,
         count(*) FILTER (WHERE latitude IS NOT NULL AND NOT geo_valid) AS invalid_geo,
         count(*) FILTER (WHERE price_min IS NULL AND price_max IS NULL) AS price_parse_failed
       FROM keyed GROUP BY batch_id)
     SELECT batch_id, raw_count, golden_count, {_pct('raw_count - golden_count', 'raw_count')} AS dedup_rate, """
    + _rates_from("g", "raw_count")
    + " FROM g"
)

HOT_MATCH_KEYS_SQL = _with_clean(
    """, counts AS (
       SELECT match_key, min(match_tier) AS match_tier, count(*) AS record_count
       FROM keyed WHERE match_tier < 4 GROUP BY match_key)
     SELECT CAST(row_number() OVER (ORDER BY record_count DESC, match_key) AS INTEGER) AS rank,
            match_key, match_tier, record_count
     FROM counts ORDER BY record_count DESC, match_key LIMIT 20"""
)

# Entities per category element and their records (row-id-keyed entities
# each hold one record with its own category).
CATEGORY_ENTITY_COUNTS_SQL = _with_clean(
    """, ent AS (
       SELECT coalesce(match_key, 'row:' || CAST(row_number() OVER () AS VARCHAR)) AS ekey, category FROM keyed),
     per_entity AS (SELECT ekey, count(*) AS source_count FROM ent GROUP BY ekey),
     cats AS (SELECT DISTINCT ekey, category FROM ent)
     SELECT c.category, count(*) AS entity_count, sum(p.source_count)::BIGINT AS record_count
     FROM cats c JOIN per_entity p USING (ekey) GROUP BY c.category"""
)

CONFIDENCE_DISTRIBUTION_SQL = _with_clean(
    """, ent AS (
       SELECT coalesce(match_key, 'row:' || CAST(row_number() OVER () AS VARCHAR)) AS ekey, * FROM keyed),
     g AS (
       SELECT ekey, count(*) AS source_count,
         CASE min(match_tier) WHEN 1 THEN 'phone_exact' WHEN 2 THEN 'name_address_exact' ELSE 'fallback_key' END AS merge_reason,
         (CASE WHEN max(name_clean) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(address_clean) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(phone_e164) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(latitude) IS NOT NULL AND max(longitude) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(website_domain) IS NOT NULL OR max(yelp_business_id) IS NOT NULL THEN 20 ELSE 0 END
         ) AS confidence_score
       FROM ent GROUP BY ekey)
     SELECT CAST(confidence_score AS INTEGER) AS confidence_score, merge_reason,
            count(*) AS entity_count, sum(source_count)::BIGINT AS record_count
     FROM g GROUP BY 1, 2"""
)

STREAM_DAILY_LISTING_COUNTS_SQL = """
WITH d AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date,
         delivered_at > (CAST(CAST(observed_at AT TIME ZONE 'UTC' AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS late
  FROM listing_feed)
SELECT observed_date, count(*) FILTER (WHERE NOT late) AS accepted_count, count(*) FILTER (WHERE late) AS late_count
FROM d GROUP BY 1
"""

CHECK_UNIQUE_SQL = _with_clean(
    f"""SELECT {_uuid5('match_key')} AS value, count(*) AS occurrences FROM keyed WHERE match_tier < 4
       GROUP BY match_key HAVING count(*) > 1"""
)

# Latest provider status per entity: an entity's slugs are its records' business
# ids; a response belongs to every entity having its slug; never-requested
# entities are 'pending'.
_PROVIDER_STATUS_TAIL = """, ent AS (
       SELECT coalesce(match_key, 'row:' || CAST(row_number() OVER () AS VARCHAR)) AS ekey, yelp_business_id FROM keyed),
     entities AS (SELECT DISTINCT ekey FROM ent),
     slugs AS (SELECT DISTINCT ekey, yelp_business_id AS biz_slug FROM ent WHERE yelp_business_id IS NOT NULL),
     responses AS (SELECT DISTINCT ON (response_id) * FROM provider_responses WHERE biz_slug IS NOT NULL),
     per_entity AS (
       SELECT s.ekey, r.status,
              row_number() OVER (PARTITION BY s.ekey ORDER BY r.requested_at DESC, r.response_id DESC) AS rn
       FROM slugs s JOIN responses r USING (biz_slug)),
     status AS (
       SELECT e.ekey, coalesce(p.status, 'pending') AS status
       FROM entities e LEFT JOIN (SELECT * FROM per_entity WHERE rn = 1) p USING (ekey)),
     counts AS (
       SELECT count(*) AS total,
              count(*) FILTER (WHERE status = 'success') AS success_count,
              count(*) FILTER (WHERE status = 'failed') AS failed_count,
              count(*) FILTER (WHERE status = 'pending') AS pending_count
       FROM status)
"""

STATUS_COUNTS_SQL = _with_clean(_PROVIDER_STATUS_TAIL + "SELECT * FROM counts")

ENRICHMENT_RATES_SQL = _with_clean(
    _PROVIDER_STATUS_TAIL
    + f"SELECT {_pct('success_count', 'total')} AS enrichment_success_rate, "
    f"{_pct('failed_count', 'total')} AS enrichment_failed_rate, pending_count AS enrichment_pending_count FROM counts"
)

# Golden entities keyed by phone, name and address, or name (the entities whose
# ids do not depend on random row ids), with every surviving attribute.
GOLDEN_FIXED_ENTITIES_SQL = _with_clean(
    f"""SELECT {_uuid5('match_key')} AS restaurant_id,
         max(name_clean) AS canonical_name, max(address_clean) AS canonical_address,
         max(phone_e164) AS canonical_phone_e164, max(website_domain) AS canonical_website_domain,
         max(yelp_business_id) AS canonical_yelp_url, max(latitude) AS canonical_latitude,
         max(longitude) AS canonical_longitude,
         array_agg(DISTINCT category ORDER BY category NULLS LAST) AS categories,
         max(price_band) AS price_band, min(price_min) AS price_min, max(price_max) AS price_max,
         CAST((CASE WHEN max(name_clean) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(address_clean) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(phone_e164) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(latitude) IS NOT NULL AND max(longitude) IS NOT NULL THEN 20 ELSE 0 END
          + CASE WHEN max(website_domain) IS NOT NULL OR max(yelp_business_id) IS NOT NULL THEN 20 ELSE 0 END)
          AS INTEGER) AS confidence_score,
         count(*) AS source_count
       FROM keyed WHERE match_tier < 4 GROUP BY match_key"""
)

# Query name -> reference SQL.
PROVIDER_RESPONSE_LATENCY_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (response_id) CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS request_date, status,
         (epoch_us(responded_at) - epoch_us(requested_at)) / 1e6 AS seconds
  FROM provider_responses),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY seconds NULLS LAST) AS place,
         count(seconds) OVER (PARTITION BY request_date) AS n
  FROM once)
SELECT request_date, count(*) AS requests, count(seconds) AS answered,
       min(seconds) FILTER (WHERE 100 * place >= 50 * n) AS p50_seconds,
       min(seconds) FILTER (WHERE 100 * place >= 95 * n) AS p95_seconds,
       min(seconds) FILTER (WHERE 100 * place >= 99 * n) AS p99_seconds,
       {_pct("count(*) FILTER (WHERE status = 'timeout')", "count(*)")} AS timeout_rate
FROM ranked GROUP BY request_date
"""

SENDER_COVERAGE_SQL = _with_clean(
    """, supplied AS (
  SELECT coalesce(match_key, 'row ' || row_number() OVER ()) AS entity, sender, k.delivered_at, k.source_file
  FROM keyed k LEFT JOIN feed_files f ON k.source_file = f.source_file),
entities AS (
  SELECT entity, count(DISTINCT coalesce('s' || sender, '')) AS senders,
         first(sender ORDER BY delivered_at, source_file) AS first_sender
  FROM supplied GROUP BY entity),
senders AS (SELECT sender FROM feed_files UNION SELECT sender FROM supplied)
SELECT s.sender,
  (SELECT count(*) FROM supplied x WHERE x.sender IS NOT DISTINCT FROM s.sender) AS listing_rows,
  (SELECT count(DISTINCT entity) FROM supplied x WHERE x.sender IS NOT DISTINCT FROM s.sender) AS entities,
  (SELECT count(*) FROM entities e WHERE senders = 1 AND e.first_sender IS NOT DISTINCT FROM s.sender)
    AS exclusive_entities,
  (SELECT count(*) FROM entities e WHERE e.first_sender IS NOT DISTINCT FROM s.sender) AS first_entities
FROM senders s"""
)

ENTITY_MATCH_ACCURACY_SQL = _with_clean(
    f""", once AS (SELECT DISTINCT ON (record_id) * FROM keyed ORDER BY record_id, delivered_at, source_file),
known AS (
  SELECT match_key, split_part(yelp_business_id, '#', 1) AS business,
         CASE match_tier WHEN 1 THEN 'phone_exact' WHEN 2 THEN 'name_address_exact' ELSE 'fallback_key' END AS reason
  FROM once WHERE split_part(yelp_business_id, '#', 1) <> ''),
merged AS (SELECT reason, count(*) * (count(*) - 1) // 2 AS p FROM known WHERE match_key IS NOT NULL
           GROUP BY reason, match_key),
correct AS (SELECT reason, count(*) * (count(*) - 1) // 2 AS p FROM known WHERE match_key IS NOT NULL
            GROUP BY reason, match_key, business),
same AS (SELECT coalesce(sum(p), 0) AS t FROM (SELECT count(*) * (count(*) - 1) // 2 AS p FROM known GROUP BY business)),
rows AS (
  SELECT r AS merge_reason,
    (SELECT coalesce(sum(p), 0) FROM merged WHERE r IN (reason, 'all')) AS m,
    (SELECT coalesce(sum(p), 0) FROM correct WHERE r IN (reason, 'all')) AS c,
    (SELECT t FROM same) AS t
  FROM unnest(['phone_exact', 'name_address_exact', 'fallback_key', 'all']) u(r))
SELECT merge_reason, CAST(m AS BIGINT) AS merged_pairs, CAST(c AS BIGINT) AS correct_pairs, CAST(t AS BIGINT) AS true_pairs,
       {_pct("c", "m")} AS precision_rate, {_pct("c", "t")} AS recall_rate
FROM rows"""
)

REFERENCE_SQL: dict[str, str] = {
    "provider_response_latency": PROVIDER_RESPONSE_LATENCY_SQL,
    "sender_coverage": SENDER_COVERAGE_SQL,
    "entity_match_accuracy": ENTITY_MATCH_ACCURACY_SQL,
    "normalize_name": NORMALIZE_NAME_SQL,
    "normalize_address": NORMALIZE_ADDRESS_SQL,
    "extract_postal_code": EXTRACT_POSTAL_CODE_SQL,
    "extract_fsa": EXTRACT_FSA_SQL,
    "phone_digits": PHONE_DIGITS_SQL,
    "normalize_phone": NORMALIZE_PHONE_SQL,
    "validate_phone": VALIDATE_PHONE_SQL,
    "classify_price": CLASSIFY_PRICE_SQL,
    "parse_price_bounds": PARSE_PRICE_BOUNDS_SQL,
    "price_band": PRICE_BAND_SQL,
    "website_domain": WEBSITE_DOMAIN_SQL,
    "validate_listing_url": VALIDATE_LISTING_URL_SQL,
    "extract_business_id": EXTRACT_BUSINESS_ID_SQL,
    "validate_geo": VALIDATE_GEO_SQL,
    "fix_coordinates": FIX_COORDINATES_SQL,
    "quality_flags": QUALITY_FLAGS_SQL,
    "text_helpers": TEXT_HELPERS_SQL,
    "read_table": READ_TABLE_SQL,
    "write_table": WRITE_TABLE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "exact_duplicate_listings": EXACT_DUPLICATE_LISTINGS_SQL,
    "feed_redelivery_dedup": FEED_REDELIVERY_DEDUP_SQL,
    "feed_manifest_validation": FEED_MANIFEST_VALIDATION_SQL,
    "provider_latest_response": PROVIDER_LATEST_RESPONSE_SQL,
    "stream_provider_latest": PROVIDER_LATEST_RESPONSE_SQL,
    "defect_counts": DEFECT_COUNTS_SQL,
    "defect_rates": DEFECT_RATES_SQL,
    "fsa_quality_rates": FSA_QUALITY_RATES_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "dedup_rate": DEDUP_RATE_SQL,
    "batch_quality_kpi": BATCH_QUALITY_KPI_SQL,
    "hot_match_keys": HOT_MATCH_KEYS_SQL,
    "category_entity_counts": CATEGORY_ENTITY_COUNTS_SQL,
    "confidence_distribution": CONFIDENCE_DISTRIBUTION_SQL,
    "stream_daily_listing_counts": STREAM_DAILY_LISTING_COUNTS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "enrichment_rates": ENRICHMENT_RATES_SQL,
}
