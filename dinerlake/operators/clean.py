"""Silver clean layer: per-record standardization, validity and quality flags.

Every operator is a narrow projection over whole tables (no shuffle, no row
dropped). NULL input gives NULL values and ``false`` validity flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.functions import text

CLEAN_COLUMNS = [
    "raw_id",
    "clean_updated_at",
    "name_clean",
    "address_clean",
    "full_postal_code",
    "fsa",
    "phone_e164",
    "phone_valid",
    "phone_country",
    "price_min",
    "price_max",
    "price_band",
    "website_domain",
    "yelp_url_valid",
    "yelp_business_id",
    "latitude",
    "longitude",
    "geo_valid",
    "dq_flags",
    "category",
]

FLAG_NAMES = [
    "missing_phone",
    "invalid_phone",
    "missing_geo",
    "invalid_geo",
    "price_parse_failed",
    "bad_yelp_url",
]

DEFAULT_BBOX = (43, 44, -80, -79)


class StrictCleaningError(ValueError):
    """Raised by strict cleaning when a value cannot be parsed or stored."""


def normalize_name(df: DataFrame, col: str = "restaurant_name", out: str = "name_clean") -> DataFrame:
    return df.withColumn(out, text.clean_name(col))


def normalize_address(
    df: DataFrame, col: str = "restaurant_address", out: str = "address_clean"
) -> DataFrame:
    return df.withColumn(out, text.clean_address(col))


def extract_postal_code(
    df: DataFrame, col: str = "address_clean", out: str = "full_postal_code"
) -> DataFrame:
    return df.withColumn(out, text.postal_code(col))


def extract_fsa(df: DataFrame, col: str = "address_clean", out: str = "fsa") -> DataFrame:
    return df.withColumn(out, text.fsa(col))


def phone_digits(df: DataFrame, col: str = "restaurant_phone", out: str = "phone_digits") -> DataFrame:
    return df.withColumn(out, text.digits_only(col))


def normalize_phone(df: DataFrame, col: str = "restaurant_phone", country: str = "CA") -> DataFrame:
    """Adds ``phone_e164`` (by digit count) and the constant ``phone_country``."""
    return df.withColumns(
        {
            "phone_e164": text.phone_e164(text.digits_only(col)),
            "phone_country": F.lit(country),
        }
    )


def validate_phone(df: DataFrame, col: str = "phone_e164", out: str = "phone_valid") -> DataFrame:
    return df.withColumn(out, F.col(col).isNotNull())


def classify_price(
    df: DataFrame, col: str = "restaurant_price_range", out: str = "price_kind"
) -> DataFrame:
    return df.withColumn(out, text.price_kind(col))


def parse_price_bounds(
    df: DataFrame, col: str = "restaurant_price_range", strict: bool = False
) -> DataFrame:
    """Adds ``price_min`` and ``price_max``; strict mode raises on unreadable bounds."""
    kind = text.price_kind(col)
    lo, hi = text.price_bounds(col, kind)
    out = df.withColumns({"price_min": lo, "price_max": hi})
    if strict:
        _raise_if_any(
            df.where(text.price_unreadable(col, kind)).select(
                F.concat(F.lit("unparseable price range: "), F.col(col)).alias("problem")
            )
        )
    return out


def price_band(df: DataFrame, col: str = "restaurant_price_range", out: str = "price_band") -> DataFrame:
    return df.withColumn(out, text.price_band(col))


def website_domain(
    df: DataFrame, col: str = "restaurant_website", out: str = "website_domain"
) -> DataFrame:
    return df.withColumn(out, text.website_domain(col))


def validate_listing_url(
    df: DataFrame, col: str = "restaurant_yelp_url", marker: str = "yelp.", out: str = "yelp_url_valid"
) -> DataFrame:
    return df.withColumn(out, text.listing_url_valid(col, marker))


def extract_business_id(
    df: DataFrame, col: str = "restaurant_yelp_url", out: str = "yelp_business_id"
) -> DataFrame:
    return df.withColumn(out, text.business_id(col))


def validate_geo(
    df: DataFrame,
    lat: str = "restaurant_latitude",
    lon: str = "restaurant_longitude",
    bbox: tuple[float, float, float, float] = DEFAULT_BBOX,
    out: str = "geo_valid",
) -> DataFrame:
    return df.withColumn(out, text.geo_valid(lat, lon, bbox))


def fix_coordinates(
    df: DataFrame,
    lat: str = "restaurant_latitude",
    lon: str = "restaurant_longitude",
    strict: bool = False,
) -> DataFrame:
    """Adds ``latitude`` decimal(10,8) and ``longitude`` decimal(11,8); values too
    large to store become NULL, or raise in strict mode."""
    out = df.withColumns({"latitude": text.stored_latitude(lat), "longitude": text.stored_longitude(lon)})
    if strict:
        _raise_if_any(
            df.select(
                F.when(
                    text.coordinate_overflow(lat, text.stored_latitude(lat)),
                    F.concat(F.lit("latitude does not fit decimal(10,8): "), F.col(lat).cast("string")),
                )
                .when(
                    text.coordinate_overflow(lon, text.stored_longitude(lon)),
                    F.concat(F.lit("longitude does not fit decimal(11,8): "), F.col(lon).cast("string")),
                )
                .alias("problem")
            ).where(F.col("problem").isNotNull())
        )
    return out


def _raise_if_any(problems: DataFrame) -> None:
    """Stops with an error naming one offending value, if there is any."""
    found = problems.limit(1).collect()
    if found:
        raise StrictCleaningError(found[0][0])


def flags_struct(
    phone_e164: str = "phone_e164",
    phone_valid: str = "phone_valid",
    lat: str = "restaurant_latitude",
    lon: str = "restaurant_longitude",
    geo_valid: str = "geo_valid",
    price_min: str = "price_min",
    price_max: str = "price_max",
    url: str = "restaurant_yelp_url",
    url_valid: str = "yelp_url_valid",
):
    """The six per-record quality flags as one struct; no flag is ever NULL."""
    return F.struct(
        F.col(phone_e164).isNull().alias("missing_phone"),
        (~F.col(phone_valid)).alias("invalid_phone"),
        (F.col(lat).isNull() | F.col(lon).isNull()).alias("missing_geo"),
        (~F.col(geo_valid)).alias("invalid_geo"),
        (F.col(price_min).isNull() & F.col(price_max).isNull()).alias("price_parse_failed"),
        (F.col(url).isNotNull() & ~F.col(url_valid)).alias("bad_yelp_url"),
    )


def quality_flags(df: DataFrame, out: str = "dq_flags") -> DataFrame:
    """Adds the ``dq_flags`` struct to a table holding the clean columns and the
    raw coordinates and listing URL."""
    return df.withColumn(out, flags_struct())


def with_clean_columns(
    df: DataFrame, ctx: RunContext, bbox: tuple[float, float, float, float] = DEFAULT_BBOX
) -> DataFrame:
    """All clean columns added to bronze-shaped rows, keeping the input columns.

    Every regular expression runs once per record: its result is a named
    column of an earlier projection, which Catalyst does not inline into
    later ones because the expression is not cheap to repeat.
    """
    price = F.col("restaurant_price_range")
    step1 = df.withColumn("_phone_digits", text.digits_only("restaurant_phone")).withColumns(
        {
            "clean_updated_at": F.lit(ctx.run_ts).cast("timestamp"),
            "name_clean": text.clean_name("restaurant_name"),
            "address_clean": text.clean_address("restaurant_address"),
            "phone_e164": text.phone_e164("_phone_digits"),
            "phone_country": F.lit("CA"),
            "_kind": text.price_kind(price),
            "_range_text": text.price_range_text(price),
            "_price_digits": text.all_digits_int(price),
            "website_domain": text.website_domain("restaurant_website"),
            "yelp_url_valid": text.listing_url_valid("restaurant_yelp_url"),
            "yelp_business_id": text.business_id("restaurant_yelp_url"),
            "latitude": text.stored_latitude("restaurant_latitude"),
            "longitude": text.stored_longitude("restaurant_longitude"),
            "geo_valid": text.geo_valid("restaurant_latitude", "restaurant_longitude", bbox),
        }
    )
    step2 = step1.withColumns(
        {
            "_upper_address": F.upper(F.col("address_clean")),
            "_lo_text": F.split_part(F.col("_range_text"), F.lit("-"), F.lit(1)),
            "_hi_text": F.split_part(F.col("_range_text"), F.lit("-"), F.lit(2)),
            "phone_valid": F.col("phone_e164").isNotNull(),
        }
    )
    kind = F.col("_kind")
    step3 = step2.withColumns(
        {
            "_postal": F.regexp_substr(F.col("_upper_address"), F.lit(text.POSTAL_CODE_PATTERN)),
            "_lo": F.when(kind == "under", F.lit(0))
            .when(kind == "range", F.col("_lo_text").try_cast("int"))
            .when(kind == "plus", F.col("_price_digits")),
            "_hi": F.when(kind == "under", F.col("_price_digits")).when(
                kind == "range", F.col("_hi_text").try_cast("int")
            ),
        }
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    readable = (
        F.when(kind == "under", hi.isNotNull())
        .when(kind == "range", lo.isNotNull() & hi.isNotNull())
        .when(kind == "plus", lo.isNotNull())
        .otherwise(F.lit(False))
    )
    step4 = step3.withColumns(
        {
            "full_postal_code": F.concat(
                F.left(F.col("_postal"), F.lit(3)), F.lit(" "), F.right(F.col("_postal"), F.lit(3))
            ),
            "fsa": F.coalesce(
                F.left(F.col("_postal"), F.lit(3)),
                F.regexp_substr(F.col("_upper_address"), F.lit(text.FSA_PATTERN)),
            ),
            "price_min": F.when(readable, lo),
            "price_max": F.when(readable, hi),
            "price_band": F.when(
                readable,
                F.when(kind == "under", F.lit("Under $10"))
                .when(kind == "range", F.concat(F.lit("$"), F.col("_lo_text"), F.lit("-"), F.col("_hi_text")))
                .when(kind == "plus", F.lit("$61+")),
            ),
        }
    )
    out = step4.withColumn("dq_flags", flags_struct())
    return out.drop(
        "_phone_digits",
        "_kind",
        "_range_text",
        "_price_digits",
        "_upper_address",
        "_lo_text",
        "_hi_text",
        "_postal",
        "_lo",
        "_hi",
    )


def clean_listings(
    bronze: DataFrame,
    ctx: RunContext,
    strict: bool = False,
    bbox: tuple[float, float, float, float] = DEFAULT_BBOX,
) -> DataFrame:
    """The 20-column clean table, one row per bronze row.

    With ``strict``, first checks (one pruned scan, stopping at the first hit)
    that every price that looks like a price has readable bounds and every
    coordinate fits its stored type, and raises ``StrictCleaningError`` naming
    an offending value otherwise. An en-dash range with no hyphen is readable.
    """
    if strict:
        check_strict(bronze)
    return with_clean_columns(bronze, ctx, bbox).select(*CLEAN_COLUMNS)


def check_strict(bronze: DataFrame) -> None:
    """Raises ``StrictCleaningError`` on the first unparseable price or overflowing coordinate."""
    price = F.col("restaurant_price_range")
    lat, lon = "restaurant_latitude", "restaurant_longitude"
    problem = (
        F.when(
            text.price_unreadable(price),
            F.concat(F.lit("unparseable price range: "), price),
        )
        .when(
            text.coordinate_overflow(lat, text.stored_latitude(lat)),
            F.concat(F.lit("latitude does not fit decimal(10,8): "), F.col(lat).cast("string")),
        )
        .when(
            text.coordinate_overflow(lon, text.stored_longitude(lon)),
            F.concat(F.lit("longitude does not fit decimal(11,8): "), F.col(lon).cast("string")),
        )
    )
    _raise_if_any(bronze.select(problem.alias("problem")).where(F.col("problem").isNotNull()))
