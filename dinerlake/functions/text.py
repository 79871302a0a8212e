"""Column-level text helpers for raw listing fields.

Every helper takes and returns a ``Column`` and is built only from Spark
built-in expressions, so it stays inside whole-stage code generation and never
round-trips through Python. NULL input gives NULL output unless stated.

Whitespace means ASCII space, tab, LF, VT, FF and CR (Java's ``\\s``); digits
are ASCII ``0-9``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions used by the price and postal-code helpers.
PRICE_RANGE_PATTERN = r"\d+\s*[-–]\s*\d+"
PRICE_PLUS_PATTERN = r"\d+\+"
POSTAL_CODE_PATTERN = r"[A-Z]\d[A-Z]\s?\d[A-Z]\d"
FSA_PATTERN = r"[A-Z]\d[A-Z]"
BUSINESS_ID_PATTERN = r"/biz/([^/?]+)"
EN_DASH = "–"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- the eleven text macros ------------------------------------------------


def collapse_whitespace(c: Column | str) -> Column:
    """Each run of whitespace becomes one space; nothing is trimmed."""
    # Single spaces stay as they are, so most texts hold nothing to replace.
    return F.regexp_replace(_col(c), r"\s\s+|[^\S ]", " ")


def strip_line_breaks(c: Column | str) -> Column:
    """Each CR and each LF becomes one space, so CRLF gives two spaces."""
    return F.translate(_col(c), "\r\n", "  ")


def digits_only(c: Column | str) -> Column:
    """Only the ASCII digits, in order, as text ('' when there are none)."""
    return F.regexp_replace(_col(c), r"[^0-9]+", "")


def is_price_range(c: Column | str) -> Column:
    """Contains digits, optional whitespace, a hyphen or en dash, digits."""
    return _col(c).rlike(PRICE_RANGE_PATTERN)


def is_price_plus(c: Column | str) -> Column:
    """Contains digits immediately followed by '+'."""
    return _col(c).rlike(PRICE_PLUS_PATTERN)


def _digits_and_hyphens(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9\-]+", "")


def price_range_min(c: Column | str) -> Column:
    """First hyphen-separated field of the digits-and-hyphens text, as int."""
    return F.split_part(_digits_and_hyphens(_col(c)), F.lit("-"), F.lit(1)).try_cast("int")


def price_range_max(c: Column | str) -> Column:
    """Second hyphen-separated field of the digits-and-hyphens text, as int."""
    return F.split_part(_digits_and_hyphens(_col(c)), F.lit("-"), F.lit(2)).try_cast("int")


def all_digits_int(c: Column | str) -> Column:
    """All digits joined, as a 32-bit int; NULL when empty or too large."""
    return digits_only(c).try_cast("int")


def strip_http(c: Column | str) -> Column:
    """Removes a leading lower-case ``http://`` or ``https://``."""
    return F.regexp_replace(_col(c), r"^https?://", "")


def strip_path(c: Column | str) -> Column:
    """Removes everything from the first '/' on (line breaks do not stop it)."""
    return F.substring_index(_col(c), "/", 1)


def business_id(c: Column | str) -> Column:
    """The listing-site business id: the run after the first '/biz/' up to '/' or '?'."""
    return F.nullif(F.regexp_extract(_col(c), BUSINESS_ID_PATTERN, 1), F.lit(""))


# --- cleaning expressions ----------------------------------------------------


def clean_name(c: Column | str) -> Column:
    """Collapse whitespace, trim spaces, lower-case (punctuation and accents kept)."""
    return F.lower(F.trim(collapse_whitespace(c)))


def clean_address(c: Column | str) -> Column:
    """One line: line breaks and whitespace runs become single spaces, trimmed; case kept."""
    return F.trim(collapse_whitespace(c))


def postal_code(address_clean: Column | str) -> Column:
    """First Canadian postal code in the upper-cased address, written 'A1A 1A1'."""
    found = F.regexp_substr(F.upper(_col(address_clean)), F.lit(POSTAL_CODE_PATTERN))
    return F.concat(F.left(found, F.lit(3)), F.lit(" "), F.right(found, F.lit(3)))


def fsa(address_clean: Column | str, postal: Column | None = None) -> Column:
    """Forward sortation area: the postal code's first three characters, else the
    first letter-digit-letter run of the upper-cased address."""
    postal = postal if postal is not None else postal_code(address_clean)
    return F.coalesce(
        F.left(postal, F.lit(3)),
        F.regexp_substr(F.upper(_col(address_clean)), F.lit(FSA_PATTERN)),
    )


def phone_e164(digits: Column | str) -> Column:
    """North-American E.164 by digit count: 10 digits gain '+1', 11 digits
    starting with 1 gain '+', anything else is NULL."""
    d = _col(digits)
    return (
        F.when(F.length(d) == 10, F.concat(F.lit("+1"), d))
        .when((F.length(d) == 11) & d.startswith("1"), F.concat(F.lit("+"), d))
    )


def price_kind(c: Column | str) -> Column:
    """'under', 'range', 'plus' or 'unparsed'; first match wins."""
    c = _col(c)
    return (
        F.when(F.lower(c).startswith("under"), F.lit("under"))
        .when(is_price_range(c), F.lit("range"))
        .when(is_price_plus(c), F.lit("plus"))
        .otherwise(F.lit("unparsed"))
    )


def price_range_text(c: Column | str) -> Column:
    """Digits and hyphens of a range text; en dashes count as hyphens when the
    text has no hyphen at all."""
    c = _col(c)
    dashed = F.when(c.contains("-"), c).otherwise(F.translate(c, EN_DASH, "-"))
    return _digits_and_hyphens(dashed)


def price_fields(c: Column | str) -> tuple[Column, Column]:
    """The first and second hyphen-separated fields of ``price_range_text``."""
    text = price_range_text(c)
    return (
        F.split_part(text, F.lit("-"), F.lit(1)),
        F.split_part(text, F.lit("-"), F.lit(2)),
    )


def _raw_price_bounds(c: Column | str, kind: Column) -> tuple[Column, Column]:
    lo_text, hi_text = price_fields(c)
    digits = all_digits_int(c)
    lo = (
        F.when(kind == "under", F.lit(0))
        .when(kind == "range", lo_text.try_cast("int"))
        .when(kind == "plus", digits)
    )
    hi = F.when(kind == "under", digits).when(kind == "range", hi_text.try_cast("int"))
    return lo, hi


def price_bounds(c: Column | str, kind: Column | None = None) -> tuple[Column, Column]:
    """(min, max) as ints by price kind. A needed field that is empty or does not
    fit a 32-bit int makes both bounds NULL."""
    kind = kind if kind is not None else price_kind(c)
    lo, hi = _raw_price_bounds(c, kind)
    readable = (
        F.when(kind == "under", hi.isNotNull())
        .when(kind == "range", lo.isNotNull() & hi.isNotNull())
        .when(kind == "plus", lo.isNotNull())
        .otherwise(F.lit(False))
    )
    return F.when(readable, lo), F.when(readable, hi)


def price_unreadable(c: Column | str, kind: Column | None = None) -> Column:
    """True when the text looks like a price (under, range or plus) but its bounds
    cannot be read; these are the values strict cleaning refuses."""
    kind = kind if kind is not None else price_kind(c)
    lo, hi = price_bounds(c, kind)
    return (kind != "unparsed") & lo.isNull() & hi.isNull()


def price_band(c: Column | str, kind: Column | None = None) -> Column:
    """Band label: 'Under $10' for under, '$<lo>-<hi>' from the range's field
    texts, '$61+' for plus; NULL when no bound could be read."""
    kind = kind if kind is not None else price_kind(c)
    lo, hi = price_bounds(c, kind)
    lo_text, hi_text = price_fields(c)
    band = (
        F.when(kind == "under", F.lit("Under $10"))
        .when(kind == "range", F.concat(F.lit("$"), lo_text, F.lit("-"), hi_text))
        .when(kind == "plus", F.lit("$61+"))
    )
    return F.when(lo.isNotNull() | hi.isNotNull(), band)


def website_domain(c: Column | str) -> Column:
    """Host part: lower-case scheme stripped, cut at the first '/', lower-cased,
    '' becomes NULL."""
    return F.nullif(F.lower(strip_path(strip_http(c))), F.lit(""))


def listing_url_valid(c: Column | str, marker: str = "yelp.") -> Column:
    """True when the URL contains the marker anywhere, in any case; never NULL."""
    return F.coalesce(F.lower(_col(c)).contains(marker.lower()), F.lit(False))


def geo_valid(
    lat: Column | str,
    lon: Column | str,
    bbox: tuple[float, float, float, float] = (43, 44, -80, -79),
) -> Column:
    """Inclusive bounding-box test on the unrounded values; never NULL."""
    lat_lo, lat_hi, lon_lo, lon_hi = bbox
    return F.coalesce(
        _col(lat).between(F.lit(lat_lo), F.lit(lat_hi))
        & _col(lon).between(F.lit(lon_lo), F.lit(lon_hi)),
        F.lit(False),
    )


def stored_latitude(c: Column | str) -> Column:
    """Rounded half away from zero to 8 decimals as decimal(10,8); NULL when
    the magnitude does not fit."""
    return F.round(_col(c), 8).try_cast("decimal(10,8)")


def stored_longitude(c: Column | str) -> Column:
    """Rounded half away from zero to 8 decimals as decimal(11,8); NULL when
    the magnitude does not fit."""
    return F.round(_col(c), 8).try_cast("decimal(11,8)")


def coordinate_overflow(raw: Column | str, stored: Column) -> Column:
    """True when a present raw coordinate could not be stored."""
    return _col(raw).isNotNull() & stored.isNull()
