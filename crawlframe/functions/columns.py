"""Native column expressions: URLs, prices, ISO times and cache keys.

All of these stay inside whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- URLs -----------------------------------------------------------------


def host_of(url: Column | str) -> Column:
    """Text between '//' and the next '/', '?', '#' or the end, lower-cased.

    ``parse_url`` would return null for hosts with spaces or underscores, so
    the host is taken with a regular expression instead.
    """
    return F.lower(F.regexp_extract(_c(url), r"//([^/?#]*)", 1))


def canonical_url(url: Column | str) -> Column:
    """Cut at the first '#', then drop trailing '/' unless nothing would remain."""
    cut = F.substring_index(_c(url), "#", 1)
    return F.coalesce(F.nullif(F.rtrim(cut, F.lit("/")), F.lit("")), cut)


def sha256_hex(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(_c(text), 256)


def page_cache_key(url: Column | str, host: Column | str, profile: Column | str) -> Column:
    """Cache file path of a page under its site's naming scheme.

    Profile a names the site's main listing pages ``catalogue-page-N.html`` and
    other pages ``books/<first 16 hex digits>.html``; profile b uses
    ``<digest>.json`` and profile c ``<digest>.html``.
    """
    url, host, profile = _c(url), _c(host), _c(profile)
    digest = sha256_hex(url)
    listing_n = F.regexp_extract(url, r"^https://([^/]*)/catalogue/page-([0-9]+)\.html\z", 2)
    listing_host = F.regexp_extract(url, r"^https://([^/]*)/catalogue/page-([0-9]+)\.html\z", 1)
    key = (
        F.when(
            profile == "a",
            F.when(
                (listing_n != "") & (listing_host == host),
                F.concat(F.lit("catalogue-page-"), listing_n, F.lit(".html")),
            ).otherwise(F.concat(F.lit("books/"), F.substring(digest, 1, 16), F.lit(".html"))),
        )
        .when(profile == "b", F.concat(digest, F.lit(".json")))
        .when(profile == "c", F.concat(digest, F.lit(".html")))
    )
    return F.concat(host, F.lit("/"), key)


# --- Prices ---------------------------------------------------------------

_DECIMAL = r"^[0-9]*\.?[0-9]*$"
_SIGNED_DECIMAL = r"^-?[0-9]*\.?[0-9]*$"


def _read_decimal(text: Column, pattern: str) -> Column:
    ok = text.rlike(pattern) & text.rlike("[0-9]")
    return F.when(ok, text.try_cast("double"))


def price_first_number(text: Column | str) -> Column:
    """First run of ASCII digits, commas and dots, commas removed; sign dropped."""
    run = F.regexp_replace(F.regexp_extract(_c(text), r"[0-9,.]+", 0), ",", "")
    return _read_decimal(run, _DECIMAL)


def price_strip(text: Column | str) -> Column:
    """Every character but ASCII digits, '.' and '-' deleted; a leading '-' is kept."""
    rest = F.regexp_replace(_c(text), r"[^0-9.\-]", "")
    return _read_decimal(rest, _SIGNED_DECIMAL)


def price_two_decimals(text: Column | str) -> Column:
    """First 'digits.dd' substring, with the digits reaching as far left as possible."""
    found = F.regexp_extract(_c(text), r"[0-9]+\.[0-9]{2}", 0)
    return F.when(found != "", found.try_cast("double"))


PRICE_RULES = {
    "first_number": price_first_number,
    "strip": price_strip,
    "two_decimals": price_two_decimals,
}


# --- Times ----------------------------------------------------------------


def iso_utc_z(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ``; the session time zone must be UTC."""
    return F.concat(F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def iso_utc_offset(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``; the session time zone must be UTC."""
    return F.concat(F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


# ISO-8601 calendar date, optional 'T' or ' ' and hh:mm[:ss[.fraction]], optional zone.
_ISO_SHAPE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"([T ]([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def is_iso_datetime(text: Column | str) -> Column:
    """True when ``text`` is an ISO-8601 calendar date-time (compact and week forms fail)."""
    t = _c(text)
    shape = t.rlike(_ISO_SHAPE)
    date_ok = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shape & date_ok, F.lit(False))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 text that carries a zone; null otherwise."""
    t = _c(text)
    zoned = t.rlike(_ISO_SHAPE) & t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z") & t.rlike("T| [0-9]")
    return F.when(zoned, F.try_to_timestamp(F.regexp_replace(t, " ", "T")))
