"""From parsed pages to records: per-profile fields, prices and rule checks.

Rule sets are lists of ``(field, rule)`` checks; each check is a native
expression that yields a ``field:rule`` code or null, and a row's violations
are the non-null codes in field order. Splitting on the size of that array,
which is never null, sends every row to exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.columns import PRICE_RULES, is_iso_datetime, iso_utc_offset, iso_utc_z
from crawlframe.profiles import PROFILES, Profile

# Fields of the page parse that record building reads; the rest (links and
# pagination) can be dropped before pages are joined to the frontier.
PARSE_FIELDS_FOR_RECORDS = [
    "has_container",
    "title",
    "price_text",
    "availability_text",
    "availability_compact",
    "rating_tokens",
    "description_div",
    "description_any",
    "page_title",
    "page_price_text",
    "page_availability_text",
    "page_rating_tokens",
]

RECORD_FIELDS = [
    "title",
    "product_url",
    "price_text",
    "price_gbp",
    "availability_text",
    "rating_text",
    "description",
    "source_page",
    "fetched_at",
]
# Fields checked by the rules, in the order their codes are listed.
CHECKED_FIELDS = [f for f in RECORD_FIELDS if f != "description"]
STRING_FIELDS = [f for f in CHECKED_FIELDS if f != "price_gbp"]


def _first_other_token(tokens: Column, marker: str = "star-rating") -> Column:
    return F.get(F.array_remove(tokens, F.lit(marker)), 0)


def record_parse(f: Column) -> Column:
    """The parse struct narrowed to the fields records are built from."""
    return F.struct(*[f[name].alias(name) for name in PARSE_FIELDS_FOR_RECORDS])


def record_fields(f: Column, profile: Profile) -> dict[str, Column]:
    """The five extracted fields of one page under ``profile`` (``f`` is the parse struct)."""
    if profile.scope == "container":
        has = f["has_container"]
        rating = F.get(f["rating_tokens"], 1) if profile.rating == "second" else _first_other_token(f["rating_tokens"])
        fields = {
            "title": f["title"],
            "price_text": f["price_text"],
            "availability_text": f["availability_text"] if profile.availability_sep == " " else f["availability_compact"],
            "rating_text": rating,
        }
        fields = {k: F.when(has, v) for k, v in fields.items()}
    else:
        fields = {
            "title": F.coalesce(f["page_title"], F.lit("")),
            "price_text": F.coalesce(f["page_price_text"], F.lit("")),
            "availability_text": F.coalesce(f["page_availability_text"], F.lit("")),
            "rating_text": F.coalesce(_first_other_token(f["page_rating_tokens"]), F.lit("")),
        }
    description = f["description_div"] if profile.description_anchor == "div" else f["description_any"]
    if profile.empty_description_null:
        description = F.nullif(description, F.lit(""))
    fields["description"] = description
    return fields


def page_price(f: Column, profile: Column) -> Column:
    """The price in pounds of one page under the preset that ``profile`` names."""
    prices = [
        F.when(profile == name, PRICE_RULES[preset.price_rule](record_fields(f, preset)["price_text"]))
        for name, preset in PROFILES.items()
    ]
    return F.coalesce(*prices)


def build_records(
    pages: DataFrame, profile: Profile, url: str = "url", source_page: str = "source_page", time: str = "fetched_at"
) -> DataFrame:
    """Records of one profile from rows carrying a parse struct ``f``.

    Keeps the input's other columns and adds ``has_container`` plus the nine
    record fields (``fetched_at`` becomes ISO text).
    """
    fields = record_fields(F.col("f"), profile)
    stamp = iso_utc_z(F.col(time)) if profile.time_style == "z" else iso_utc_offset(F.col(time))
    price = PRICE_RULES[profile.price_rule](fields["price_text"])
    cols = {
        "title": fields["title"],
        "product_url": F.col(url),
        "price_text": fields["price_text"],
        "price_gbp": price,
        "availability_text": fields["availability_text"],
        "rating_text": fields["rating_text"],
        "description": fields["description"],
        "source_page": F.col(source_page),
        "fetched_at": stamp,
    }
    others = [c for c in pages.columns if c not in ("f",) and c not in cols]
    return pages.select(
        *others, F.col("f.has_container").alias("has_container"), *[v.alias(k) for k, v in cols.items()]
    )


def rule_checks(profile: Profile) -> list[Column]:
    """Violation-code expressions of a profile's rule set, in field order."""
    checks: list[Column] = []
    for field in CHECKED_FIELDS:
        col = F.col(field)
        checks.append(F.when(col.isNull(), F.lit(f"{field}:required")))
        if "non_empty" in profile.rules and field in STRING_FIELDS:
            checks.append(F.when(F.length(col) == 0, F.lit(f"{field}:non_empty")))
        if "https_url" in profile.rules and field == "product_url":
            checks.append(F.when(~col.startswith("https://"), F.lit("product_url:https_url")))
        if "at_least_0" in profile.rules and field == "price_gbp":
            checks.append(F.when(col < 0, F.lit("price_gbp:at_least_0")))
        if "iso" in profile.rules and field == "fetched_at":
            checks.append(F.when(col.isNotNull() & ~is_iso_datetime(col), F.lit("fetched_at:iso")))
    return checks


def violations(profile: Profile) -> Column:
    """Array of the row's violation codes; empty, never null, when clean."""
    return F.array_compact(F.array(*rule_checks(profile)))


def check_records(records: DataFrame, profile: Profile) -> DataFrame:
    return records.withColumn("violations", violations(profile))


def records_for_profiles(rows: DataFrame, profile_col: str = "profile", **kwargs) -> DataFrame:
    """Records and violations for rows of mixed profiles, each under its own rules."""
    parts = []
    for name, profile in PROFILES.items():
        part = build_records(rows.where(F.col(profile_col) == name), profile, **kwargs)
        parts.append(check_records(part, profile))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
