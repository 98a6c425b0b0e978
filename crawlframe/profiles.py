"""Rule presets. Every site names one of three presets in ``sites.profile``.

* ``a`` (default): follows next links; fields inside the product container,
  a missing container is a failed page; the second class token is the rating;
  first-number prices; required fields and https product URLs.
* ``b``: a fixed list of listing pages; canonical URLs; a missing container
  gives null fields; strip-style prices; the strictest rules.
* ``c``: follows next links; price, availability and rating read page-wide,
  missing fields are empty strings; prices need two decimals.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    discovery: str  # "next_links" or "fixed_list"
    url_identity: str  # "exact" or "canonical"
    additions: str  # "always", "if_absent" or "none"
    scope: str  # "container" or "page"
    missing_container: str  # "failed", "null_fields" or "page_wide"
    rating: str  # "second" token or "first_other" token
    availability_sep: str
    description_anchor: str  # "div" or "any"
    empty_description_null: bool
    price_rule: str  # key of crawlframe.functions.columns.PRICE_RULES
    rules: tuple[str, ...]
    retry_on: str  # default retry policy: "any" or "transient"
    time_style: str  # "z" or "offset"
    pages_fetched: str  # which counter fills the report's pages_fetched
    duration_decimals: int


PROFILES = {
    "a": Profile(
        name="a",
        discovery="next_links",
        url_identity="exact",
        additions="always",
        scope="container",
        missing_container="failed",
        rating="second",
        availability_sep=" ",
        description_anchor="div",
        empty_description_null=False,
        price_rule="first_number",
        rules=("required", "https_url"),
        retry_on="any",
        time_style="z",
        pages_fetched="listing_pages",
        duration_decimals=2,
    ),
    "b": Profile(
        name="b",
        discovery="fixed_list",
        url_identity="canonical",
        additions="none",
        scope="container",
        missing_container="null_fields",
        rating="first_other",
        availability_sep="",
        description_anchor="any",
        empty_description_null=False,
        price_rule="strip",
        rules=("required", "non_empty", "at_least_0", "iso"),
        retry_on="transient",
        time_style="offset",
        pages_fetched="pages_loaded",
        duration_decimals=3,
    ),
    "c": Profile(
        name="c",
        discovery="next_links",
        url_identity="exact",
        additions="if_absent",
        scope="page",
        missing_container="page_wide",
        rating="first_other",
        availability_sep=" ",
        description_anchor="any",
        empty_description_null=True,
        price_rule="two_decimals",
        rules=("required", "non_empty"),
        retry_on="transient",
        time_style="offset",
        pages_fetched="cache_misses",
        duration_decimals=3,
    ),
}

DEFAULT_PROFILE = PROFILES["a"]
