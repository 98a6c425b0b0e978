"""The Python entry points of the engine, all Arrow-batched pandas UDFs.

* ``parse_page(url, html, template)`` reads each page once and returns every field the
  extraction, link and pagination jobs need as one struct.
* ``read_by_template(html, template)`` returns whatever fields a template names.
* ``resolve_url(base, href)`` resolves a reference against a base URL.

Everything else in the engine is a native Spark expression.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions import html as _html

PAGE_FEATURES = T.StructType(
    [
        T.StructField("has_container", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("availability_text", T.StringType()),
        T.StructField("availability_compact", T.StringType()),
        T.StructField("rating_tokens", T.ArrayType(T.StringType())),
        T.StructField("description_div", T.StringType()),
        T.StructField("description_any", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_price_text", T.StringType()),
        T.StructField("page_availability_text", T.StringType()),
        T.StructField("page_rating_tokens", T.ArrayType(T.StringType())),
        T.StructField("first_h1", T.StringType()),
        T.StructField("item_hrefs", T.ArrayType(T.StringType())),
        T.StructField("item_urls", T.ArrayType(T.StringType())),
        T.StructField("next_found", T.BooleanType()),
        T.StructField("next_href", T.StringType()),
        T.StructField("next_url", T.StringType()),
        T.StructField("anchor_hrefs", T.ArrayType(T.StringType())),
        T.StructField("is_listing", T.BooleanType()),
        T.StructField("item_price_texts", T.ArrayType(T.StringType())),
    ]
)

_FIELD_NAMES = [f.name for f in PAGE_FEATURES.fields]


FIELD_VALUES = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("pos", T.IntegerType()), T.StructField("value", T.StringType())])
)


@lru_cache(1000)
def _rows_of(template: str) -> tuple[tuple[str, str, str], ...]:
    return tuple((row["field"], row["path"], row["take"]) for row in json.loads(template))


@lru_cache(1000)
def _shop_template(changes: str | None) -> tuple[tuple[str, str, str], ...]:
    return _html.own_template(_rows_of(changes)) if changes else _html.DEFAULT_TEMPLATE


def _parse_batch(urls: pd.Series, pages: pd.Series, templates: pd.Series) -> pd.DataFrame:
    rows = [_html.page_features(u, h, _shop_template(t)) for u, h, t in zip(urls, pages, templates)]
    return pd.DataFrame(rows, columns=_FIELD_NAMES)


def _read_batch(pages: pd.Series, templates: pd.Series) -> pd.Series:
    out = []
    for page, template in zip(pages, templates):
        found = _html.read_fields(page, _html.compile_template(_rows_of(template)))
        values = ((field, [value] if isinstance(value, str) else value) for field, value in found.items())
        out.append([(field, pos, value) for field, several in values for pos, value in enumerate(several, 1)])
    return pd.Series(out, dtype=object)


def _resolve_batch(bases: pd.Series, hrefs: pd.Series) -> pd.Series:
    return pd.Series([_html.resolve_href(b, h) for b, h in zip(bases, hrefs)], dtype=object)


# Marked nondeterministic so that a filter on one of its fields does not make
# Catalyst evaluate the parse a second time. Filter inputs before calling it.
_parse_udf = F.pandas_udf(_parse_batch, PAGE_FEATURES).asNondeterministic()
_read_udf = F.pandas_udf(_read_batch, FIELD_VALUES).asNondeterministic()
_resolve_udf = F.pandas_udf(_resolve_batch, T.StringType())


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_page(url: Column | str, html: Column | str, template: Column | str | None = None) -> Column:
    """Struct of ``PAGE_FEATURES`` for one page; one parse per row.

    ``template`` is JSON text with the fields that the page's shop keeps elsewhere (see ``operators.templates``).
    """
    own = F.lit(None).cast("string") if template is None else _column(template)
    return _parse_udf(_column(url), _column(html), own)


def read_by_template(html: Column | str, template: Column | str) -> Column:
    """An array of ``field``, ``pos`` and ``value`` for everything that the template finds in the page."""
    return _read_udf(_column(html), _column(template))


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """``href`` made absolute against ``base``; null when resolution fails."""
    return _resolve_udf(_column(base), _column(href))
