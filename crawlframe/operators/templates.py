"""Page templates as data: which path leads to which field on which shop's pages.

A template is a set of rows ``field, path, take`` (see ``crawlframe.functions.html``) under a key, such as a host. A
further shop or field needs only further rows. Templates travel with the pages as short texts and are
compiled once for each worker, so any number of them is read in one pass over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.columns import host_of
from crawlframe.functions.udfs import read_by_template


def templates_by(specs: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with its ``template``. Several paths of one field are tried in code-point order."""
    rows = F.sort_array(F.collect_set(F.struct("field", "path", "take")))
    return specs.groupBy(key).agg(F.to_json(rows).alias("template"))


def with_shop_template(pages: DataFrame, templates: DataFrame | None) -> DataFrame:
    """``pages`` (with ``url``) and the ``template`` of the URL's host; null for shops that have none of their own."""
    if templates is None:
        return pages.withColumn("template", F.lit(None).cast("string"))
    by_host = templates_by(templates.withColumn("template_host", F.lower("host")), "template_host")
    return pages.join(by_host, host_of("url") == F.col("template_host"), "left").drop("template_host")


def read_template_fields(pages: DataFrame, specs: DataFrame, key: str, html: str = "html") -> DataFrame:
    """``pages`` without their ``html`` but with ``values``: all that the template under the page's ``key`` finds.

    Pages whose key has no template drop out.
    """
    return pages.join(templates_by(specs, key), key).withColumn("values", read_by_template(html, "template")).drop(html, "template")
