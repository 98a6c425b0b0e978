"""Validation rules as data: each rule is a row, and a further rule needs only a further row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.records import RECORD_FIELDS

# Each kind and when a value breaks it. Only ``required`` looks at missing values.
KINDS = ("required", "max_length", "starts_with", "one_of", "between")
RULE_COLUMNS = ["rule", "field", "kind", "argument"]


def _breaks(rule: Column) -> Column:
    """Whether the record breaks one rule."""
    values = F.create_map(*[x for f in RECORD_FIELDS for x in (F.lit(f), F.col(f).cast("string"))])
    text, argument = F.element_at(values, rule["field"]), rule["argument"]
    number = F.when(rule["field"] == "price_gbp", F.col("price_gbp")).otherwise(text.try_cast("double"))
    low, high = (F.get(F.split(argument, " and "), i).cast("double") for i in (0, 1))
    broken = (
        F.when(rule["kind"] == "max_length", F.length(text) > argument.try_cast("int"))
        .when(rule["kind"] == "starts_with", ~text.startswith(argument))
        .when(rule["kind"] == "one_of", ~F.array_contains(F.split(argument, "/"), text))
        .when(rule["kind"] == "between", ~F.coalesce((number >= low) & (number <= high), F.lit(False)))
    )
    return F.when(text.isNull(), rule["kind"] == "required").otherwise(F.coalesce(broken, F.lit(False)))


def check_by_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """``records`` (with ``site_id``) and their ``violations``, codes such as ``title:max_length`` in order of ``rule``.

    ``rules`` has ``rule`` (a number that orders them), ``site_id`` (null: every site), ``field``, ``kind`` and ``argument``. Arguments:
    a number for ``max_length`` (code points), a text for ``starts_with``, texts joined by ``/`` for ``one_of``,
    and ``1 and 100`` for ``between``, which includes both ends; text that is no number, and NaN, break it.
    """
    odd = rules.where(~F.col("kind").isin(*KINDS) | ~F.col("field").isin(*RECORD_FIELDS) | F.col("kind").isNull() | F.col("field").isNull()).first()
    if odd:
        raise ValueError(f"unknown kind or field in {odd}")
    listed = F.collect_list(F.struct(*RULE_COLUMNS)).alias("own_rules")
    everywhere = [F.struct(*[F.lit(r[c]).alias(c) for c in RULE_COLUMNS]) for r in rules.where("site_id is null").collect()]
    by_site = rules.where("site_id is not null").groupBy("site_id").agg(listed)
    kind = "array<struct<rule:int,field:string,kind:string,argument:string>>"
    rows = records.join(by_site, "site_id", "left").withColumn("own_rules", F.array_sort(F.concat(F.array(*everywhere).cast(kind), F.coalesce("own_rules", F.array().cast(kind)))))
    codes = F.transform(F.filter("own_rules", _breaks), lambda r: F.concat_ws(":", r["field"], r["kind"]))
    return rows.withColumn("violations", codes).drop("own_rules")
