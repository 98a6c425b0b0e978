"""The three price rules on the examples that define them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.columns import price_first_number, price_strip, price_two_decimals

FIRST_NUMBER = [
    ("£51.77", 51.77),
    ("£1,299.00", 1299.0),
    ("£.50", 0.5),
    ("2 for £5.00", 2.0),
    ("£10.00 - £20.00", 10.0),
    ("1.299,00 €", 1.299),
    ("£51.77.", None),
    ("-£5.00", 5.0),
    ("free", None),
    ("TBD", None),
    ("", None),
    (None, None),
    ("£٥٠.00", 0.0),  # Arabic-Indic digits do not count; '.00' remains
]

STRIP = [
    ("-£5.00", -5.0),
    ("2 for £5.00", 25.0),
    ("£10.00 - £20.00", None),
    ("£5.999", 5.999),
    ("1.299,00 €", 1.299),
    ("£1,299.00", 1299.0),
    ("", None),
    (None, None),
    ("free", None),
]

TWO_DECIMALS = [
    ("£1,299.00", 299.0),
    ("£5.999", 5.99),
    ("£5", None),
    ("Approx. £5.00", 5.0),
    ("1.299,00 €", 1.29),
    ("£51.77", 51.77),
    (None, None),
]


def _apply(spark, cases, rule):
    df = spark.createDataFrame(cases, "price_text string, expected double")
    return df.select("price_text", "expected", rule(F.col("price_text")).alias("got")).collect()


@pytest.mark.parametrize(
    "cases,rule",
    [(FIRST_NUMBER, price_first_number), (STRIP, price_strip), (TWO_DECIMALS, price_two_decimals)],
    ids=["first_number", "strip", "two_decimals"],
)
def test_price_rules(spark, cases, rule):
    for row in _apply(spark, cases, rule):
        if row.expected is None:
            assert row.got is None, row
        else:
            assert row.got == pytest.approx(row.expected), row


def test_price_text_form_matches_shortest_round_trip(spark):
    from crawlframe.plans.extraction import _double_text

    values = [1299.0, 0.5, 5.999, -5.0, 10000000.0, 12345678.5, 0.0005, 1e-05, 1e16, 0.0, 56.48]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = [r.t for r in df.select(_double_text(F.col("v")).alias("t")).collect()]
    want = [repr(v) for v in values] + [None]
    # Exponent forms differ in spelling between the two languages; compare their values.
    for g, w in zip(got, want):
        if w is not None and "e" in w:
            assert float(g) == float(w)
        else:
            assert g == w
