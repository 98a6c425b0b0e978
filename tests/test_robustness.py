"""Pages, exports, times and streams that once lost or changed data."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.columns import is_iso_datetime
from crawlframe.functions.html import page_features
from crawlframe.operators.history import one_per_product
from crawlframe.operators.records import RECORD_FIELDS
from crawlframe.session import checkpoint_dir, passing_tables, stash
from crawlframe.sources import sinks
from crawlframe.streaming import jobs


@pytest.mark.parametrize("broken", ["<![foo x]>", "<![9]>", "<![ x", "<!bad", "<![CDATA[x]]>"])
def test_a_broken_declaration_hides_nothing(broken):
    page = f'{broken}><div class="product_main"><h1>Lamp</h1><p class="price_color">£4</p></div>'
    found = page_features("https://shop.example/1", page)
    assert (found["has_container"], found["title"], found["price_text"]) == (True, "Lamp", "£4")


def test_unclosed_tags_parse_in_linear_time():
    began = time.process_time()
    found = page_features("https://shop.example/", '<p><a href="x">' * 20_000 + "</b>" * 20_000)
    assert len(found["anchor_hrefs"]) == 20_000 and time.process_time() - began < 5


def test_csv_text_and_values(spark, out_dir):
    row = {f: f for f in RECORD_FIELDS} | {"price_gbp": 1.5, "title": "", "availability_text": "#1, in stock", "rating_text": "#2", "description": None}
    records = spark.createDataFrame([tuple(row[f] for f in RECORD_FIELDS)], sinks.RECORD_SCHEMA)
    sinks.write_records_csv(records, out_dir)
    text = {r.value for r in spark.read.text(out_dir).collect()}
    plain = {"availability_text": '"#1, in stock"', "price_gbp": "1.5", "description": ""}
    assert text == {",".join(RECORD_FIELDS), ",".join(plain.get(f, row[f]) for f in RECORD_FIELDS)}
    assert sinks.read_records_csv(spark, out_dir).first().asDict() == row | {"price_gbp": "1.5"}


def test_iso_times_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2026-03-01",), ("2026-03-01\n",), ("2026-03-01T10:00:00Z\n",)], "t string")
    assert [r[0] for r in texts.select(is_iso_datetime("t")).collect()] == [True, False, False]


def test_one_record_per_product(spark):
    rows = spark.createDataFrame([(2, "u", "two"), (1, "u", "one"), (3, "v", "three")], "site_id long, product_url string, title string")
    assert sorted(map(tuple, one_per_product(rows).collect())) == [("u", "one"), ("v", "three")]


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key: None)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context))


def test_restarted_ingest_keeps_its_pages(spark, sf_small, out_dir):
    def run():
        return sorted(jobs.stream_ingest_fetch_log(spark, sf_small, f"{out_dir}/out").select("url", F.xxhash64("html")).collect())

    first = run()
    assert first and run() == first
    # Without its commit mark the last batch is run again.
    commits = sorted((p for p in Path(f"{out_dir}/out/checkpoint/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    shutil.move(commits[-1], f"{out_dir}/commit")
    shutil.move(commits[-1].parent / f".{commits[-1].name}.crc", f"{out_dir}/commit.crc")
    assert run() == first


def test_passing_tables_go_and_named_ones_stay(spark):
    before = stash(spark.range(1), "before")
    with passing_tables(spark, "result"):
        with passing_tables(spark, "inner"):
            inner = stash(spark.range(5), "inner")
            lost = stash(spark.range(2), "lost")
        assert inner.count() == 5
        result = stash(inner, "result")
    folders = {name: os.path.dirname(table.inputFiles()[0]).removeprefix("file://") for name, table in [("before", before), ("inner", inner), ("lost", lost), ("result", result)]}
    assert {name for name, folder in folders.items() if os.path.exists(folder)} == {"before", "result"}
    assert result.count() == 5
