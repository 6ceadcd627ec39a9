"""Web archives: what was written comes back, wherever the ranges of bytes are cut."""

from __future__ import annotations

import gzip
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import web_archives

# Made-up pages: null, blank, copies, a long one, packed bytes inside a text, a null id and a repeated row.
LONG = "".join(random.Random(1).choices("abcdefgh <>\n", k=300_000))
PAGES = [(1, "http://a/1", None), (2, "http://a/2", ""), (3, None, "same"), (4, "http://a/4\r\nWARC-Type: x", "same"),
         (5, "http://a/5", "same"), (6, "http://a/6", LONG), (7, "http://a/7", "\x1f\x8b\x08 é 日本"), (None, "http://a/8", "same"),
         (9, "http://a/9", "twice"), (9, "http://a/9", "twice")]


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    rows = [(*row, "mine", i) for i, row in enumerate(PAGES)]  # with columns named like inner ones
    spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string, payload long").repartition(3).write.parquet(
        f"{folder}/pages.parquet")
    return folder


def test_pages_come_back_with_references_to_the_largest_copy(spark, pages_dir):
    rows = web_archives.archived_pages(spark, pages_dir).collect()
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    largest = {}
    for i, text in texts.items():
        largest[text] = max(largest.get(text, 0), i or 0)
    expected = [(i, len(texts[i]), web_archives.digest_of(texts[i]), "response" if i == largest[texts[i]] else "revisit",
                 None if i == largest[texts[i]] else largest[texts[i]]) for i, _, _ in PAGES]
    order = lambda row: (row[0] or 0, row[1])
    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)


def test_short_payloads_are_not_compared(spark):
    pages = spark.createDataFrame([(1, None, b"ab"), (2, None, b"ab"), (3, None, b"abcd"), (4, None, b"abcd")],
                                  "record_id long, url string, payload binary")
    assert {r.record_id: r.refers_to for r in web_archives.mark_revisits(pages, 3).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.archived_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("range_bytes", [1000, 50_000, 1 << 30])
def test_every_range_size_reads_each_record_once(spark, tmp_path, range_bytes):
    pages = spark.createDataFrame([(f"urn:page:{i}", u, None, (h or "").encode()) for i, u, h in PAGES if i],
                                  "record_id string, url string, refers_to string, payload binary").coalesce(1)
    archives = web_archives.write_archives(pages, f"{tmp_path}/out")
    rows = web_archives.read_archives(archives, range_bytes).where("record_type = 'response'").collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in rows) == sorted(
        (f"urn:page:{i}", (h or "").encode()) for i, _, h in PAGES if i)
    assert {r.url for r in rows if r.record_id == "urn:page:4"} == {"http://a/4%0D%0AWARC-Type:%20x"}


def test_damaged_bytes_cost_only_their_own_record():
    # Made-up archive: foreign bytes, another gzip member, a damaged record and one that is cut off at the end.
    def record(n: int) -> bytes:
        return web_archives._page_record(f"urn:page:{n}", None, None, os.urandom(5000), "2024-01-01T00:00:00Z")
    broken = bytearray(record(2))
    broken[2000:2010] = b"0123456789"
    data = b"xx\x1f\x8b\x08" + record(1) + gzip.compress(b"no record") + bytes(broken) + record(3) + record(4)[:-20]
    for size in (700, len(data)):
        found = [r["record_id"] for k in range(0, len(data), size)
                 for r in web_archives.records_in(io.BufferedReader(io.BytesIO(data)), k, min(k + size, len(data)))]
        assert found == ["urn:page:1", "urn:page:3"]


def test_archives_open_with_plain_gzip(spark, tmp_path):
    pages = spark.range(3).select(F.concat(F.lit("urn:page:"), "id").alias("record_id"), F.lit("u").alias("url"),
                                  F.lit(None).cast("string").alias("refers_to"), F.lit(b"text").alias("payload")).coalesce(1)
    path = web_archives.write_archives(pages, f"{tmp_path}/out").first().path
    with gzip.open(path) as file:
        assert file.read().count(b"WARC/1.1\r\n") == 4
