"""Pages written to WARC archives and read back through the index."""

from __future__ import annotations

from base64 import b32encode
from collections import Counter
from hashlib import sha1

from reportlens.llm import warc_archive

SCHEMA = "page_id long, url string, html string, payload string"


def _pages():
    """Made-up pages, among them payloads that look like WARC headers, repeats and nulls."""
    htmls = ["<p>one</p>", "é\r\n\r\nWARC/1.1\r\n\r\n", None, "", "x" * 3_000_000, "<p>one</p>"]
    rows = [(i, f"http://h{i % 7}.example.com/p?{i % 50}", htmls[i % 6] if i % 3 else f"page {i}", "-") for i in range(900)]
    rows[5:8] = [(5, None, "q", "-"), (6, "no scheme\r\nX: y", "<p>one</p>", "-"), (7, "http://é.com", "r", "-")]
    return rows


def _expected(rows):
    payloads = {i: (html or "").encode() for i, _, html, _ in rows}
    last = {}
    for i, payload in payloads.items():
        last[payload] = max(i, last.get(payload, i))
    return {
        i: (len(p), b32encode(sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
        for i, p in payloads.items()
    }


def test_archives_give_every_page_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK_LINES", 40)
    rows = [(i, u, h if h is None or len(h) < 10_000 or i < 60 else "z", x) for i, u, h, x in _pages()]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    warc_archive.write_archives(pages, f"{scratch}/archives")
    index = warc_archive.index_archives(spark, f"{scratch}/archives", f"{scratch}/index")
    assert index.count() > 10
    found = warc_archive.look_up(pages, index).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == _expected(rows) and len(found) == len(rows)
    few = warc_archive.look_up(pages.filter("page_id in (3, 5, 6)"), index)
    assert Counter(r["page_id"] for r in few.collect()) == {3: 1, 5: 1, 6: 1}
    strange = spark.createDataFrame([(1, "http://nowhere.example")], "page_id long, url string")
    assert warc_archive.look_up(strange, index).count() == 0


def test_repeated_pages_come_back_from_every_block(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK_LINES", 40)
    copies = {1: 30, 2: 130, 3: 1, None: 95, 4: 7}
    rows = [(i, f"http://example.com/{i}", f"made up {i}", "-") for i, n in copies.items() for _ in range(n)]
    pages = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    warc_archive.write_archives(pages, f"{scratch}/archives")
    index = warc_archive.index_archives(spark, f"{scratch}/archives", f"{scratch}/index")
    assert Counter(r["page_id"] for r in warc_archive.look_up(pages, index).collect()) == copies


def test_very_long_urls_come_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_archive, "READ_BYTES", 100)
    urls = ["http://a.example/" + "x" * n for n in (0, 70, 2_000_000, 3, 90)]
    pages = spark.createDataFrame([(i, url, "same", "-") for i, url in enumerate(urls)], SCHEMA).coalesce(1)
    warc_archive.write_archives(pages, f"{scratch}/archives")
    index = warc_archive.index_archives(spark, f"{scratch}/archives", f"{scratch}/index")
    found = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in warc_archive.look_up(pages, index).collect()}
    assert found == {4: ("response", None)} | dict.fromkeys(range(4), ("revisit", 4))
    revisits = spark.read.text(f"{scratch}/archives").filter("value like 'WARC-Profile: %'")
    assert revisits.count() == 4


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], SCHEMA)
    warc_archive.write_archives(pages, f"{scratch}/archives")
    index = warc_archive.index_archives(spark, f"{scratch}/archives", f"{scratch}/index")
    assert warc_archive.look_up(pages, index).count() == 0
