"""Archived pages come back as they went in, through plain and ZIP64 directories."""

from __future__ import annotations

import gzip
import hashlib
import zipfile

from pyarrow.fs import LocalFileSystem

from tabforge.llm import web_archives
from tabforge.llm.web_archives import archived_pages, member_start, members, read_packages, write_packages


def test_table_round_trip(spark, medium):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{medium}/pages.parquet").collect()]
    first = {}
    for i, html in sorted(pages):
        first.setdefault(html, i)
    expected = []
    for i, html in pages:
        again = len(html) >= 100 and first[html] != i
        expected.append((i, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert sorted(map(tuple, archived_pages(spark, medium).collect())) == sorted(expected)


def test_odd_pages(spark, scratch_dir):
    copy, long = "é" * 60, "long text " * 300_000
    rows = [(3, "http://a/ä b\r\nWARC-Type: x", copy, 1), (1, None, copy, 1), (2, "", copy, 1), (None, "u", copy, 1), (4, "u", None, 1),
            (5, "u", "", 1), (6, "u", "short", 1), (7, "u", "short", 1), (8, "u", long, 1), (None, "u", "x" * 200, 1), (9, "u", "\r\n\r\n\0", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first long")
    packages = write_packages(pages, scratch_dir)
    got = {(r["page_id"], r["payload_bytes"]): r for r in read_packages(packages, scratch_dir).collect()}
    assert len(got) == len(rows)
    for i, _, html, _ in rows:
        r = got[i, len((html or "").encode())]
        if html == copy and i != 1:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", 1, None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) == ("response", None, html or "")
    empty = write_packages(pages.limit(0), scratch_dir)
    assert read_packages(empty, scratch_dir).count() == 0


def test_zip64_directory(scratch_dir, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # 64-bit fields for small members too
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch_dir}/large.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("packed", "no" * 90, zipfile.ZIP_DEFLATED)
        package.writestr("a", "first member" * 3)
        package.writestr("b", "second")
        package.comment = b"a note at the end"
    with LocalFileSystem().open_input_file(path) as file:
        found = members(file)
        assert set(found) == {"a", "b"}
        texts = {n: file.read_at(size, member_start(file, at)) for n, (at, size) in found.items()}
    assert texts == {"a": b"first member" * 3, "b": b"second"}


def test_many_packages_and_ranges(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 300)
    pages = spark.range(500).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50) as html").repartition(3)
    packages = write_packages(pages, scratch_dir)
    assert packages.agg({"records": "sum"}).first()[0] == 500 and packages.count() == 3
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in read_packages(packages, scratch_dir).collect()} == {
        (i, str(i) * 50) for i in range(500)}


def test_package_of_another_tool(spark, scratch_dir):
    """Two archives, one of them not compressed, a gzipped index in two streams and records that no index names."""
    def made_up(kind, name, block, *more):  # records made up for the test
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Target-URI: http://a.example/",
                *more, f"content-length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    page = made_up("response", "1", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello", http, "WARC-Payload-Digest: sha1:AAAA")
    again = made_up("revisit", "2", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:1>")
    file = made_up("resource", "3", b"a\r\n\r\nb", "Content-Type: text/plain")
    info = gzip.compress(made_up("warcinfo", "0", b"software: x"))
    first, second = gzip.compress(page), gzip.compress(again)

    def line(name, at, size):
        return f'example,a)/ 20240101000000 {{"url": "x", "filename": "{name}", "offset": "{at}", "length": {size}}}\n'.encode()

    index = [b"!meta {}\n" + line("one.warc.gz", len(info), len(first)) + line("one.warc.gz", len(info) + len(first), len(second)),
             line("two.warc", 0, len(file)) * 2]
    path = f"{scratch_dir}/other.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/one.warc.gz", info + first + second)
        package.writestr("archive/two.warc", file)
        package.writestr("indexes/index.cdx.gz", b"".join(map(gzip.compress, index)))
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
    got = read_packages(spark.createDataFrame([(path,)], "path string"), scratch_dir).collect()
    assert sorted((r.record_id, r.record_type, r.payload and bytes(r.payload), r.refers_to_record, r.page_id) for r in got) == [
        ("<urn:uuid:1>", "response", b"hello", None, None), ("<urn:uuid:2>", "revisit", None, "<urn:uuid:1>", None),
        ("<urn:uuid:3>", "resource", b"a\r\n\r\nb", None, None)]
    assert {r.payload_digest for r in got} == {hashlib.sha256(b"hello").hexdigest(), hashlib.sha256(b"a\r\n\r\nb").hexdigest(), None}
