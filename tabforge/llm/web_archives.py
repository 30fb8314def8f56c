"""Web archives packaged in ZIP files, written and read in ranges by Spark tasks.

A package holds WARC files under ``archive/``, whose records are compressed one
by one, and under ``indexes/`` CDXJ lines with the position of each record.  All
members are stored, not compressed again, so a record lies in the package as it
is.  The reader finds the members through the package's central directory, ZIP64
or not, deals the indexed records out in ranges of a few megabytes and reads
those ranges straight from the package; nothing is extracted.  Packages of other
tools can be read too, with several archives and indexes, gzipped or plain.

Packages are opened through Arrow's file systems, so a folder may be local,
HDFS or an object store, as long as every executor reaches it.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from array import array
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table
from tabforge.workspace import run_folder, ship_package, spread, written

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = "data.warc.gz", "index.cdxj"  # what a package written here calls them
PACKAGE_BYTES = 256_000_000
RANGE_BYTES = 4_000_000
LEAST_REVISITED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def escaped(url: str) -> str:
    """``url`` without characters that would end a header line or an index field."""
    return quote(url, safe=":/?#[]@!$&()*+,;=%~'")


def index_line(url: str | None, date: str, at: int, size: int) -> str:
    """CDXJ line of a record: sort key (host read from its end, then path), time and position."""
    host, slash, path = escaped(url or "").partition("://")[2].partition("/")
    key = f"{','.join(reversed(host.lower().split('.')))}){slash}{path}"
    fields = {"url": escaped(url or ""), "filename": ARCHIVE, "offset": str(at), "length": str(size)}
    return f"{key} {''.join(c for c in date if c.isdigit())} {json.dumps(fields)}\n"


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One compressed WARC record: the payload, or with ``first`` a revisit of that page's record."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {escaped(url)}")
    if first is None:
        block += payload
    else:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _page(name: str | None) -> int | None:
    """The page id in a record id written here; null for other ids."""
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdecimal() else None


def parse_record(data: bytes) -> dict:
    """What a decompressed record says, as a row of ``read_packages``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    payload, length = rest[:int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    kind, said = fields["warc-type"], fields.get("warc-payload-digest", "")
    digest = said.removeprefix("sha256:") if said.startswith("sha256:") else None
    if kind != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        digest, length = found, len(payload)
    name, first = fields["warc-record-id"], fields.get("warc-refers-to")
    return {"page_id": _page(name), "url": fields.get("warc-target-uri"), "payload": None if kind == "revisit" else payload,
            "payload_bytes": length, "payload_digest": digest, "record_type": kind, "refers_to": _page(first),
            "record_id": name, "refers_to_record": first}


def members(file) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member of the ZIP package in the open ``file``."""
    size = file.size()
    tail_at = max(0, size - 22 - 65535)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):  # the true values are in the ZIP64 end record
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 32)
    directory = file.read_at(length, start)
    found, at = {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of just those fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        at += 46 + name_size + extra_size + note_size
        if method == 0:
            found[name] = (header, packed)
    return found


def member_start(file, header: int) -> int:
    """Where the data of the member with this local header begins."""
    return header + 30 + sum(struct.unpack_from("<HH", file.read_at(30, header), 26))


def index_lines(file, start: int, size: int) -> Iterator[bytes]:
    """Lines of the index at ``start``, gzipped or not, read in pieces."""
    packed, unpack, rest = file.read_at(2, start) == b"\x1f\x8b", None, b""
    for at in range(start, start + size, RANGE_BYTES):
        data = file.read_at(min(RANGE_BYTES, start + size - at), at)
        while data:
            if packed:  # any number of gzip streams, one after the other
                unpack = zlib.decompressobj(31) if unpack is None or unpack.eof else unpack
                text = unpack.decompress(data)
                data = unpack.unused_data
            else:
                text, data = data, b""
            *lines, rest = (rest + text).split(b"\n")
            yield from lines
    yield rest


def record_places(file) -> np.ndarray:
    """Start and size, in the open package, of every record that its indexes name, in order and once."""
    found = members(file)
    archives = {name: member_start(file, header) for name, (header, _) in found.items() if name.startswith(ARCHIVES)}
    indexes = [place for name, place in found.items()
               if name.startswith(INDEXES) and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))]
    if not archives or not indexes:
        raise ValueError("the package has no stored archive or no stored CDXJ index")
    starts, sizes = array("q"), array("q")
    for header, size in indexes:
        for line in index_lines(file, member_start(file, header), size):
            fields = line[line.find(b"{"):] if b"{" in line and not line.startswith(b"!") else None
            if fields:
                place = json.loads(fields)
                starts.append(archives[ARCHIVES + place["filename"].removeprefix(ARCHIVES)] + int(place["offset"]))
                sizes.append(int(place["length"]))
    return np.unique(np.stack([np.array(starts, np.int64), np.array(sizes, np.int64)], 1), axis=0)


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least: int = LEAST_REVISITED, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into ZIP packages in ``folder``; returns ``(path, records)``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is written in full and the others as revisits of it.  ``folder``
    must be reachable from all executors.  A task that is repeated writes new
    packages; only those in the result count.

    A null payload is empty.  Rows that repeat both id and payload are written
    alike.  Rows with a null id are written in full unless a page with an id has
    the same payload.  ``date`` is the records' date.  Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    digests = rows.filter(F.octet_length("html") >= least).select("id", F.sha2("html", 256).alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1 and first is not null").drop("n"))
    again = (digests.join(firsts, "digest").filter("not id <=> first").select(F.coalesce("id", F.lit(-1)).alias("again"),
                                                                              "digest", "first").distinct())
    dealt = rows.join(again, (F.coalesce("id", F.lit(-1)) == F.col("again")) & (F.sha2("html", 256) == F.col("digest")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("id", "url", "html", "first"))))
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVES + ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        page, url, text, first = row
                        data = record(page, url, text.encode(), first, date)
                        archive.write(data)
                        index.append(index_line(url, date, at, len(data)))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEXES + INDEX, "".join(sorted(index)))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    return written(dealt.select("id", "url", "html", "first").mapInArrow(run, "path string, records long"), "web-archives")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Read all records of the ZIP packages named by ``path``, on the file system of ``folder``.

    Returns ``(page_id, url, payload, payload_bytes, payload_digest, record_type,
    refers_to, record_id, refers_to_record)``, a row per record that an index names.
    ``payload`` is null for revisits, whose length and SHA-256 are those that the
    record states, if it does.  ``page_id`` and ``refers_to`` are null in
    packages of other tools.  A package without a stored archive or index, or with a
    payload that is not the one its SHA-256 names, fails the read.
    """
    ship_package(packages.sparkSession)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_file(path) as file:
                    places = record_places(file)
                starts, sizes, end = [], [], None
                for at, length in places.tolist():
                    if at != end or at + length - starts[-1] > RANGE_BYTES:
                        starts.append(at)
                        sizes.append([])
                    sizes[-1].append(length)
                    end = at + length
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.list_(pa.int64()))], ["path", "start", "sizes"])

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("record_id", pa.string()), ("refers_to_record", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(part["path"]) as file:
                    data = memoryview(file.read_at(sum(part["sizes"]), part["start"]))
                rows, held = [], 0
                for size in part["sizes"]:
                    one = bytes(data[:size])
                    rows.append(parse_record(zlib.decompress(one, 31) if one.startswith(b"\x1f\x8b") else one))
                    data = data[size:]
                    held += len(rows[-1]["payload"] or b"")
                    if held > 4 * RANGE_BYTES or not data:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, held = [], 0

    return (spread(packages.select("path").mapInArrow(ranges, "path string, start long, sizes array<long>"), "path", "start")
            .mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, record_id string, refers_to_record string"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list the records that the archives hold."""
    folder = run_folder(spark, "packages")
    records = read_packages(write_packages(read_table(spark, data_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
