"""Web pages in WARC archives, found again through a two-level capture index.

Archives are written by Spark's text writer: a record is one string, and the
blank line that ends every WARC record is the writer's line separator.  Of
pages with the same payload only one is stored; the others are ``revisit``
records that name it.

The index sorts captures by their URL with the host reversed, packs them in
compressed blocks and keeps a sparse directory of each block's first key.  A
lookup searches the directory, then the blocks that may hold the key, which is
one unless captures repeat, and reads only the record's own range of the archive.
Archives are indexed by reading them piece by piece, so URLs may be of any length
and no task holds a whole archive.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha1
from itertools import batched, chain
from math import ceil

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reportlens.session import run_dir, write_table

END = "\r\n\r\n"
#: What a revisit record has in common with the one it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_A_FILE = 2_000
READ_BYTES = 1 << 20
BLOCK_LINES = 3_000
MAX_BLOCKS = 50_000
RECORD = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


@F.pandas_udf(StringType())
def _base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda digest: b32encode(bytes.fromhex(digest)).decode())


def url_key(url: Column, page_id: Column) -> Column:
    """The sort key of a capture: reversed host labels, the rest of the URL, the page's id."""
    host = F.lower(F.regexp_extract(url, r"(?s)^[^:/]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^[^:/]*://[^/?#]*", "")
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(labels, F.lit(")"), rest, F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")))


def _clean(url: Column) -> Column:
    """A URL that fits in a header line; null becomes empty."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "%0A")


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Writes one WARC record per row of ``page_id``, ``url`` and ``html`` to files at ``path``.

    The payload is the html in UTF-8, empty for null.  Of rows with equal
    payloads the one with the largest ``page_id`` holds it.  The table has no
    capture times, so all records carry ``date``.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select(
        "page_id",
        _clean(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    repeated = (
        pages.select("page_id", F.sha1(payload.cast("binary")).alias("stored_digest"))
        .groupBy("stored_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )
    stored = write_table(repeated, f"{run_dir(pages.sparkSession, 'warc')}/repeated")
    joined = sized.join(stored, F.col("digest") == F.col("stored_digest"), "left")
    revisit = F.coalesce(F.col("stored") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        _base32(F.col("digest")),
        F.when(
            revisit,
            F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), "stored", F.lit(">")),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END),
    )
    records = joined.select(F.concat(header, block).alias("value"))
    writer = records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_A_FILE)
    writer.text(path)


def _header(record: bytes) -> tuple[dict[str, str], int]:
    """The named fields at the start of a record, and where its block begins."""
    end = record.index(b"\r\n\r\n") + 4
    lines = record[: end - 4].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end


def _page(name: str | None) -> int | None:
    """The page id in a record name such as ``<urn:page:12>``."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_record(record: bytes) -> tuple:
    """The fields of RECORD from the bytes of one WARC record.

    The digest and size of a stored payload are taken from the payload itself,
    those of a revisit from its headers.
    """
    fields, start = _header(record)
    http, body = _header(record[start:])
    kind, size = fields["WARC-Type"], int(http["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        payload = record[start + body : start + int(fields["Content-Length"])]
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    return _page(fields["WARC-Record-ID"]), size, digest, kind, _page(fields.get("WARC-Refers-To"))


@contextmanager
def _opened(file: str) -> Iterator[NativeFile]:
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", file))
    with store.open_input_file(name) as archive:
        yield archive


def _records(archive: NativeFile) -> Iterator[tuple[dict[str, str], int, int]]:
    """Named fields, start and length of each record; reads on until a header is whole, however long."""
    at, start, held, size = 0, 0, b"", archive.size()
    while at < size:
        wanted = READ_BYTES
        while held.find(b"\r\n\r\n", at - start) < 0:
            if start == at and len(held) == size - at:
                raise ValueError(f"no record at byte {at}")
            start, held, wanted = at, archive.read_at(min(wanted, size - at), at), 2 * wanted
        end = held.index(b"\r\n\r\n", at - start) + 4
        fields, header = _header(held[at - start : end])
        length = header + int(fields["Content-Length"])
        yield fields, at, length
        at += length + len(END)


def _captures(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["url", "page_id", "file", "start", "length"]
    for path in chain.from_iterable(batch["path"] for batch in files):
        with _opened(path) as archive:
            found = (
                (fields["WARC-Target-URI"], _page(fields["WARC-Record-ID"]), path, start, length)
                for fields, start, length in _records(archive)
            )
            for rows in batched(found, BLOCK_LINES):
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})


def _packed(batches: Iterator[pd.DataFrame], lines: int) -> Iterator[pd.DataFrame]:
    names = ["key", "file", "start", "length"]
    captures = chain.from_iterable(zip(*(batch[name].tolist() for name in names)) for batch in batches)
    for block in batched(captures, lines):
        text = json.dumps(list(zip(*block)))
        yield pd.DataFrame({"first": [block[0][0]], "block": [zlib.compress(text.encode())]})


def index_archives(spark: SparkSession, archives: str, path: str) -> DataFrame:
    """Writes the capture index of all archives below ``archives``: ``first`` key and packed ``block``.

    Blocks grow with the archives, so that the directory of first keys keeps
    to about MAX_BLOCKS entries.
    """
    files = spark.read.format("binaryFile").load(archives).select("path")
    captures = write_table(
        files.mapInPandas(_captures, "url string, page_id long, file string, start long, length long"),
        f"{path}/captures",
    )
    lines = max(BLOCK_LINES, ceil(captures.count() / MAX_BLOCKS))
    keyed = captures.select(url_key(F.col("url"), F.col("page_id")).alias("key"), "file", "start", "length")
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key")
    blocks = ordered.mapInPandas(lambda rows: _packed(rows, lines), "first string, block binary")
    return write_table(blocks, f"{path}/blocks")


def _ranges(file: str, ranges: pd.DataFrame) -> Iterator[bytes]:
    with _opened(file) as archive:
        for start, length in zip(ranges["start"], ranges["length"]):
            yield archive.read_at(int(length), int(start))


def _fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    for batch in batches:
        for file, ranges in batch.groupby("file", sort=False):
            yield pd.DataFrame(map(read_record, _ranges(file, ranges)), columns=names).astype(
                {"page_id": "Int64", "refers_to": "Int64"}
            )


def look_up(pages: DataFrame, index: DataFrame) -> DataFrame:
    """The records of the given pages, read by range from the archives; pages not archived give none.

    ``pages`` has ``page_id`` and ``url``.  A repeated page is looked up once
    and gives every record under its key.
    """
    firsts = sorted({row["first"].encode() for row in index.select("first").collect()})

    def places_of(key: str) -> list[int]:
        """The blocks that begin with ``key``, numbered by their first key, and the one before them."""
        last = bisect_right(firsts, key.encode()) - 1
        return [n for n in (last - 1, last) if n >= 0 and (n == last or firsts[last] == key.encode())]

    numbers = F.udf(places_of, "array<int>")
    number = F.udf(lambda first: bisect_left(firsts, first.encode()), "int")
    wanted = pages.select(url_key(_clean(F.col("url")), F.col("page_id")).alias("key")).distinct()

    def find(keys: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for packed in blocks["block"]:
            known, *places = json.loads(zlib.decompress(packed))
            order = [key.encode() for key in known]
            for key in map(str.encode, keys["key"]):
                for at in range(bisect_left(order, key), bisect_right(order, key)):
                    found.append([place[at] for place in places])
        return pd.DataFrame(found, columns=["file", "start", "length"])

    places = (
        wanted.withColumn("number", F.explode(numbers("key")))
        .groupBy("number")
        .cogroup(index.withColumn("number", number("first")).groupBy("number"))
        .applyInPandas(find, "file string, start long, length long")
    )
    by_file = places.repartition("file").sortWithinPartitions("file", "start")
    return by_file.mapInPandas(_fetched, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all ``pages`` and reads every record back through the index."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    written = run_dir(spark, "warc")
    write_archives(pages, f"{written}/archives")
    index = index_archives(spark, f"{written}/archives", f"{written}/index")
    return look_up(pages, index)
