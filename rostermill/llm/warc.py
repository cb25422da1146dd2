"""Web archives: write pages as WARC records, give every record its own gzip member, and
read records back through a sidecar offset index.

Spark writes an archive as one gzip stream per file, which can only be read from its
start.  ``normalize_archives`` inflates such a stream once, rewrites every record as a member
of its own and notes where each member lies, so that single records can be fetched.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import stored
from rostermill.sources.tables import read_table, work_dir

CHUNK = 1 << 20
DIGITS_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
LETTERS_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX_SUFFIX = ".idx"
PAGE_ID = "<urn:page:"
# The standard's name for revisits of a page with an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of bytes or text as upper-case base32, 40 bits at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS_32, LETTERS_32)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC record per page to gzip files under ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is
    written in full as a response; the others become revisit records that refer to it and keep
    only the headers.  Null payloads are empty ones.  Pages without an id refer to others but
    are never referred to; if all copies lack an id, or share the largest one, they are responses.
    Their records are named by random ids.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"),
                        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s+", "%20").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    originals = stored(rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                       .agg(F.max("id").alias("original"), F.count("*").alias("n"))
                       .filter("n > 1 AND original IS NOT NULL").select("digest", "original"), "warc-originals")
    size = F.octet_length("payload")
    again = F.coalesce(~F.col("id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
                       & (size >= min_bytes), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    body = F.concat(http, F.when(again, "").otherwise(F.col("payload")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(key: Column) -> Column:
        return F.concat(F.lit(PAGE_ID), key.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        header("WARC-Record-ID", F.coalesce(page(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Refers-To", F.when(again, page(F.col("original")))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("body").cast("string"), F.lit("\r\n\r\n"), F.col("body"), F.lit("\r\n"))
    # A record ends with two line ends; the writer adds the second one.
    rows.join(originals, "digest", "left").withColumn("body", body).select(record.alias("value")) \
        .write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _headers(stream) -> dict[str, str]:
    """Header lines up to the blank line; empty at the end of the stream."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(": ")
        found[name.lower()] = value
    return found


def split_members(source, target, level: int = 6) -> Iterator[tuple[int, int]]:
    """Copy a gzip stream of records, each as its own member; yields offset and length.

    Contents pass through in chunks, so neither a file nor a record is ever held whole.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as records:
        while first := records.readline():
            head = [first]
            while head[-1].strip():
                head.append(records.readline())
            left = 4 + int(next(h for h in head if h.lower().startswith(b"content-length:")).split(b":")[1])
            packer = zlib.compressobj(level, wbits=31)
            length = target.write(packed) if (packed := packer.compress(b"".join(head))) else 0
            while left:
                part = records.read(min(left, CHUNK))
                if not part:
                    raise EOFError("the archive ends inside a record")
                left -= len(part)
                length += target.write(packed) if (packed := packer.compress(part)) else 0
            length += target.write(packer.flush())
            yield offset, length
            offset += length


def _normalize(folder: str, level: int):
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, source = _open(path)
                name = re.sub(r"(\.txt|\.warc)?\.gz$", "", path.rsplit("/", 1)[1]) + ".warc.gz"
                target = f"{_open(folder)[1]}/{name}"
                # A repeated task writes under a new name and then replaces the same file.
                draft = f"{target}.{uuid.uuid4().hex}"
                with store.open_input_stream(source, compression=None) as read, \
                        store.open_output_stream(draft, compression=None) as write:
                    places = list(split_members(read, write, level))
                store.move(draft, target)
                with store.open_output_stream(draft + INDEX_SUFFIX, compression=None) as write:
                    write.write("".join(f"{offset}\t{length}\n" for offset, length in places).encode())
                store.move(draft + INDEX_SUFFIX, target + INDEX_SUFFIX)
                yield pd.DataFrame({"archive": [name], "records": [len(places)],
                                    "bytes": [sum(length for _, length in places)]})
    return rewrite


def normalize_archives(spark: SparkSession, source: str, folder: str, level: int = 6) -> DataFrame:
    """Rewrite every gzip archive of ``source`` into ``folder`` with one member per record.

    Beside each archive lies an index file with a line of offset and length per record.
    Returns archive, records and bytes.  Both folders must be visible to all executors.
    """
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return stored(files.mapInPandas(_normalize(folder, level), "archive string, records long, bytes long"), "archives")


def _page(value: str | None) -> int | None:
    return int(value[len(PAGE_ID):-1]) if value and value.startswith(PAGE_ID) else None


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for index in batch["path"]:
            store, path = _open(index)
            with store.open_input_stream(path, compression=None) as lines:
                places = [tuple(map(int, line.split())) for line in lines.read().splitlines()]
            with store.open_input_file(path.removesuffix(INDEX_SUFFIX)) as archive:
                for at in range(0, len(places), 100):
                    rows = [_record(archive.read_at(length, offset)) for offset, length in places[at:at + 100]]
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]) \
                        .astype({"record_id": "Int64", "refers_to": "Int64"})


def _record(member: bytes) -> tuple:
    import io
    stream = io.BytesIO(zlib.decompress(member, wbits=31))
    head = _headers(stream)
    http = _headers(stream)
    payload = stream.read()[:-4]
    return (_page(head.get("warc-record-id")), head["warc-type"], _page(head.get("warc-refers-to")),
            head["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of normalized archives, each fetched by its offset.

    ``payload`` is empty for revisits; their digest and size are those of the full payload.
    """
    indexes = spark.read.format("binaryFile").option("pathGlobFilter", f"*{INDEX_SUFFIX}").load(folder)
    return indexes.select("path").mapInPandas(_fetch, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, normalize them and read them back: one row per page."""
    place = work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), f"{place}/streams")
    normalize_archives(spark, f"{place}/streams", f"{place}/members")
    full = F.col("record_type") == "response"
    return read_archives(spark, f"{place}/members").select(
        F.col("record_id").alias("page_id"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, sha1_base32(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
