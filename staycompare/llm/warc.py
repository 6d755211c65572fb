"""Write web pages as WARC 1.1 archives and read archives back, damaged ones too.

Writing: every page becomes a `response` record that holds an HTTP response. A page
whose payload another page already has becomes a `revisit` record, which refers to
the record with the smallest key and holds the HTTP headers only. Spark's text
writer stores the records, so archives can lie in any store that Spark reaches.

Reading: archives are read as whole files, plain or as gzip members. Each record is
checked: its headers, length, end marker and payload digest. After a failed check the
reader searches for the next version line or gzip member that passes the checks,
goes on from there, and returns the bytes in between as one row of type `gap`. Of a
damaged gzip member the sound records before the damage are returned too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
#: Bytes of a gzip member that are unpacked at a time.
PIECE = 1 << 16
#: Pages in one archive file, which one task reads whole.
FILE_RECORDS = 2_000

RECORDS = (
    "path string, offset long, n_bytes long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary, problem string"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32, as WARC digests are written."""
    digest = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_text(first: Column) -> Column:
    """A whole record without its end marker; `first` is the key of the page that has its payload."""
    key = F.coalesce(F.col("key").cast("string"), F.lit(""))
    revisit = F.coalesce(first != F.col("key"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), key,
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                first.cast("string"), F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"), block,
    )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", least_bytes: int = 0, compression: str = "none") -> None:
    """Write one record per row of `pages` (the key column, url and html) into the new folder `path`.

    Payloads of fewer than `least_bytes` bytes are always stored in full. A NULL html is an
    empty payload, a NULL url an empty one. A page without a key is stored in full.
    `compression="gzip"` makes each file one gzip member.
    """
    keyed = pages.select(F.col(key).alias("key"), "url", F.coalesce("html", F.lit("")).alias("html"))
    thin = keyed.select("key", base32_sha1(F.col("html")).alias("digest"), (F.octet_length("html") >= least_bytes).alias("shared"))
    originals = thin.filter("shared").groupBy("digest").agg(F.min("key").alias("first"))
    revisits = thin.filter("shared").join(originals, "digest").filter("key != first").select("key", "digest", "first").distinct()
    known = f"{path.rstrip('/')}-revisits"  # stored, so that Spark knows how few they are and need not move the pages
    revisits.write.parquet(known)
    full = keyed.withColumn("digest", base32_sha1(F.col("html"))).join(keyed.sparkSession.read.parquet(known), ["key", "digest"], "left")
    full.select(record_text(F.coalesce("first", "key")).alias("value")).write.option("lineSep", END.decode()).option("maxRecordsPerFile", FILE_RECORDS).option("compression", compression).text(path)


def read_headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def read_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record at a place and where it ends; a ValueError says which check failed."""
    line = VERSION_LINE.match(data, at)
    if not line:
        raise ValueError("no version line")
    head = data.find(END, at)
    if head < 0:
        raise ValueError("headers do not end")
    headers = read_headers(data[line.end() : head])
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    if not headers.get("warc-type") or not headers.get("warc-record-id"):
        raise ValueError("no type or record id")
    begin = head + len(END)
    end = begin + int(headers["content-length"])
    if data[end : end + len(END)] != END:
        raise ValueError("wrong length")
    block, kind = data[begin:end], headers.get("warc-type", "")
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        length = read_headers(http).get("content-length", "")
        size = int(length) if kind == "revisit" and length.isdigit() else len(payload)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and kind != "revisit" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError("wrong payload digest")
    return end + len(END), {
        "record_type": kind, "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"), "payload_digest": digest or None, "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }


def salvage_records(data: bytes) -> Iterator[dict]:
    """All sound records of plain archive bytes, and the gaps between them."""
    at = 0
    while at < len(data):
        try:
            end, record = read_record(data, at)
            yield {"offset": at, "n_bytes": end - at} | record
        except ValueError as error:
            end, problem = len(data), str(error)
            for line in VERSION_LINE.finditer(data, at + 1):
                try:
                    read_record(data, line.start())
                except ValueError:
                    continue
                end = line.start()
                break
            yield {"offset": at, "n_bytes": end - at, "record_type": "gap", "problem": problem}
        at = end


def read_member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """Where the gzip member at a place ends, its content and what is wrong with it.

    Of a damaged member the content before the damage is returned; where it ends is then unknown (-1).
    """
    member, content = zlib.decompressobj(31), []
    for begin in range(at, len(data), PIECE):
        piece, before = data[begin : begin + PIECE], member.copy()
        try:
            content.append(member.decompress(piece))
        except zlib.error as error:
            try:
                for byte in piece:
                    content.append(before.decompress(bytes([byte])))
            except zlib.error:
                return -1, b"".join(content), f"damaged gzip member: {error}"
        if member.eof:
            return begin + len(piece) - len(member.unused_data), b"".join(content), None
    return -1, b"".join(content), "gzip member does not end"


def next_member(data: bytes, at: int) -> int:
    """Where the next sound gzip member begins."""
    while (at := data.find(MEMBER, at)) >= 0 and read_member(data, at)[2]:
        at += 1
    return len(data) if at < 0 else at


def salvage(data: bytes) -> Iterator[dict]:
    """Records and gaps of an archive. Offsets count the stored bytes: in a gzip file, those of the member."""
    if MEMBER not in data[: len(MEMBER)] and not (data.find(MEMBER) >= 0 and not VERSION_LINE.search(data)):
        yield from salvage_records(data)
        return
    at = 0
    while at < len(data):
        end, content, problem = read_member(data, at)
        if problem:
            end = next_member(data, at + 1)
        for record in salvage_records(content):
            if not problem or record["record_type"] != "gap":
                yield record | {"offset": at, "n_bytes": end - at}
        if problem:
            yield {"offset": at, "n_bytes": end - at, "record_type": "gap", "problem": problem}
        at = end


def read_files(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    types = {
        "path": pa.string(), "offset": pa.int64(), "n_bytes": pa.int64(), "record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(),
        "target_uri": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(), "problem": pa.string(),
    }
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for record in salvage(content.as_py() or b""):
                if not payloads:
                    record["payload"] = None
                rows.append({"path": path.as_py()} | record)
                if len(rows) == 1_000:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record or gap of all archives in a folder; `payloads=False` checks but does not return them."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda batches: read_files(batches, payloads), RECORDS)


def page_key(record_id: Column) -> Column:
    """The page's key in a record id written by `write_archives`; NULL for other ids."""
    return F.nullif(F.regexp_extract(F.coalesce(record_id, F.lit("")), "^<urn:page:(.*)>$", 1), F.lit(""))
