"""Web captures in WARC files: pages written as archives, and captures put together from the records of archives."""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are stored each time, as a reference would save little.
LEAST_REVISIT = 1000

_END = "\r\n\r\n"
#: Archives are read in pieces between these bytes, which stand between two records but can also stand in a page.
_BETWEEN = f"{_END}WARC/1."
_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
#: Bytes of records that a task returns at once.
_BATCH = 16_000_000

_RECORD = pa.schema([
    *[(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date")], ("fields", pa.map_(pa.string(), pa.string())),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_RECORD_COLUMNS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
                   "fields map<string, string>, payload_digest string, payload_bytes long, payload binary")


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(page_id.cast("string"), F.lit("none")), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(named: dict[str, Column], block: Column) -> Column:
    """A record without the empty lines after it; named fields that are null are left out."""
    named = {**named, "Content-Length": F.octet_length(block).cast("string")}
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]), F.lit(_END), block)


def write_archive(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Writes every row of ``pages`` (``page_id``, ``url``, ``html``) as a capture into new compressed WARC files under ``path``.

    A capture is a request, a response and a metadata record; the first and last name the response as the record they are
    concurrent to. Of the rows with equal html of ``LEAST_REVISIT`` bytes or more, only that with the largest ``page_id`` is
    a response with its payload; the others revisit it. Null html is an empty payload, a null url is left out, and a null ``page_id`` is the
    smallest. Rows that repeat both ``page_id`` and html have the same record ids. ``date`` is the time of the captures, by
    default now. An existing path is an error.
    """
    date = F.lit(date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    digest, large = F.sha1(F.col("html").cast("binary")), F.octet_length("html") >= LEAST_REVISIT
    rows = rows.select("*", digest.alias("digest"), large.alias("large"))
    repeated = rows.where("large").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    # Small payloads match nothing; keys of their own spread them over the tasks.
    rows = rows.withColumn("key", F.when(F.col("large"), F.col("digest")).otherwise(F.concat_ws("-", F.lit("small"), F.hash("page_id", "url"))))
    rows = rows.join(repeated.select(F.col("digest").alias("key"), "original"), "key", "left")

    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    response_id = _record_id("response", F.col("page_id"), F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(_END))
    request = F.concat(F.lit("GET "), F.coalesce(F.try_parse_url("url", F.lit("FILE")), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
                       F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")), F.lit(_END))
    about = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                        F.when(revisit, F.concat(F.lit("refers-to-page-id: "), F.col("original").cast("string"))))
    own = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    records = F.array(
        _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("page_id"), F.col("digest")), "WARC-Concurrent-To": response_id,
                 **own, "Content-Type": F.lit("application/http;msgtype=request")}, request),
        _record({"WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), "WARC-Record-ID": response_id, **own,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                 "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("original"), F.col("digest"))),
                 "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 "Content-Type": F.lit("application/http;msgtype=response")}, F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))),
        _record({"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("page_id"), F.col("digest")), "WARC-Concurrent-To": response_id,
                 **own, "Content-Type": F.lit("application/warc-fields")}, about))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def split_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of every record, from (file, piece) in the order of the files, which were cut at ``_BETWEEN``.

    A record's own length says where it ends, so a page that holds these bytes stays whole. A record cut short by the end
    of its file is returned as far as it goes.
    """
    for _, file in groupby(pieces, itemgetter(0)):
        waiting, size, needed = [], 0, 1
        for number, (_, piece) in enumerate(file):
            waiting.append(_BETWEEN.encode() + piece if number else piece)
            size += len(waiting[-1])
            while size >= needed:
                header, _, rest = b"".join(waiting).lstrip(b"\r\n").partition(_END.encode())
                length = int(found[1]) if (found := _LENGTH.search(header)) else 0
                if len(rest) < length:
                    waiting, needed = [header, _END.encode(), rest], len(header) + len(_END) + length
                    size = sum(map(len, waiting))
                    break
                if header:
                    yield header, rest[:length]
                waiting, size, needed = [rest[length:]], len(rest) - length, len(_END) + 1
        if needed > len(_END) + 1:
            header, _, rest = b"".join(waiting).partition(_END.encode())
            yield header, rest


def _fields(lines: bytes) -> dict[str, str]:
    """The ``name: value`` lines of a header, by small name; the last of equal names counts."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _sha1(labelled: str | None) -> str | None:
    """The hex form of a digest such as ``sha1:...``, which archives give in base 16 or 32."""
    value = (labelled or "").partition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC files under ``path``.

    ``fields`` are the HTTP header fields, or those of a metadata record, by small name. ``payload`` is what follows an HTTP header, or the
    whole block of other records. ``payload_digest`` (SHA-1, hex) and ``payload_bytes`` are those of the payload; for a revisit, which has
    none, those that its header states. Each file is read as a stream in one task.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file, piece.as_py()) for batch in batches for file, piece in zip(batch.column(0).to_pylist(), batch.column(1)))
        rows, size = [], 0
        for header, block in split_records(pieces):
            named = _fields(header)
            is_http = named.get("content-type", "").startswith("application/http")
            http, _, payload = block.partition(_END.encode()) if is_http else (block, b"", block)
            fields = _fields(http) if is_http or named.get("warc-type") == "metadata" else {}
            revisit = named.get("warc-type") == "revisit"
            stated = fields.get("content-length", "")
            rows.append({
                "record_id": named.get("warc-record-id"), "type": named.get("warc-type"), "concurrent_to": named.get("warc-concurrent-to"),
                "refers_to": named.get("warc-refers-to"), "target_uri": named.get("warc-target-uri"), "date": named.get("warc-date"), "fields": list(fields.items()),
                "payload_digest": _sha1(named.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
                "payload_bytes": len(payload) if not revisit else int(stated) if stated.isdecimal() else None, "payload": None if revisit else payload})
            size += len(block)
            if size >= _BATCH or len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    pieces = spark.read.option("lineSep", _BETWEEN).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(parse, _RECORD_COLUMNS)


def captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row for each capture in the archives under ``path``: ``response``, ``request`` and ``metadata``.

    The records of a capture name one of them, mostly the response, as the record they are concurrent to. Every response or revisit gives
    a row; what has no such partner is null. If a capture has several requests or metadata records, that with the greatest id counts.
    """
    records = read_records(spark, path).withColumn("capture", F.coalesce("concurrent_to", "record_id"))

    def partner(kind: str) -> Column:
        this = F.col("type") == kind
        return F.max_by(F.when(this, F.struct("record_id", "fields")), F.when(this, F.col("record_id"))).alias(kind)

    partners = records.where(F.col("type").isin("request", "metadata")).groupBy("capture").agg(partner("request"), partner("metadata"))
    response = F.struct("record_id", "type", "refers_to", "date", "fields", "payload_digest", "payload_bytes", "payload").alias("response")
    responses = records.where(F.col("type").isin("response", "revisit")).select("capture", "target_uri", response)
    return responses.join(partners, "capture", "left").select("target_uri", "response", "request", "metadata")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of archives that ``write_archive`` made: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page whose response a revisit stands for."""
    about = F.col("metadata.fields")
    return captures(spark, path).select(
        about["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        about["refers-to-page-id"].cast("long").alias("refers_to"))
