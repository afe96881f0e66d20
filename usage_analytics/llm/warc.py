"""WARC archives of web pages in which repeated payloads become revisit records.

Headers alone, without payloads, are grouped by payload digest to find the response that
stays for each repeated payload, and joined back to turn the other captures into revisit
records. A bitmap of the repeated digests, of fixed size, then tells nearly all other pages
apart: they are written straight from the scan. Archives get fresh headers and are written as
gzip files by Spark's own writer, so they land in any folder Spark can reach, and are read back
as a stream of records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored, text_of

#: A WARC record ends with two line breaks; Spark's text writer puts them after each row.
RECORD_END = "\r\n\r\n"
#: 64-bit words of the bitmap of repeated digests; it is broadcast and has one row for each word at most.
BITMAP_WORDS = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _bit(digest: str) -> tuple[Column, Column]:
    """Word and bit of a digest in the bitmap."""
    bit = F.pmod(F.xxhash64(digest), F.lit(64 * BITMAP_WORDS))
    return F.floor(bit / 64).alias("word"), F.pmod(bit, F.lit(64)).cast("int")


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, payload, payload_bytes, payload_digest and refers_to (null for responses).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the largest page_id is the
    response and the others refer to it; their payload is null. Null payloads count as empty, and
    pages without an id are always responses.
    """
    captures = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), text_of("html").alias("payload")
    ).withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")})
    headers = captures.drop("payload").where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("captures")).where("captures > 1")
    originals = stored(originals.drop("captures"), "repeated-payloads")
    revisits = headers.join(originals, "payload_digest").where("page_id != refers_to")

    word, bit = _bit("payload_digest")
    bitmap = originals.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    looked_up = captures.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    looked_up = looked_up.withColumn("repeated", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits")
    # Digest and id together spread the captures of one payload over all tasks.
    rest = looked_up.where("repeated").join(revisits.select("payload_digest", "page_id"), ["payload_digest", "page_id"], "left_anti")
    responses = looked_up.where("NOT repeated").unionByName(rest).drop("repeated").withColumn("refers_to", F.lit(None).cast("bigint"))
    return responses.unionByName(revisits.withColumn("payload", F.lit(None).cast("string")))


def _lines(*lines: Column) -> Column:
    """Header lines, leaving out null ones."""
    return F.concat_ws("\r\n", *lines)


def _record(date: str) -> Column:
    """The whole record of a page as text: WARC header, HTTP header and, for responses, the payload."""
    revisit = F.col("refers_to").isNotNull()
    page_uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    http = _lines(
        F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), "payload_bytes"), F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    header = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page_uri("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page_uri("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(header, http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into gzip archives in the new folder ``path``, all stamped with ``date``."""
    records = resolve_revisits(pages, least_bytes).select(_record(date).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _fields(header: bytes) -> dict[bytes, bytes]:
    return dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:] if b": " in line)


def _page(uri: bytes | None) -> int | None:
    number = (uri or b"none>").rsplit(b":", 1)[-1].rstrip(b">")
    return None if number == b"none" else int(number)


def _parse(buffer: bytearray) -> Iterator[tuple]:
    """Take the complete records off the front of ``buffer``."""
    end_mark, at = RECORD_END.encode(), 0
    while True:
        while buffer[at : at + 2] == b"\r\n":
            at += 2
        if not b"WARC/".startswith(buffer[at : at + 5]):
            raise ValueError("an archive is damaged: a record doesn't end where its header says")
        head = buffer.find(end_mark, at)
        if head < 0:
            break
        fields = _fields(bytes(buffer[at:head]))
        start = head + len(end_mark)
        stop = start + int(fields[b"Content-Length"])
        if stop > len(buffer):
            break
        http_end = buffer.find(end_mark, start) + len(end_mark)
        kind = fields[b"WARC-Type"].decode()
        if kind == "response":
            payload = buffer[http_end:stop]
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            if fields[b"WARC-Payload-Digest"] != f"sha1:{digest}".encode():
                raise ValueError(f"an archive is damaged: {fields[b'WARC-Record-ID'].decode()} doesn't match its digest")
        else:
            size = int(_fields(bytes(buffer[start:http_end]))[b"Content-Length"])
            digest = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
        url = fields.get(b"WARC-Target-URI")
        yield _page(fields[b"WARC-Record-ID"]), url and url.decode(), kind, _page(fields.get(b"WARC-Refers-To")), size, digest
        at = stop
    del buffer[:at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the stretches between double line breaks back together and cut them by Content-Length."""
    buffer, end_mark = bytearray(), RECORD_END.encode()
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = [column.split()[0] for column in RECORD.split(", ")]
    for batch in batches:
        found = []
        for stretch in batch.column(0):
            buffer += stretch.as_buffer()
            buffer += end_mark
            if len(buffer) >= 1 << 20:
                found += _parse(buffer)
        found += _parse(buffer)
        columns = zip(*found, strict=True) if found else [()] * len(types)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
    if buffer.strip(b"\r\n"):
        raise ValueError("an archive is damaged: its last record is cut short")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Size and digest of a response are taken from its stored payload, those of a revisit from
    its headers. The job fails at a record that is cut short or doesn't match its digest.
    """
    stretches = spark.read.option("lineSep", RECORD_END).text(path)
    return stretches.select(F.col("value").cast("binary")).mapInArrow(_read, RECORD)
