"""Web archives (WARC 1.1): writing pages, and reading archives back with split records rejoined.

Pages become HTTP responses in chunked transfer framing. A record longer than a segment is
split: the first part keeps the record's type, the others are continuation records that
name it as their origin. A payload that another page already has is not stored again; a revisit
record points to the page that has it. Reading groups continuation records by origin, orders them
by segment number, checks the total length, and decodes the transfer framing.

Archives are written by Spark's text sink with the end of a record as line separator, so they
go wherever Spark can write, and are read as whole files of bounded size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import written

SEGMENT_BYTES, CHUNK_BYTES = 1 << 16, 1 << 13
#: With the length of a segment, this bounds the size of a file.
RECORDS_PER_FILE = 2048
#: Bytes of records that are passed on at a time when reading.
BATCH_BYTES = 8 << 20
CAPTURED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, type string, uri string, refers_to string, payload_digest string, "
    "segment int, origin string, total_length long, block binary"
)


def digest_text(sha1: str) -> str:
    """A hexadecimal SHA-1 in the base32 form that archives use."""
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def base32_sha1(data: Column) -> Column:
    @F.pandas_udf("string")
    def encoded(digests: pd.Series) -> pd.Series:
        return digests.map(digest_text, na_action="ignore")

    return encoded(F.sha1(data))


def chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null if the framing is broken or ends early."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"[0-9A-Fa-f]+", body[at:end])
        if not size:
            return None
        n, at = int(size[0], 16), end + 2
        if n == 0:
            return b"".join(parts)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        parts.append(body[at : at + n])
        at += n + 2
    return None


def http_payload(block: bytes | None) -> bytes | None:
    """The payload of an HTTP response block, without transfer framing; null if it is not complete."""
    head, gap, body = (block or b"").partition(b"\r\n\r\n")
    if not gap:
        return None
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head.replace(b"\r", b"")) else body


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the two line breaks that end it, which the sink adds."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def records(record_id: str, uri: str | None, payload: bytes, sha1: str, refers_to: str | None) -> Iterator[bytes]:
    """The response of a page, in as many segments as it needs, or its revisit of another record."""
    uri = None if uri is None else re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", uri)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    common = [("WARC-Target-URI", uri), ("WARC-Date", CAPTURED), ("WARC-Payload-Digest", f"sha1:{digest_text(sha1)}")]
    kind = ("Content-Type", "application/http; msgtype=response")
    if refers_to is not None:
        revisit = [("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Refers-To", f"<{refers_to}>")]
        yield _record([*revisit, ("WARC-Profile", PROFILE), *common, kind], head)
        return
    block = head + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), *common, kind]
    yield _record([*first, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        yield _record([
            ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{n}>"), ("WARC-Date", CAPTURED),
            ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", n), ("WARC-Segment-Total-Length", total),
        ], part)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as compressed archives into the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest id is stored and the
    others revisit it. A null ``html`` is an empty payload, a null ``url`` is left out. Record ids are
    ``urn:page:<page_id>:<payload digest>:<row>`` with a number for each row, so rows that repeat id and
    payload are stored each. A null id is empty and never revisited.
    """
    # Stored, so that a row has the same number wherever it is named.
    rows = written(pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("row")), "pages")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    held = rows.select("page_id", "url", "row", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    named = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))
    shared = held.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min(named).alias("first"), F.count("*").alias("n"))
    # Only payloads that several pages have; a short table, or else the join shuffles and splits frequent ones.
    shared = written(shared.where("n > 1 and first is not null").select("sha1", "first"), "shared-payloads")

    def record_id(page_id: Column, row: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), "sha1", F.lit(":"), row)

    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    marked = held.join(shared, "sha1", "left").select(
        record_id(F.col("page_id"), F.col("row")).alias("record_id"), "url", "sha1",
        F.when(again, record_id(F.col("first.page_id"), F.col("first.row"))).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out, size = [], 0
            for row in frame.itertuples():
                for record in records(row.record_id, row.url, row.payload or b"", row.sha1, row.refers_to):
                    out.append(record)
                    size += len(record)
                if size >= BATCH_BYTES:
                    yield pd.DataFrame({"record": out})
                    out, size = [], 0
            yield pd.DataFrame({"record": out}, dtype=object)

    lines = marked.mapInPandas(write, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive, as the columns of ``RECORD``."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0 and (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        field = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, at = end + 4, end + 4 + int(field.get("content-length", 0))

        def named(name: str) -> str | None:
            return field[name].strip("<>") if name in field else None

        def number(name: str) -> int | None:
            return int(field[name]) if name in field else None

        yield (
            named("warc-record-id"), named("warc-type"), named("warc-target-uri"), named("warc-refers-to"), named("warc-payload-digest"),
            number("warc-segment-number"), named("warc-segment-origin-id"), number("warc-segment-total-length"), data[start:at],
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, compressed or not, with their blocks as stored."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame.content:
                out, size = [], 0
                for record in parse(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
                    out.append(record)
                    size += len(record[-1])
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(out, columns=names).astype({"segment": "Int32", "total_length": "Int64"})
                        out, size = [], 0
                yield pd.DataFrame(out, columns=names).astype({"segment": "Int32", "total_length": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD)


def join_segments(parts: pd.DataFrame) -> bytes | None:
    """The block of one split record; null if a segment is missing or the length is not as stated."""
    parts = parts.drop_duplicates("segment").sort_values("segment")
    block, total = b"".join(parts.block), parts.total_length.dropna()
    whole = list(parts.segment) == list(range(1, len(parts) + 1)) and len(total) == 1 and total.iloc[0] == len(block)
    return block if whole else None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives in a folder: ``record_id, type, uri, refers_to, payload_digest, payload``.

    Split records are rejoined. ``payload`` is free of transfer framing; it is null for revisits, and for
    records with missing segments, a wrong total length or broken framing.
    """
    found = written(read_records(spark, path), "records")
    names = ["record_id", "type", "uri", "refers_to", "payload_digest"]

    def rejoin(parts: pd.DataFrame) -> pd.DataFrame:
        first = parts[parts.segment == 1].head(1)
        return first[names].assign(block=[join_segments(parts)] * len(first))

    shape = ", ".join(f"{name} string" for name in names) + ", block binary"
    split = found.where("segment is not null").groupBy(F.coalesce("origin", "record_id")).applyInPandas(rejoin, shape)

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series) -> pd.Series:
        return blocks.map(http_payload)

    whole = found.where("segment is null").select(*names, "block").union(split)
    return whole.select(*names, F.when(F.col("type") != "revisit", payload("block")).alias("payload"))
