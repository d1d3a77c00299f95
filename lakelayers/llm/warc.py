"""Web archives: writing WARC 1.1, and reading 1.0 and 1.1 with segments put together.

Archives are gzip files written and read by Spark's own text source, with WARC's
separators as line separators, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

_VERSION = b"WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 14
_FIELDS = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Date": "date",
    "WARC-Target-URI": "target_uri",
    "WARC-Refers-To": "refers_to",
    "WARC-Profile": "profile",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Segment-Origin-ID": "origin_id",
    "WARC-Segment-Number": "segment",
    "WARC-Segment-Total-Length": "total_length",
    "Content-Type": "content_type",
    "Content-Length": "length",
}
_NUMBERS = ("segment", "total_length", "length")
_RECORD = ", ".join(f"{c} {'long' if c in _NUMBERS else 'string'}" for c in _FIELDS.values()) + ", block binary"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(block: bytes, **fields: str | int | None) -> bytes:
    fields["length"] = len(block)
    if fields["record_type"] != "continuation":
        fields["content_type"] = "application/http; msgtype=response"
    named = {header: fields.get(column) for header, column in _FIELDS.items()}
    return _VERSION + b"1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None).encode() + b"\r\n" + block


def response_records(record_id: str, uri: str | None, payload: bytes, segment_bytes: int, date: str) -> list[bytes]:
    """An HTTP response in chunked framing, cut into segments when longer than `segment_bytes`."""
    frames = [b"%x\r\n%s\r\n" % (len(c), c) for c in (payload[i : i + _CHUNK] for i in range(0, len(payload), _CHUNK))]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + b"".join(frames) + b"0\r\n\r\n"
    same = {"target_uri": uri, "date": date, "payload_digest": f"sha1:{payload_digest(payload)}"}
    if len(block) <= segment_bytes:
        return [_record(block, record_id=record_id, record_type="response", **same)]
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    first = _record(parts[0], record_id=record_id, record_type="response", segment=1, **same)
    rest = [
        _record(p, record_id=f"{record_id[:-1]}:{n}>", record_type="continuation", date=date, target_uri=uri, origin_id=record_id, segment=n,
                total_length=len(block) if n == len(parts) else None)
        for n, p in enumerate(parts[1:], 2)
    ]
    return [first, *rest]


def revisit_record(record_id: str, uri: str | None, payload: bytes, refers_to: str, date: str) -> bytes:
    """A record that points to an equal payload and keeps its length in the HTTP header."""
    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return _record(
        head, record_id=record_id, record_type="revisit", date=date, profile=_PROFILE, target_uri=uri, refers_to=refers_to,
        payload_digest=f"sha1:{payload_digest(payload)}",
    )


def write_archive(pages: DataFrame, path: str, segment_bytes: int = 1 << 20, min_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write one record (or its segments) per page with the columns record_id, order, uri and payload.

    Of equal payloads of at least `min_revisit_bytes` the page with the smallest
    `order` is stored as a response; the others become revisits of it. Record ids
    have the form `<...>` and must be unique. A null payload is empty, a null
    uri leaves out its header. `date` (`2026-03-01T12:00:00Z`) is stated as the
    date of every record; without it, the time of writing.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("record_id", "order", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= min_revisit_bytes)
    first = large.groupBy("digest").agg(F.min(F.struct("order", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = store(first.where("n > 1").select("digest", F.col("first.record_id").alias("response_id")), "repeated-payloads")
    joined = pages.join(repeated, "digest", "left").withColumn("response_id", F.when(F.length("payload") >= min_revisit_bytes, F.col("response_id")))

    @F.pandas_udf("array<binary>")
    def records(ids: pd.Series, uris: pd.Series, payloads: pd.Series, responses: pd.Series) -> pd.Series:
        return pd.Series([
            response_records(i, u, p, segment_bytes, date) if r is None or r == i else [revisit_record(i, u, p, r, date)]
            for i, u, p, r in zip(ids, uris, payloads, responses)
        ])

    lines = joined.select(F.explode(records("record_id", "uri", "payload", "response_id")).alias("record"))
    lines.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _headers(head: bytes) -> dict[str, str]:
    """Header values by name in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def parse_records(fragments: Iterable[tuple[int, bytes]]) -> Iterator[dict]:
    """Records from what lies between the beginnings of version lines, each with a key of its file.

    A payload may hold such a beginning itself: a fragment shorter than its record
    says is continued by the next one. A record that its file ends within is
    returned as far as it goes.
    """
    held, of = None, None

    def record() -> Iterator[dict]:
        if values:
            row = {c: values.get(h.lower()) for h, c in _FIELDS.items()}
            yield row | {c: _number(row[c]) for c in _NUMBERS} | {"block": rest[:size]}

    for file, fragment in fragments:
        if held is not None and file != of:
            yield from record()
            held = None
        held, of = fragment if held is None else held + _VERSION + fragment, file
        head, _, rest = held.partition(b"\r\n\r\n")
        values = _headers(head)
        size = _number(values.get("content-length")) or 0
        if len(rest) >= size:
            yield from record()
            held = None
    if held is not None:
        yield from record()


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    fragments = (pair for batch in batches for pair in zip(batch["file"], batch["fragment"]))
    rows: list[dict] = []
    held = 0
    for row in parse_records(fragments):
        rows.append(row)
        held += len(row["block"])
        if held > 1 << 24:
            yield pd.DataFrame(rows).astype(dict.fromkeys(_NUMBERS, "Int64"))
            rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows).astype(dict.fromkeys(_NUMBERS, "Int64"))


def http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The decoded body and its length. A body that was left out has only the stated length.

    Broken chunk framing gives (None, None). A block that is no HTTP response is a body as it stands.
    """
    if not block.startswith(b"HTTP/"):
        return block, len(block)
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _headers(head)
    if fields.get("transfer-encoding", "").lower() != "chunked":
        stated = _number(fields.get("content-length"))
        stated = len(body) if stated is None else stated
        return (body, stated) if len(body) == stated else (None, stated)
    parts, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line_end + 2 + size > len(body):
            return None, None
        if not size:
            return (whole := b"".join(parts)), len(whole)
        parts.append(body[line_end + 2 : line_end + 2 + size])
        at = line_end + 4 + size


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read gzip archives: record_id, record_type, target_uri, refers_to, payload, payload_bytes, payload_digest, complete.

    Segments are grouped by the record they continue, ordered by number and
    joined; only segmented records are shuffled. `complete` says whether the
    record and all its segments are there in full length and the payload has the
    SHA-1 digest stated, if one is. Revisits have no payload but state its length and digest.
    """
    text = spark.read.option("lineSep", _VERSION.decode()).text(path)
    records = text.select(F.xxhash64(F.input_file_name()).alias("file"), F.col("value").cast("binary").alias("fragment")).mapInPandas(_parse, _RECORD)
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "target_uri", "refers_to", "payload_digest")],
        F.max("total_length").alias("total_length"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
    )
    whole = F.expr("aggregate(parts, CAST('' AS binary), (all, p) -> concat(all, p.block))")
    numbered = F.expr("size(parts) = element_at(parts, -1).segment")
    joined = parts.withColumn("block", whole).withColumn("right", F.coalesce(numbered & (F.length("block") == F.col("total_length")), F.lit(False)))
    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "block", "right"]
    every = records.where("segment IS NULL").withColumn("right", F.coalesce(F.length("block") == F.col("length"), F.lit(False))).select(columns).unionByName(joined.select(columns))

    @F.pandas_udf("payload binary, payload_bytes long, digest string")
    def decoded(blocks: pd.Series) -> pd.DataFrame:
        found = [http_payload(b) for b in blocks]
        return pd.DataFrame({
            "payload": pd.Series([p for p, _ in found], dtype=object),
            "payload_bytes": pd.Series([n for _, n in found], dtype="Int64"),
            "digest": pd.Series([None if p is None else payload_digest(p) for p, _ in found], dtype=object),
        })

    stated = F.when(F.lower("payload_digest").startswith("sha1:"), F.upper(F.substring("payload_digest", 6, 99)))
    agrees = F.coalesce(F.col("record_type") == "revisit", F.lit(False)) | F.coalesce(F.col("body.digest") == F.coalesce(stated, "body.digest"), F.lit(False))
    return every.withColumn("body", decoded("block")).select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.when(F.col("record_type") != "revisit", F.col("body.payload")).alias("payload"), "body.payload_bytes",
        F.coalesce(stated, "body.digest").alias("payload_digest"), (F.col("right") & agrees).alias("complete"),
    )
