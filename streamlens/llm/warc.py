"""Write web pages to WARC archives, and read archives whose records are split into segments.

A long response is split: the first segment is a response record, the others are continuation
records that name it as their origin.  Segments may lie in different files and in any order.
Reading groups them by origin, orders them by number, checks the total length, and takes the chunked
transfer framing off the page.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.storage import spread, open_folder, open_input, stored

FILE_BYTES = 64 << 20  # an archive is closed beyond this size
CHUNK_BYTES = 8192  # of the transfer framing
SALTS = 32  # parts into which pages of one payload are dealt when they look up its response
RECORDS = ("record_id string, type string, origin_id string, segment int, total_length long, uri string, "
           "refers_to string, payload_digest string, block binary")


def record_name(page_id: int) -> str:
    """A record's URN, a random-layout UUID of which the lower half holds the page id."""
    return f"<urn:uuid:{uuid.UUID(int=0x8F0C4B1E_52D7_4A36 << 64 | page_id & (1 << 64) - 1)}>"


def named_page(record: Column) -> Column:
    """The page id in a record's URN."""
    digits = F.substring(F.translate(record, "-", ""), 27, 16)
    return F.conv(digits, 16, -10).cast("long")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload within chunked transfer framing; raises ValueError where the framing breaks off."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(body[end + 2:at])
        at += 2


def record(kind: str, name: str, block: bytes, **fields) -> bytes:
    """A WARC record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
            **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of a page: a revisit of another one, or a response with its continuations."""
    name, uri = record_name(page_id), "".join((url or "about:blank").split())
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record("revisit", name, http + b"Content-Length: %d\r\n\r\n" % len(payload), WARC_Refers_To=record_name(refers_to), **about)
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for k, part in enumerate(parts, 1):
        origin = name if k > 1 else None
        yield record("continuation" if k > 1 else "response", name if k == 1 else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}{k}')}>", part,
                     WARC_Segment_Number=k if len(parts) > 1 else None, WARC_Segment_Origin_ID=origin,
                     WARC_Segment_Total_Length=len(block) if k == len(parts) > 1 else None, **(about if k == 1 else {"WARC_Target_URI": uri}))


def write_archives(pages: DataFrame, id: str, url: str, html: str, folder: str, segment_bytes: int = 32768, revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each page; returns the archives (file).

    Of pages with the same payload of at least `revisit_bytes` bytes, the one with the highest id is
    the response and the others revisit it.  Null html is an empty payload.  A task that ran twice
    leaves archives that are not listed.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    given = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), body.alias("payload"))
    keyed = given.where(F.octet_length("payload") >= revisit_bytes).select("id", F.sha1("payload").alias("digest"))
    kept = keyed.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    kept = kept.select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    copies = (keyed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(kept, ["digest", "salt"])
              .where("id <> kept").select("id", "digest", "kept"))

    def written(batches):
        file = None
        for batch in batches:
            for page, address, payload, other in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    system, path = open_folder(folder)
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = system.open_output_stream(f"{path}/{name}", compression=None)
                for part in page_records(page, address, payload, other, segment_bytes):
                    size += file.write(part) or len(part)
                    if size > FILE_BYTES:  # the other segments of the page go to the next archive
                        file.close()
                        yield pa.RecordBatch.from_pydict({"file": [name]})
                        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = system.open_output_stream(f"{path}/{name}", compression=None)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    looked_up = given.join(copies.select(F.col("id").alias("copy"), "digest", "kept").distinct(),
                           (F.col("id") == F.col("copy")) & (F.sha1("payload") == F.col("digest")), "left")
    files = stored(looked_up.select("id", "url", "payload", "kept").mapInArrow(written, "file string"), "archives")
    return files.select(F.concat(F.lit(folder + "/"), "file").alias("file"))


def archived_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of a gzipped archive."""
    data, unzip = b"", zlib.decompressobj(31)
    packed = b""
    while packed or (packed := file.read(1 << 20)):
        data += unzip.decompress(packed)
        packed = unzip.unused_data
        if unzip.eof:  # a member is a record
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
            size = int(fields["content-length"])
            if len(rest) < size:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
            yield fields, rest[:size]
            data, unzip = b"", zlib.decompressobj(31)


def read_records(files: DataFrame, segmented: bool) -> DataFrame:
    """Records of the listed archives as they are stored: either those split into segments or all others."""

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with open_input(name) as file:
                    rows, size = [], 0
                    for head, block in archived_records(file):
                        if ("warc-segment-number" in head) == segmented:
                            get = head.get
                            rows.append((get("warc-record-id"), get("warc-type"), get("warc-segment-origin-id"), int(get("warc-segment-number", 1)),
                                         int(get("warc-segment-total-length", 0)) or None, get("warc-target-uri"), get("warc-refers-to"),
                                         get("warc-payload-digest"), block))
                            size += len(block)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in RECORDS.split(", ")]
    return spread(files).mapInArrow(read, RECORDS)


def joined_payload(parts: list[dict], length: int) -> bytes | None:
    """The page within a record's segments; None where some are missing or the framing is damaged."""
    block = b"".join(p["block"] for p in parts)
    if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or length != len(block):
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError:
        return None


def read_pages(files: DataFrame) -> DataFrame:
    """Responses and revisits in the listed archives: (record_id, type, uri, refers_to, payload_digest, http_length, payload).

    `payload` is the whole page, null for a revisit and for a response of which a segment is missing
    or the total length is wrong.  `http_length` is what the HTTP header says, where it says it.
    Segments of one record that were archived twice count once.
    """
    segment = F.struct("segment", "block")
    whole = (read_records(files, False).withColumn("segments", F.array(segment))
             .withColumn("total_length", F.octet_length("block").cast("long")))
    parts = (read_records(files, True).groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(F.sort_array(F.collect_set(segment)).alias("segments"), F.max("total_length").alias("total_length"),
                  *(F.min_by(c, "segment").alias(c) for c in ("type", "uri", "refers_to", "payload_digest"))))
    @F.pandas_udf("binary")
    def payload(segments: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series(map(joined_payload, segments, length), dtype=object)

    columns = ["record_id", "type", "uri", "refers_to", "payload_digest", "segments", "total_length"]
    header = F.decode(F.substring(F.element_at("segments", 1)["block"], 1, 4096), "ISO-8859-1")
    length = F.regexp_extract(header, r"(?is)^[^<]*?\ncontent-length: *(\d+)", 1)
    return (whole.select(columns).unionByName(parts.select(columns))
            .select("record_id", "type", "uri", "refers_to", "payload_digest",
                    F.when(length != "", length.cast("long")).alias("http_length"),
                    F.when(F.col("type") == "response", payload("segments", F.coalesce("total_length", F.lit(-1)))).alias("payload")))
