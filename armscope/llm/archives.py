"""Web archives: legacy ARC files converted to WARC.

An ARC file starts with a version block that names the fields of its record header lines;
each record then has one header line and as many bytes as that line declares. The converter
derives for every record what WARC wants besides: an identifier, a timestamp in ISO form, a
record type and digests. Records whose payload occurs earlier become revisits of the first.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.components import join_spread

CRLF = "\r\n"
MIN_REVISIT_BYTES = 100
# Field names in header lines of the two ARC versions, where a file doesn't list them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
ARC_SCHEMA = (
    "record_id string, url string, ip string, fetched string, mime string, http_headers string, payload binary, payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, refers_to_id string, url string, fetched string, http_headers string, payload_bytes long, payload_digest string"
)


class _Gunzipped(io.RawIOBase):
    """Plain bytes of a file that may be gzip, in one or many members."""

    def __init__(self, data: bytes):
        self.data, self.at, self.ready = data, 0, b""
        self.packer = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.ready and self.at < len(self.data):
            part = self.data[self.at : self.at + 65536]
            self.at += len(part)
            if self.packer is None:
                self.ready = part
                continue
            self.ready = self.packer.decompress(part)
            if self.packer.eof:
                self.at -= len(self.packer.unused_data)
                self.packer = zlib.decompressobj(31)
                if not self.data[self.at :].strip(b"\0"):
                    self.at = len(self.data)
        n = min(len(buffer), len(self.ready))
        buffer[:n], self.ready = self.ready[:n], self.ready[n:]
        return n


def _split_http(block: bytes) -> tuple[str, bytes]:
    """Header and payload of an HTTP response; a block without a header is all payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        if gap:
            return head.decode("utf-8", "replace"), payload
    return "", block


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block. A file cut short ends early."""
    file = io.BufferedReader(_Gunzipped(data), 1 << 16)
    fields = ARC_FIELDS["1"].split()
    while line := file.readline():
        header = line.decode("utf-8", "replace").rstrip()
        if not header:
            continue
        if header.startswith("filedesc://"):
            about = file.read(int(header.rsplit(" ", 1)[1])).decode("utf-8", "replace").split("\n")
            listed = about[1].split() if len(about) > 1 and about[1].strip() else None
            fields = listed or ARC_FIELDS[about[0].split()[0]].split()
            continue
        values = dict(zip(reversed(fields), reversed(header.rsplit(" ", len(fields) - 1))))  # a URL may hold blanks or be blank
        length = int(values["Archive-length"])
        block = file.read(length)
        if len(block) < length:
            return
        head, payload = _split_http(block)
        date = values["Archive-date"].ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{header} {hashlib.sha256(block).hexdigest()}')}",
            "url": values["URL"],
            "ip": values["IP-address"],
            "fetched": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "mime": values["Content-type"],
            "http_headers": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }


def parse_warc(data: bytes) -> Iterator[dict]:
    """Identity, type, digest and HTTP header of each response and revisit in a WARC file.

    Digest and size of a response are taken from its payload, those of a revisit from its
    header, since it holds none.
    """
    file = io.BufferedReader(_Gunzipped(data), 1 << 16)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := file.readline().decode("utf-8", "replace").strip()):
            name, _, value = line.partition(":")
            named[name.lower()] = value.strip()
        head, payload = _split_http(file.read(int(named["content-length"])))
        kind = named["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        first = kind == "response"
        yield {
            "record_id": named["warc-record-id"].strip("<>"),
            "record_type": kind,
            "refers_to_id": None if first else named["warc-refers-to"].strip("<>"),
            "url": named["warc-target-uri"],
            "fetched": named["warc-date"],
            "http_headers": head,
            "payload_bytes": len(payload) if first else int(named["x-payload-length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if first else named["warc-payload-digest"].partition(":")[2],
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for row in parse(data):
                    rows.append(row)
                    size += len(row.get("payload", b"")) + 500
                    if size > 4_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in a folder, gzip or plain, with what WARC needs derived."""
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the WARC files in a folder, gzip or plain."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def http_field(name: str) -> Column:
    """A field of the HTTP header, null if absent."""
    found = F.regexp_extract("http_headers", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_warc(records: DataFrame, path: str, order: str) -> None:
    """Writes records with the columns of ``read_arc`` as gzip WARC files into a new folder.

    ``order`` names a column of unique values. Of records with equal payloads of at least 100
    bytes, the one that it puts first is written as response, the others as its revisits,
    which keep the HTTP header but not the payload.
    """
    long = records.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).select("payload_digest", order, "record_id")
    firsts = long.groupBy("payload_digest").agg(F.min(F.struct(order, "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = join_spread(long.drop("record_id"), firsts, "payload_digest").where(F.col(order) != F.col(f"first.{order}"))
    # Only revisits meet the payloads again, by their own unique key.
    typed = records.join(revisits.select(order, F.col("first.record_id").alias("original")), order, "left")
    again = F.col("original").isNotNull()
    http = F.when(F.col("http_headers") != "", F.concat("http_headers", F.lit(CRLF * 2))).otherwise("")
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload").cast("string")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("fetched")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        F.when(again, F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<"), "original", F.lit(">"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        )).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        field("Content-Type", F.when(F.col("http_headers") != "", "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
    )
    typed.select(F.concat(header, block)).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
