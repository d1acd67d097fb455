"""ARC files written by hand for the test, converted to WARC and read back."""

import gzip
import hashlib

from pyspark.sql import functions as F

from armscope.llm.archives import http_field, parse_arc, parse_warc, read_arc, read_warc, write_warc

V1 = b"1 0 maker\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 maker\n"  # without a field list
BODY = b"<p>" + b"same " * 30 + b"\n\nWARC/1.1\r\n\r\n</p>"


def record(line: bytes, block: bytes) -> bytes:
    return line + b" " + str(len(block)).encode() + b"\n" + block + b"\n"


def response(page: int, payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n" % page + payload


def test_versions_and_lengths(spark, tmp_path):
    first = record(b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain", V1)
    first += record(b"http://a.example/with blank 192.0.2.1 20010203040506 text/html", response(7, BODY))
    first += record(b"http://b.example/ 192.0.2.1 20010203 text/html", response(3, BODY)) + b"\n\n"
    first += record(b"dns:c.example 192.0.2.1 20010203040506 text/dns", response(9, b""))
    second = record(b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain", V2)
    second += record("http://d.example/é 192.0.2.1 20010203040506 text/html 200 - - 12 b.arc".encode(), response(4, "naïve\r\n\r\n".encode()))
    second += b"http://cut.example/ 192.0.2.1 20010203040506 text/html 200 - - 12 b.arc 500\nHTTP/1.0"
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "a.arc.gz").write_bytes(gzip.compress(first[:100]) + gzip.compress(first[100:]))
    (folder / "b.arc").write_bytes(second)
    (folder / "c.arc").write_bytes(b"")
    records = read_arc(spark, str(folder)).withColumn("id", http_field("X-Id").cast("long"))
    rows = {r.id: r for r in records.collect()}
    assert sorted(rows) == [3, 4, 7, 9] and rows[7].url == "http://a.example/with blank"
    assert rows[3].fetched == "2001-02-03T00:00:00Z" and rows[4].payload == "naïve\r\n\r\n".encode()

    write_warc(records, str(tmp_path / "warc"), order="id")
    back = {r.id: r for r in read_warc(spark, str(tmp_path / "warc")).withColumn("id", http_field("X-Id").cast("long")).collect()}
    assert {i: r.record_type for i, r in back.items()} == {3: "response", 7: "revisit", 4: "response", 9: "response"}
    assert back[7].refers_to_id == back[3].record_id and back[7].payload_bytes == len(BODY)
    for i, r in back.items():
        assert r.payload_digest == hashlib.sha256(rows[i].payload).hexdigest() and r.payload_bytes == len(rows[i].payload)


def test_nothing(spark, tmp_path):
    assert list(parse_arc(b"")) == [] and list(parse_warc(b"")) == []
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(record(b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain", V1))
    write_warc(read_arc(spark, str(tmp_path / "arc")).withColumn("id", F.lit(1)), str(tmp_path / "warc"), order="id")
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_blank_and_missing_addresses():
    data = record(b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain", V1)
    for address in (b"", b"   ", b"\t"):
        data += record(address + b" 192.0.2.1 20010203040506 text/html", response(1, b"kept"))
    rows = list(parse_arc(data))
    assert [r["url"].strip() for r in rows] == [""] * 3 and all(r["payload"] == b"kept" and r["ip"] == "192.0.2.1" for r in rows)
