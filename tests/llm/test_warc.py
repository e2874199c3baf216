"""WARC derivatives. The archives are made up, and some records are broken on purpose."""

import base64
import gzip
import hashlib
import json
import time
import uuid
import zlib

import pytest

from ratewell.llm import warc
from ratewell.llm.markup import parse_html
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_rows

HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute;</title><meta name="a" content='1 > 0'>
<script>if (a < b) write("</p>")</script><style>p {}</style></head><body><!-- <p>hidden</p> -->
<p>One  <b>bold</b>
wörd &amp;lt; 1 < 2<br>Two <A HREF="/x?a=1&amp;b=2">link</A><img src=pic.png></body></html>"""
EXPECTED_TEXT = "Café\nOne bold wörd &lt; 1 < 2\nTwo link"


def sha1(data):
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(number, body, http_headers="Content-Type: text/html", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = f"""WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r
WARC-Target-URI: https://example.org/{number}\r\nWARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r
Content-Length: {len(block)}\r\n\r\n"""
    return warc_header.encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, records):
    df = with_conflicting_columns(
        create_df(spark, "number long, record binary", enumerate(records))
    )
    return (
        warc.derive_records(df, carry=["number"])
        .orderBy("number", "record_type")
        .collect()
    )


def parse_header_fields(record):
    return [
        line.split(": ", 1)
        for line in record.partition("\r\n\r\n")[0].split("\r\n")[1:]
    ]


def extract_content_block(row):
    block = row.record.partition("\r\n\r\n")[2].removesuffix("\r\n\r\n")
    assert len(block.encode()) == int(
        dict(parse_header_fields(row.record))["Content-Length"]
    )
    return block


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(
        7,
        HTML_PAGE.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n folded",
    )
    conversion, metadata = collect_derived_records(spark, [source])
    for row in (conversion, metadata):
        headers = dict(parse_header_fields(row.record))
        assert (
            headers["WARC-Refers-To"] == row.refers_to == "<urn:test:7>"
            and row.source_intact
        )
        assert (
            headers["WARC-Record-ID"] == row.record_id
            and headers["WARC-Type"] == row.record_type
        )
        assert (
            headers["WARC-Block-Digest"]
            == row.block_digest
            == sha1(extract_content_block(row).encode())
        )
        assert (
            headers["WARC-Source-Payload-Digest"]
            == row.source_payload_digest
            == sha1(HTML_PAGE.encode())
        )
    assert (
        metadata.concurrent_to == conversion.record_id != metadata.record_id
        and extract_content_block(conversion) == EXPECTED_TEXT
    )
    assert (
        conversion.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, '<urn:test:7>#conversion').urn}>"
    )
    parsed_metadata = json.loads(extract_content_block(metadata))
    assert parsed_metadata["warc_fields"] == parse_header_fields(source.decode())
    assert parsed_metadata["http_fields"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; folded"],
    ]
    assert parsed_metadata["title"] == "Café" and parsed_metadata["metas"] == [
        {"name": "a", "content": "1 > 0"}
    ]
    assert parsed_metadata["links"] == [
        {"path": "A@/href", "url": "/x?a=1&b=2", "text": "link"},
        {"path": "IMG@/src", "url": "pic.png"},
    ]


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(HTML_PAGE.encode())
    chunked = b"a;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    records = [
        response(0, chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
        response(
            1,
            HTML_PAGE.encode("latin-1"),
            'content-type: TEXT/HTML; charset="ISO-8859-1"',
        ),
        response(2, b"<meta charset=cp1252>" + HTML_PAGE.encode("cp1252")),
        response(3, HTML_PAGE.encode(), "Content-Type: text/html; charset=unheard-of"),
        response(4, EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    assert [
        extract_content_block(row)
        for row in collect_derived_records(spark, records)
        if row.record_type == "conversion"
    ] == [EXPECTED_TEXT] * 5


def test_handles_nonstandard_and_mislabeled_body_encodings(spark):
    text = "“Café” for 2 €"
    body = text.encode()
    cases = [
        (zlib.compress(body), "Content-Encoding: deflate"),
        (zlib.compress(body, wbits=-zlib.MAX_WBITS), "Content-Encoding: deflate"),
        (gzip.compress(zlib.compress(body)), "Content-Encoding: deflate, x-gzip"),
        (gzip.compress(body), "Transfer-Encoding: gzip"),
        (body, "Content-Encoding: UTF-8"),
        (text.encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"),
        (text.encode("utf-8-sig"), "Content-Type: text/html; charset=ISO-8859-1"),
        (text.encode("utf-16"), "Content-Type: text/html"),
        (b"", "Content-Encoding: gzip"),
        (body, "Content-Encoding: br"),
    ]
    *rows, undecodable_row = collect_derived_records(
        spark, [response(number, *case) for number, case in enumerate(cases)]
    )
    assert [
        extract_content_block(row) for row in rows if row.record_type == "conversion"
    ] == [*[text] * 8, ""]
    assert undecodable_row.problem == "undecodable body"


def test_verifies_digests_with_other_algorithms_and_encodings(spark):
    source = response(1, b"text")
    sha256 = hashlib.sha256(b"text").digest()
    validity_by_digest = {
        f"SHA-256:{base64.b32encode(sha256).decode()}": True,
        f"sha256:{sha256.hex()}": True,
        f"md5:{sha256.hex()[:32]}": False,
    }
    rows = collect_derived_records(
        spark,
        [
            source.replace(sha1(b"text").encode(), digest.encode())
            for digest in [*validity_by_digest, ""]
        ],
    )
    actual = [(row.source_payload_digest, row.source_intact) for row in rows[::2]]
    assert actual == [*validity_by_digest.items(), (sha1(b"text"), True)]


def test_handles_edge_case_records(spark):
    valid_record = response(1, b"<p>" + b"word " * 10**6 + b"end")
    cases = [
        (None, [(None, "not a WARC record", None)]),
        (b"", [(None, "not a WARC record", None)]),
        (valid_record[:-100], [(None, "block shorter than its Content-Length", None)]),
        (response(2, b"", kind="request"), []),
        (
            response(3, b"\x89PNG", "Content-Type: image/png"),
            [("metadata", "not text", True)],
        ),
        (
            response(4, b"junk", "Content-Encoding: gzip"),
            [("metadata", "undecodable body", True)],
        ),
        (response(5, b""), [("conversion", None, True), ("metadata", None, True)]),
        (
            valid_record.replace(b"end", b"END"),
            [("conversion", None, False), ("metadata", None, False)],
        ),
    ]
    *rows, conversion, _, duplicate, _ = collect_derived_records(
        spark, [*[record for record, _ in cases], valid_record, valid_record]
    )
    assert [(row.record_type, row.problem, row.source_intact) for row in rows] == sum(
        (expected for _, expected in cases), []
    )
    assert (
        conversion.record == duplicate.record
        and extract_content_block(conversion) == "word " * 10**6 + "end"
    )
    assert collect_derived_records(spark, []) == []


def test_round_trip_through_files(spark, tmp_path):
    records = [
        response(
            n, f"page {n} ü\r\n\r\nWARC/1.0\r\n".encode(), "Content-Type: text/plain"
        )
        for n in range(300)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:100]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[100:])) + b"\x1f\x8b\x08"
    )
    source_df = warc.read_archives(spark, f"{tmp_path}/in")
    assert [row[2] for row in sorted(collect_rows(source_df))] == [*records, None]
    derived_df = warc.derive_records(source_df)
    warc.write_derived_records(derived_df, f"{tmp_path}/out")
    written_df = warc.read_archives(spark, f"{tmp_path}/out").selectExpr(
        "string(record)"
    )
    assert (
        sorted(collect_rows(written_df))
        == sorted(collect_rows(derived_df.select("record").dropna()))
        and written_df.count() == 600
    )


@pytest.mark.parametrize(
    "piece", "<|<a |<a x='|<!--|<script>|<p |<title>|&#9|<script></script ".split("|")
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html(piece * 100_000 + "9" * 5000)
    assert time.process_time() - start_time < 5
