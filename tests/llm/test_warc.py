"""The archives in these tests are synthetic, and some are intentionally corrupted."""

import gzip
import io
import json
import random
import zlib
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
import zstandard

from newsvane.llm import web_pages
from newsvane.llm.warc import (
    header_field,
    parse_fields,
    parse_records,
    read_warc,
    write_warc,
)
from newsvane.llm.warc_derivatives import build_derivatives, derive_archives
from newsvane.llm.web_pages import decode_text, parse_html, decode_payload
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

RECORDS_SCHEMA = "header string, block binary"
PAGE_HTML = (
    "<!DOCTYPE html><html><head><title>Caf&eacute;\n menu</title><meta name=author content='A &amp; B'>"
    '<script>let end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->'
    '<h1>Tea &lt; coffee</h1><p>One <B>bo</B>ld\n <a title="a > b" HREF="/x?a=1&amp;b=2">link</a><br>1 < 2'
)
EXPECTED_TEXT = "Tea < coffee\nOne bold link\n1 < 2"


def sha1_digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def make_record(
    name: str, block: bytes, *fields: str, kind: str = "response"
) -> tuple[str, bytes]:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2020-02-02T02:02:02Z",
    ]
    lines += [
        f"WARC-Target-URI: http://example.org/{name}",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def http(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def serialize_record(header: str, block: bytes) -> bytes:
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc_bytes(content: bytes) -> list[tuple]:
    return list(parse_records(io.BufferedReader(io.BytesIO(content))))


def test_parse_html_extracts_text_metadata_and_links():
    links = [{"path": "A@/href", "url": "/x?a=1&b=2"}]
    assert parse_html(PAGE_HTML) == (
        EXPECTED_TEXT,
        "Café menu",
        [{"name": "author", "content": "A & B"}],
        links,
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<a b='c' ="])
def test_parse_html_ignores_content_after_unclosed_markup(opening):
    assert parse_html("seen" + opening * 100_000).text == "seen"


@pytest.mark.parametrize(
    ("coding", "compress"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_decompresses_all_payload_frames(coding, compress, monkeypatch):
    first_chunk = random.Random(1).randbytes(5000)
    headers = {"content-encoding": coding}
    payload = compress(first_chunk) + compress(b"") + compress(b"last")
    assert (
        decode_payload(payload, headers)
        == decode_payload(payload + b"\r\n", headers)
        == first_chunk + b"last"
    )
    with pytest.raises(ValueError, match="cut off"):
        decode_payload(payload[:-3], headers)
    with pytest.raises(ValueError, match="Cannot undo"):
        decode_payload(b"\xff" * 20, headers)
    monkeypatch.setattr(web_pages, "MAX_UNPACKED_BYTES", 5003)
    with pytest.raises(ValueError, match="too many"):
        decode_payload(payload, headers)


@pytest.mark.parametrize("header_choice", [zlib.MAX_WBITS, -zlib.MAX_WBITS])
def test_decodes_deflate_with_and_without_zlib_header(header_choice):
    assert (
        decode_payload(
            zlib.compress(b"page", wbits=header_choice), {"content-encoding": "deflate"}
        )
        == b"page"
    )


def test_charset_decoding_matches_browser_behaviour():
    assert (
        decode_text("“olé” €".encode("cp1252"), "text/html; charset=ISO-8859-1")
        == "“olé” €"
    )
    assert decode_text("<meta charset=gb2312>镕".encode("gbk"), "text/html").endswith(
        ">镕"
    )
    assert decode_text("<meta charset=utf-16>é".encode(), "text/html").endswith(">é")
    assert decode_text("é".encode("utf-16-le"), "text/html; charset=utf-16le") == "é"


def test_uncompressed_and_gzipped_files_parse_identically():
    records = [
        make_record("a", serialize_record(*make_record("nested", b"\0\xff"))),
        make_record("b", b""),
    ]
    parts = [serialize_record(*record) for record in records]
    expected = [(0, *records[0], None), (len(parts[0]), *records[1], None)]
    for content in (
        b"".join(parts),
        gzip.compress(b"".join(parts)),
        b"".join(map(gzip.compress, parts)),
    ):
        assert parse_warc_bytes(content) == expected


def test_parser_reports_corrupt_records_and_continues():
    valid_record = serialize_record(*make_record("a", b"x" * 50))
    corrupt_warc = (
        b"junk\nmore junk\n"
        + valid_record
        + b"WARC/1.0\r\nWARC-Type: response\r\n\r\nlost\r\n"
        + valid_record
        + valid_record[:-20]
    )
    assert [row[-1] for row in parse_warc_bytes(corrupt_warc)] == [
        "not_a_record",
        None,
        "no_content_length",
        None,
        "cut_off",
    ]
    assert [
        row[-1]
        for row in parse_warc_bytes(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:40]
        )
    ] == [None, "broken_compression"]


def test_files_round_trip_with_one_gzip_member_per_record(spark, frame, tmp_path):
    records = [
        make_record("a", bytes(range(256))),
        make_record("b", b""),
        make_record("b", b""),
        make_record("c", b"z" * 2**24),
    ]
    write_warc(
        frame(RECORDS_SCHEMA, [*records, (None, b"x")]).coalesce(1),
        str(tmp_path / "out"),
        records_per_file=2,
    )
    files = sorted((tmp_path / "out").glob("*.warc.gz"))
    assert files[0].read_bytes() == b"".join(
        gzip.compress(serialize_record(*record), 1, mtime=0) for record in records[:2]
    )
    assert_same_rows(
        collect_rows(read_warc(spark, str(tmp_path / "out")), "header", "block"),
        records,
    )
    with pytest.raises(Exception, match="already exists"):
        write_warc(frame(RECORDS_SCHEMA, []), str(tmp_path / "out"))


def test_wat_and_wet_records_reference_source_response(spark, tmp_path):
    block = http(
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    )
    digests = [
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: {sha1_digest(PAGE_HTML.encode())}",
    ]
    response = make_record("a", block, *digests, "X-Note: folded\r\n  line")
    content = serialize_record(
        *make_record("q", b"GET /", kind="request")
    ) + serialize_record(*response)
    (tmp_path / "crawl.warc").write_bytes(content + b"junk")

    corrupt_df = derive_archives(spark, str(tmp_path / "crawl.warc"), str(tmp_path))

    assert collect_rows(corrupt_df, "offset", "problem") == [
        (len(content), "not_a_record")
    ]
    wat_df, wet_df = (
        read_warc(spark, str(tmp_path / name / f"*.warc.{name}.gz"))
        for name in ("wat", "wet")
    )
    [(wat_header, metadata)], [(wet_header, text)] = (
        collect_rows(df, "header", "block") for df in (wat_df, wet_df)
    )
    wat_fields = dict(parse_fields(wat_header))
    wet_fields = dict(parse_fields(wet_header))
    for fields, kind, derived_block in (
        (wat_fields, "metadata", metadata),
        (wet_fields, "conversion", text),
    ):
        assert (fields["WARC-Type"], fields["WARC-Refers-To"]) == (kind, "<urn:a>")
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "http://example.org/a",
            "2020-02-02T02:02:02Z",
        )
        assert fields["WARC-Block-Digest"] == sha1_digest(derived_block)
    header_values = wet_df.select(
        header_field("warc-record-id"), header_field("X-None")
    ).first()
    assert header_values == (wat_fields["WARC-Concurrent-To"], None)
    assert text.decode() == EXPECTED_TEXT
    parsed_metadata = json.loads(metadata)
    assert [": ".join(field) for field in parsed_metadata["WARC-Headers"]][4:7] == [
        *digests,
        "X-Note: folded line",
    ]
    assert parsed_metadata["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert (parsed_metadata["HTML-Metadata"]["Title"], parsed_metadata["Problem"]) == (
        "Café menu",
        None,
    )


def test_handles_edge_case_responses(frame):
    compressed = gzip.compress("<p>olé".encode("latin-1"))
    chunked_body = b"%x\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        5,
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = [
        "Content-Type: text/html; charset=ISO-8859-1",
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ]
    records = [
        make_record("coded", http(chunked_body, *encoding_headers)),
        *[
            make_record(
                "plain", http(b"a <b>\n\n c", "Content-Type: text/plain; charset=none")
            )
        ]
        * 2,
        make_record("empty", http(b"")),
        make_record("long", http(b"<p>word</p>" * 200_000)),
        make_record("forged", http(b"x"), f"WARC-Payload-Digest: {sha1_digest(b'y')}"),
        make_record("image", http(b"\x89PNG", "Content-Type: image/png")),
        make_record("broken", http(b"not gzip", "Content-Encoding: gzip")),
        (make_record("null", b"")[0], None),
        (None, b"no header"),
    ]
    result = build_derivatives(
        with_conflicting_columns(frame(RECORDS_SCHEMA, records))
    ).collect()

    texts = {
        row.refers_to[5:-1]: row.block.decode()
        for row in result
        if row.warc_type == "conversion"
    }
    assert texts.pop("long") == "\n".join(["word"] * 200_000)
    assert texts == {"coded": "olé", "plain": "a <b>\nc", "empty": "", "forged": "x"}
    problems = {row.refers_to[5:-1]: row.problem for row in result if row.problem}
    assert problems == {
        "forged": "digest_mismatch",
        "broken": "undecodable",
        "null": "not_http",
    }
    assert (len(result), len(set(result)), len({row.record_id for row in result})) == (
        15,
        13,
        13,
    )


def test_extracts_text_from_zstandard_response(frame):
    response = make_record(
        "a", http(zstandard.compress(PAGE_HTML.encode()), "Content-Encoding: zstd")
    )
    conversions_df = build_derivatives(frame(RECORDS_SCHEMA, [response])).where(
        "warc_type = 'conversion'"
    )
    assert collect_rows(conversions_df, "block", "problem") == [
        (EXPECTED_TEXT.encode(), None)
    ]


def test_empty_table(spark, frame, tmp_path):
    write_warc(frame(RECORDS_SCHEMA, []), str(tmp_path / "out"))
    assert build_derivatives(read_warc(spark, str(tmp_path / "out"))).collect() == []
