"""Derive JSON metadata (WAT) and plain-text (WET) records from the responses in a crawl."""

import hashlib
import json
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsvane.llm.batches import decoded, pieces, text_bytes
from newsvane.llm.warc import to_record_batches, parse_fields, read_warc, write_warc
from newsvane.llm.web_pages import (
    Page,
    decode_text,
    parse_html,
    normalize_lines,
    decode_payload,
)
from newsvane.session import materialize_to_parquet

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri source_digest block_digest problem header".split()
_DERIVATIVES_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_COLUMNS, pa.string()), "block": pa.binary()}
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record for text responses.

    Both reference the response in ``WARC-Refers-To`` and keep its target URI and date; the metadata
    record also references the conversion. It contains all of the response's WARC and HTTP fields in
    order, its declared and computed digests, and the page's title, meta tags and links.

    In addition to ``header`` and ``block``, each row has ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, the response's payload digest as ``source_digest``, its own ``block_digest`` and
    a ``problem``: ``digest_mismatch``, ``not_http``, ``undecodable`` or null.

    Ids are deterministic, so reruns and duplicate records produce the same derivatives. Other record
    types and rows without a header are skipped, a null block is treated as empty, and pages are
    never truncated. Other columns are ignored, and empty input produces an empty result.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in pieces(batches, "block")
            for header, block in zip(
                decoded(batch["header"]), batch["block"].to_pylist()
            )
            for row in _derive_records(header, block or b"")
        )
        return to_record_batches(rows, _DERIVATIVES_SCHEMA)

    source_records = records.select(text_bytes("header").alias("header"), "block")
    return source_records.mapInArrow(
        derive_batches, from_arrow_schema(_DERIVATIVES_SCHEMA)
    )


def derive_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert the WARC files at ``source``, writing to the new directories ``target/wat`` and ``target/wet``.

    Returns the ``file``, ``offset`` and ``problem`` of corrupt records, which produce no derivatives.
    Running an action on the result reads the source files again.
    """
    records = read_warc(spark, source)
    is_valid = F.col("problem").isNull()
    derivatives = materialize_to_parquet(
        build_derivatives(records.where(is_valid)), "warc-derivatives"
    )
    for warc_type, format_name in (("metadata", "wat"), ("conversion", "wet")):
        write_warc(
            derivatives.where(F.col("warc_type") == warc_type),
            f"{target}/{format_name}",
            f".warc.{format_name}.gz",
        )
    return records.where(~is_valid).select("file", "offset", "problem")


def digest(content: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def _derive_records(header: str, block: bytes) -> Iterator[tuple]:
    warc_fields = parse_fields(header)
    warc_headers = _first_header_values(warc_fields)
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    http_header, payload = _split_response(block)
    http_fields = parse_fields(http_header)
    page, problem = (
        _read_page(payload, _first_header_values(http_fields))
        if http_header
        else (None, "not_http")
    )
    block_digest = digest(block)
    payload_digest = digest(payload)
    if _is_digest_mismatch(
        warc_headers.get("warc-block-digest"), block
    ) or _is_digest_mismatch(warc_headers.get("warc-payload-digest"), payload):
        problem = "digest_mismatch"
    refers_to = warc_headers.get("warc-record-id")
    target_uri = warc_headers.get("warc-target-uri")
    source_digest = warc_headers.get("warc-payload-digest", payload_digest)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {block_digest} {header}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str,
        content_type: str,
        content: bytes,
        concurrent_to: str | None = None,
    ) -> tuple:
        content_digest = digest(content)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": warc_headers.get("warc-date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": content_digest,
            "Content-Type": content_type,
            "Content-Length": len(content),
        }
        lines = [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
        summary = (
            warc_type,
            record_ids[warc_type],
            refers_to,
            target_uri,
            source_digest,
            content_digest,
            problem,
        )
        return *summary, "\r\n".join(lines), content

    metadata = {
        "WARC-Headers": warc_fields,
        "Block-Digest": block_digest,
        "Payload-Digest": payload_digest,
        "Payload-Length": len(payload),
        "HTTP-Status-Line": http_header.partition("\n")[0].strip() or None,
        "HTTP-Headers": http_fields,
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
        "Problem": problem,
    }
    yield build_record(
        "metadata",
        "application/json",
        json.dumps(metadata).encode(),
        page and record_ids["conversion"],
    )
    if page:
        yield build_record(
            "conversion",
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )


def _first_header_values(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _split_response(block: bytes) -> tuple[str, bytes]:
    if not block.startswith(b"HTTP/"):
        return "", block
    blank_line = _HEADER_END_PATTERN.search(block)
    return block[: blank_line.start()].decode("latin-1"), block[blank_line.end() :]


def _read_page(
    payload: bytes, http_headers: dict[str, str]
) -> tuple[Page | None, str | None]:
    """Parse a payload into (page, problem). Both are None for unsupported media types such as images."""
    content_type = http_headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, None
    try:
        text = decode_text(decode_payload(payload, http_headers), content_type)
        return (
            parse_html(text)
            if media_type in _HTML_TYPES
            else Page(normalize_lines(text), None, [], [])
        ), None
    except ValueError:
        return None, "undecodable"


def _is_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return True if a hex or Base32 digest uses a supported algorithm and does not match ``content``."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected.rstrip("=") != b32encode(
        actual
    ).decode().lower().rstrip("=")
