"""Extract text, title and links from a captured HTTP response. Every step is linear in the page size."""

import codecs
import re
import zlib
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from html import unescape
from typing import NamedTuple

import zstandard

# Payloads that decompress beyond this limit are treated as decompression bombs and reported.
MAX_UNPACKED_BYTES = 1 << 28

# HTML elements that do not break the flow of text.
_INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
    "sub sup time tt u var wbr".split()
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(?P<raw>script|style|title|template|noscript)(?=[\s/>]){_ATTRIBUTES}>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    rf"|/?(?P<element>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]{1,8})(?:;[^\n]*)?\r?\n")
_CHARSET_DECLARED_WITHIN = 1024
# Browsers decode these charsets as their supersets, and pages rely on that behavior.
_WIDER_CHARSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}
# Magic bytes of a gzip member, a Zstandard frame and a skippable Zstandard frame.
_NEXT_FRAME = re.compile(rb"\x1f\x8b\x08|\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18")
# A chunk of this size decompresses to at most 32 MB.
_PACKED_AT_ONCE = 1024


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Extract the visible text (one line per block element), title, meta tags and links."""
    text_parts, title, metas, links = [], None, [], []
    tokens = iter(_MARKUP.split(html.replace("\n", " ")))
    text_parts.append(next(tokens))
    for raw_tag, content, element, attributes, tail_text in zip(*[tokens] * 5):
        if raw_tag and raw_tag.lower() == "title" and title is None:
            title = " ".join(unescape(content).split())
        if element and (element := element.lower()) not in _INLINE_ELEMENTS:
            text_parts.append("\n")
        if attributes:
            values = {
                name.lower(): unescape("".join(value_groups))
                for name, *value_groups in _ATTRIBUTE.findall(attributes)
            }
            if element == "meta":
                metas.append(values)
            link_attributes = (key for key in ("href", "src") if key in values)
            links += [
                {"path": f"{element.upper()}@/{key}", "url": values[key]}
                for key in link_attributes
            ]
        text_parts.append(tail_text)
    return Page(normalize_lines(unescape("".join(text_parts))), title, metas, links)


def normalize_lines(text: str) -> str:
    return "\n".join(
        filter(None, (" ".join(line.split()) for line in text.split("\n")))
    )


def decode_payload(payload: bytes, http_headers: dict[str, str]) -> bytes:
    """Decode the payload's transfer and content encodings, raising ``ValueError`` on failure."""
    if "chunked" in http_headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = size_match.end() + size
            chunks.append(payload[size_match.end() : offset])
        payload = b"".join(chunks)
    encoding = http_headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return payload
    if encoding == "zstd":
        with suppress(zstandard.ZstdError):
            return _decompress_frames(
                payload, zstandard.ZstdDecompressor().decompressobj
            )
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send "deflate" both with and without the zlib header.
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                return _decompress_frames(payload, partial(zlib.decompressobj, wbits))
    raise ValueError(f"Cannot undo the content coding {encoding!r}.")


def _decompress_frames(payload: bytes, decompressor_factory: Callable) -> bytes:
    """Decompress concatenated frames, ignoring any trailing bytes after the last one."""
    content = bytearray()
    offset = 0
    decompressor = decompressor_factory()
    while chunk := payload[offset : offset + _PACKED_AT_ONCE]:
        content += decompressor.decompress(chunk)
        offset += len(chunk) - len(decompressor.unused_data)
        if len(content) > MAX_UNPACKED_BYTES:
            raise ValueError("The payload unpacks to too many bytes.")
        if decompressor.eof:
            if not _NEXT_FRAME.match(payload, offset):
                return bytes(content)
            decompressor = decompressor_factory()
    raise ValueError("The payload is cut off.")


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the byte order mark, HTTP header or in-page charset, in that order, falling back to UTF-8."""
    if content.startswith((codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode(
            "utf-8-sig" if content.startswith(codecs.BOM_UTF8) else "utf-16", "replace"
        )
    for declaration in (
        content_type,
        content[:_CHARSET_DECLARED_WITHIN].decode("latin-1"),
    ):
        if charset_match := _CHARSET.search(declaration):
            with suppress(LookupError, UnicodeError):
                charset = codecs.lookup(charset_match[1]).name
                # If the in-page declaration was readable as Latin-1, the page cannot be UTF-16 or UTF-32.
                if declaration is content_type or not charset.startswith(
                    ("utf-16", "utf-32")
                ):
                    return content.decode(
                        _WIDER_CHARSETS.get(charset, charset), "replace"
                    )
    return content.decode(errors="replace")
