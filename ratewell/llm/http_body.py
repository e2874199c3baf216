"""Decode HTTP response bodies and extract their content."""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratewell.llm.markup import parse_html

# A body that would decompress to more than this is reported as undecodable rather than held in memory.
MAX_DECOMPRESSED_BYTES = 2**28

# Compression encodings. zlib does not support the last three, so those bodies are reported as undecodable.
_COMPRESSIONS = ("gzip", "x-gzip", "deflate", "br", "compress", "zstd")
# Maps declared charsets to the supersets that pages use in practice.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_BODY_BATCH_SIZE = 128
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE)
_TAGS_TYPE = pa.list_(pa.map_(pa.string(), pa.string()))
_STRING_FIELDS = dict.fromkeys(["text", "title", "problem"], pa.string())
_CONTENT_TYPE = pa.struct(
    _STRING_FIELDS
    | {"metas": _TAGS_TYPE, "links": _TAGS_TYPE, "unchunked": pa.binary()}
)


def parse_body(
    body: Column,
    content_type: Column,
    transfer_encoding: Column,
    content_encoding: Column,
) -> Column:
    """Parse a body into ``text``, ``title``, ``metas`` and ``links``, or report the failure reason in ``problem``.

    ``unchunked`` holds the reassembled bytes of a body sent with chunked transfer encoding, and is null otherwise.
    """

    @F.arrow_udf(from_arrow_type(_CONTENT_TYPE))
    def parse_responses(responses: pa.Array) -> pa.Array:
        batches = (
            responses.slice(offset, _BODY_BATCH_SIZE).to_pylist()
            for offset in range(0, len(responses), _BODY_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(
                    [_parse_single_body(*response.values()) for response in batch],
                    _CONTENT_TYPE,
                )
                for batch in batches
            ]
        )

    headers = [
        F.lower(F.coalesce(header, F.lit("")))
        for header in (content_type, transfer_encoding, content_encoding)
    ]
    return parse_responses.asNondeterministic()(
        F.struct(F.coalesce(body, F.lit(b"")), *headers)
    )


def _parse_single_body(
    body: bytes, content_type: str, transfer_encoding: str, content_encoding: str
) -> dict:
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    content = (
        {"unchunked": _decode_chunked(body)}
        if "chunked" in transfer_encoding and _CHUNK_HEADER_PATTERN.match(body)
        else {}
    )
    media_type = content_type.partition(";")[0].strip()
    if media_type not in ("", "text/html", "application/xhtml+xml", "text/plain"):
        return content | {"problem": "not text"}
    try:
        text = _decode_text(
            _decompress(
                content.get("unchunked", body),
                f"{content_encoding},{transfer_encoding}",
            ),
            content_type,
        )
    except (ValueError, zlib.error):
        return content | {"problem": "undecodable body"}
    return content | (
        {"text": text} if media_type == "text/plain" else parse_html(text)._asdict()
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    return b"".join(chunks)


def _decompress(body: bytes, encodings: str) -> bytes:
    """Decompress ``body`` using the listed ``encodings`` in reverse order, ignoring non-compression encodings."""
    for encoding in reversed(re.findall(r"[\w-]+", encodings)):
        if body and encoding in _COMPRESSIONS:
            # Many servers send "deflate" without the required zlib header.
            is_raw_deflate = encoding == "deflate" and not _has_compression_header(body)
            decompressor = zlib.decompressobj(
                -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
            )
            body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            if not decompressor.eof:
                raise ValueError("The body is cut off or too large.")
    return body


def _has_compression_header(data: bytes) -> bool:
    """Return whether ``data`` starts with a gzip or zlib header."""
    return (
        data[:2] == b"\x1f\x8b"
        or data[0] % 16 == zlib.DEFLATED
        and int.from_bytes(data[:2]) % 31 == 0
    )


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode with the charset from the BOM, the header or the start of the body, in that order; default to UTF-8."""
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if (
        charset_match
        and charset_match[1] != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        with suppress(LookupError, UnicodeError):
            charset = codecs.lookup(charset_match[1].decode()).name
            body = body.decode(
                _CHARSET_SUPERSETS.get(charset, charset), "replace"
            ).encode(errors="replace")
    return body.decode("utf-8-sig", "replace")
