"""Column expressions for parsing and serialising WARC records (ISO 28500).

A record and the HTTP response inside it share the same structure: a header (a start line and named fields), a blank
line, and a body. Pass plain columns to functions that reference an argument more than once, to avoid re-evaluation.
"""

import uuid
from collections.abc import Mapping
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"

_FIELD = r"(?md)\n({})[ \t]*+:[ \t]*+(.*[^\s])?"
_ALGORITHMS = {
    "md5": F.md5,
    "sha1": F.sha1,
    "sha256": lambda data: F.sha2(data, 256),
    "sha512": lambda data: F.sha2(data, 512),
}


def header_length(message: Column) -> Column:
    """Return the header size in bytes, including the first blank line; exceeds the message size if there is none."""
    raw = message.cast("string")
    return F.least(
        *[
            F.octet_length(F.substring_index(raw, sep, 1)) + len(sep)
            for sep in ("\n\r\n", "\n\n")
        ]
    )


def header_text(message: Column, length: Column) -> Column:
    """Return the header as valid UTF-8 with continuation lines unfolded."""
    return F.regexp_replace(
        F.make_valid_utf8(message.substr(F.lit(1), length).cast("string")),
        r"\r?\n[ \t]+",
        " ",
    )


def header_field(header: Column, name: str) -> Column:
    """Return the first value of the field ``name`` (case-insensitive), or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, _FIELD.format(f"(?i:{name})"), 2), F.lit("")
    )


def fields(header: Column) -> Column:
    """Return all header fields in order, as ``[name, value]`` arrays."""
    names, values = (
        F.regexp_extract_all(header, F.lit(_FIELD.format(r"[^:\s]++")), group)
        for group in (1, 2)
    )
    return F.zip_with(names, values, lambda name, value: F.array(name, value))


def digest(data: Column) -> Column:
    return F.concat(F.lit("sha1:"), _hex_to_base32(F.sha1(data)))


def digest_matches(declared: Column, data: Column) -> Column:
    """Check a hex or Base32 digest against ``data``; null if the digest is missing or its algorithm is unsupported."""
    algorithm = F.replace(F.lower(F.substring_index(declared, ":", 1)), F.lit("-"))
    value = F.upper(F.replace(F.substring_index(declared, ":", -1), F.lit("=")))
    actual = F.coalesce(
        *[
            F.when(algorithm == name, hash_fn(data))
            for name, hash_fn in _ALGORITHMS.items()
        ]
    )
    return F.transform(
        F.array(actual),
        lambda base16: (value == F.upper(base16)) | (value == _hex_to_base32(base16)),
    )[0]


def record_id(name: Column) -> Column:
    """Build a WARC record ID from the name-based UUID (version 5) of ``name``."""
    sha1_hex = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(sha1_hex.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "(.)(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.concat(variant, sha1_hex), pattern, "<urn:uuid:$2-$3-5$4-$1$5-$6>"
    )


def format_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialise a WARC record from ``headers`` and a text ``block``, omitting null header fields."""
    headers = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *[F.concat(F.lit(f"{k}: "), v) for k, v in headers.items()],
    )
    return F.concat(header, F.lit(RECORD_END), block, F.lit(RECORD_END))


def _hex_to_base32(base16: Column) -> Column:
    """Convert hex to unpadded Base32. Each group of ten hex digits maps to eight Base32 characters."""
    groups = F.regexp_extract_all(base16, F.lit(".{1,10}"), 0)
    converted = F.array_join(
        F.transform(
            groups, lambda x: F.lpad(F.conv(F.rpad(x, 10, "0"), 16, 32), 8, "0")
        ),
        "",
    )
    encoded = F.translate(
        converted, digits + ascii_uppercase[:22], ascii_uppercase + digits[2:8]
    )
    return F.left(encoded, F.ceil(F.length(base16) * 4 / 5))
