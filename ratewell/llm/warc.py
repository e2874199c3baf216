"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

Records are processed as rows from read to write, with no shuffle. Header fields, digests, IDs and output records are
computed with built-in Spark expressions; only response bodies are passed to Python.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.llm.frames import pack_rows, unpack_rows
from ratewell.llm.http_body import parse_body
from ratewell.llm.warc_format import (
    RECORD_END,
    digest,
    digest_matches,
    header_field,
    fields,
    format_record,
    header_length,
    header_text,
    record_id,
)

_RECORD_BATCH_SIZE = 128
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:\s*+(\d{1,18})\s", re.IGNORECASE)
# Header fields of a response record to extract, keyed by column name.
_SOURCE_FIELDS = {
    "refers_to": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "declared_block": "WARC-Block-Digest",
    "declared_payload": "WARC-Payload-Digest",
}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under 2 GB as ``path``, zero-based ``position`` and binary ``record``.

    Each file is read by a single task. A truncated or corrupt gzip stream yields the records read so far, followed by
    a null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in batched(
                    enumerate(_split_records(content.as_py())), _RECORD_BATCH_SIZE
                ):
                    positions, records = zip(*chunk)
                    columns = [
                        [file_path] * len(chunk),
                        positions,
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["path", "position", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, position long, record binary")


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from each response in the binary ``record`` column.

    The metadata record contains JSON with the response's WARC and HTTP header fields in order, its digests, and the
    page's title, meta tags and links. The conversion record contains the page text. Both reference the response in
    ``WARC-Refers-To``, and the metadata references the conversion in ``WARC-Concurrent-To``. IDs and dates are derived
    from the response's, so reruns produce identical bytes and duplicate responses produce duplicate rows.

    Input columns listed in ``carry`` are passed through unless they collide with an output column: ``record_type``,
    ``record_id``, ``refers_to``, ``concurrent_to``, ``target_uri``, ``source_payload_digest``, ``block_digest`` (of
    the derived record), ``source_intact`` (whether the response's digests match; null if it declares none), the full
    ``record`` and ``problem``.

    Other record types are dropped. A non-text or undecodable response produces only a metadata record, with the reason
    in ``problem``; an empty page produces an empty conversion. A null, malformed or truncated record produces one row
    in which ``problem`` is the only non-null output column.
    """
    sources = _parse_source_records(
        pack_rows(records, data=F.col("record").cast("binary"))
    )
    df = _with_content(sources).withColumn(
        "conversion_id",
        F.when(F.isnotnull("content.text"), _derived_record_id("conversion")),
    )
    df = df.select("*", F.inline_outer(F.when(F.isnull("flaw"), _derived_blocks())))
    header_columns = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Source-Block-Digest": "declared_block",
        "WARC-Source-Payload-Digest": "source_payload_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    record = format_record(
        {name: F.col(column) for name, column in header_columns.items()},
        F.col("new_block"),
    )
    df = df.withColumn("block_digest", digest(F.col("new_block"))).withColumn(
        "record", record
    )
    field_cols = "record_type record_id refers_to concurrent_to target_uri source_payload_digest block_digest".split()
    outputs = {
        name: F.when(F.isnull("flaw"), F.col(name))
        for name in (*field_cols, "source_intact", "record")
    }
    outputs["problem"] = F.coalesce("flaw", "content.problem")
    return unpack_rows(df, **outputs).select(
        *[name for name in carry if name.lower() not in outputs], *outputs
    )


def write_derived_records(derived: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by ``record_type`` (``metadata`` or ``conversion``)."""
    unterminated = F.expr(f"left(record, length(record) - {len(RECORD_END)})")
    df = derived.filter("record_type IS NOT NULL").select(
        "record_type", unterminated.alias("value")
    )
    df.write.partitionBy("record_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _parse_source_records(df: DataFrame) -> DataFrame:
    """Parse ``head``, the main fields and ``block``, keeping responses and invalid records (flagged in ``flaw``)."""
    data, header, start, length = map(
        F.col, ("data", "head", "block_start", "block_length")
    )
    df = df.withColumn("block_start", header_length(data))
    # The generator blocks predicate pushdown, so the header is parsed once regardless of downstream filters.
    df = df.withColumn("head", F.explode(F.array(header_text(data, start))))
    df = df.withColumns(
        {column: header_field(header, name) for column, name in _SOURCE_FIELDS.items()}
    )
    df = df.withColumn(
        "block_length", header_field(header, "Content-Length").try_cast("int")
    )
    is_record = header.startswith("WARC/") & F.isnotnull("refers_to")
    is_complete = F.coalesce(
        length.between(0, F.octet_length(data) - start), F.lit(False)
    )
    error = F.when(~is_record, "not a WARC record").when(
        ~is_complete, "block shorter than its Content-Length"
    )
    df = df.withColumns({"flaw": error, "block": data.substr(start + 1, length)})
    return df.filter(
        (header_field(header, "WARC-Type") == "response") | F.isnotnull("flaw")
    )


def _with_content(sources: DataFrame) -> DataFrame:
    """Add the ``http`` header, parsed ``content`` and digest columns. A non-HTTP block is treated entirely as body."""
    block, http, body = map(F.col, ("block", "http", "body"))
    df = sources.withColumn(
        "body_start",
        F.when(block.substr(1, 5) == b"HTTP/", header_length(block)).otherwise(0),
    )
    start = F.col("body_start")
    df = df.withColumns(
        {
            "http": header_text(block, start),
            "body": block.substr(start + 1, F.col("block_length")),
        }
    )
    content_type = header_field(
        F.when(start > 0, http).otherwise(F.col("head")), "Content-Type"
    )
    encodings = header_field(http, "Transfer-Encoding"), header_field(
        http, "Content-Encoding"
    )
    df = df.withColumn("content", parse_body(body, content_type, *encodings))
    # Some crawlers compute the payload digest over the raw body and others over the dechunked body, so accept either.
    declared = F.col("declared_payload")
    unchunked = F.col("content.unchunked")
    payload_matches = F.greatest(
        digest_matches(declared, body), digest_matches(declared, unchunked)
    )
    return df.withColumns(
        {
            "source_intact": F.least(
                payload_matches, digest_matches(F.col("declared_block"), block)
            ),
            "source_payload_digest": F.coalesce(
                declared, digest(F.coalesce(unchunked, body))
            ),
        }
    )


def _derived_blocks() -> Column:
    """Build an array of type-specific fields for the metadata record and, if there is text, the conversion record."""

    def named_struct(**columns: Column) -> Column:
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    def build_entry(
        record_type: str,
        new_id: Column,
        related_id: Column,
        content_type: str,
        block: Column,
    ) -> Column:
        types = {"record_type": F.lit(record_type), "content_type": F.lit(content_type)}
        return F.when(
            new_id.isNotNull(),
            named_struct(
                **types, record_id=new_id, concurrent_to=related_id, new_block=block
            ),
        )

    metadata = named_struct(
        warc_fields=fields(F.col("head")),
        http_status_line=F.regexp_extract("http", r"[^\r\n]*", 0),
        http_fields=fields(F.col("http")),
        payload_digest=F.col("source_payload_digest"),
        digests_hold=F.col("source_intact"),
        **{name: F.col("content")[name] for name in ("title", "metas", "links")},
    )
    conversion_id = F.col("conversion_id")
    text = F.col("content.text")
    return F.array_compact(
        F.array(
            build_entry(
                "metadata",
                _derived_record_id("metadata"),
                conversion_id,
                "application/json",
                F.to_json(metadata),
            ),
            build_entry(
                "conversion",
                conversion_id,
                F.lit(None).cast("string"),
                "text/plain; charset=utf-8",
                text,
            ),
        )
    )


def _derived_record_id(record_type: str) -> Column:
    return record_id(F.concat("refers_to", F.lit(f"#{record_type}")))


def _split_records(content: bytes) -> Iterator[bytes | None]:
    """Yield the records of a WARC file, skipping bytes between records and keeping a truncated final record."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    try:
        for first_line in (line for line in stream if line.startswith(b"WARC/")):
            parts = [first_line]
            while parts[-1].strip():
                parts.append(stream.readline())
            remaining = (
                int(length_match[1])
                if (length_match := _CONTENT_LENGTH.search(b"".join(parts)))
                else 0
            )
            while part := stream.read(min(remaining, 2**20)):
                remaining -= len(part)
                parts.append(part)
            yield b"".join(parts) + (b"" if remaining else RECORD_END.encode())
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
