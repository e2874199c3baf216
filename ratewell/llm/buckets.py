"""Hash-partition large numbers of small records, packing many into each row for the Spark shuffle.

Records are stored in NumPy structured arrays whose first field is the hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from ratewell.llm.words import run_starts

# Number of low-order hash bits ignored when assigning a bucket or a hash partition (``sweep``).
INNER_BITS = 40
_BUCKET_BYTES, _PORTION_BYTES = 2**22, 2**23
_MIN_BUCKETS = 32
# Maximum number of rows that one shuffle stage emits per chunk of records.
_FAN_OUT = 4096
_SMALL_SORT_THRESHOLD = 512

RecordExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
BucketMatcher = Callable[[np.ndarray], Iterator[pa.RecordBatch]]


def match_in_buckets(
    df: DataFrame,
    extractor: RecordExtractor,
    layout: np.dtype,
    total_bytes: int,
    matcher: BucketMatcher,
    schema: str,
) -> DataFrame:
    """Extract about ``total_bytes`` of records from ``df``, bucket them by hash, and run ``matcher`` on each bucket.

    The chunk and bucket counts both grow with the input, so one row per (chunk, bucket) pair would grow quadratically.
    With many buckets, records are therefore shuffled in stages: first to a bucket range, then to their final bucket.
    """
    num_buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / _BUCKET_BYTES))

    def shuffle_records(
        input_df: DataFrame, extract_records: RecordExtractor, range_width: int
    ) -> DataFrame:
        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _partition_records(
                extract_records(batches), num_buckets, range_width
            )

        bucketed = input_df.mapInArrow(partition_batches, "bucket long, records binary")
        return bucketed.repartition("bucket").sortWithinPartitions("bucket")

    def unpack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(packed, layout) for _, packed in _iter_packed_rows(batches)
        )

    def match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_rows in groupby(_iter_packed_rows(batches), itemgetter(0)):
            yield from matcher(
                np.frombuffer(b"".join(packed for _, packed in bucket_rows), layout)
            )

    range_width = num_buckets
    while range_width > 1:
        range_width = math.ceil(range_width / _FAN_OUT)
        df = shuffle_records(df, extractor, range_width)
        extractor = unpack_records
    return df.mapInArrow(match_buckets, schema)


def in_hash_partition(hashes: np.ndarray, sweep: int, sweeps: int) -> np.ndarray:
    """Return a mask of the unsigned ``hashes`` in partition ``sweep`` out of ``sweeps`` evenly sized partitions."""
    return (hashes >> INNER_BITS).astype(np.uint32) % sweeps == sweep


def as_records(layout: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, layout))


def to_binary(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, starting a new row at each index in ``row_starts``."""
    offsets = np.append(row_starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_as_byte_view(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(row_starts), buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, layout: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary`: return the flat values and the row start offsets, followed by the final end offset."""
    column = column.cast(pa.large_binary())
    item_size = np.dtype(layout).itemsize
    if not len(column):
        return np.zeros(0, layout), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    bounds = (offsets - offsets[0]) // item_size
    return np.frombuffer(data or b"", layout, bounds[-1], offsets[0]), bounds


def sorted_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by signed integer columns, most significant column first."""
    order = _argsort_keys(columns[-1])
    for column in columns[-2::-1]:
        order = order.take(_argsort_keys(np.ascontiguousarray(column).take(order)))
    return order


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort by packing each key's index into its low bits, as sorting values is much faster."""
    if len(keys) < _SMALL_SORT_THRESHOLD:
        return np.argsort(keys, kind="stable")
    keys, index_bits = keys.astype(np.int64), len(keys).bit_length()
    keys = (keys - keys.min()).view(np.uint64)
    dropped_bits = max(0, int(keys.max()).bit_length() + index_bits - 64)
    packed_keys = keys >> dropped_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    order = (packed_keys & 2**index_bits - 1).view(np.int64)
    # A merge sort, which is fast on nearly sorted input, reorders keys that differ only in the dropped bits.
    return (
        order.take(np.argsort(keys.take(order), kind="stable"))
        if dropped_bits
        else order
    )


def _partition_records(
    arrays: Iterable[np.ndarray], num_buckets: int, range_width: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of records into one row per non-empty range of ``range_width`` buckets."""
    for records in _chunk_records(arrays):
        high_bits = records[records.dtype.names[0]].view(np.uint64) >> INNER_BITS
        bucket = ((high_bits * num_buckets) >> (64 - INNER_BITS)).astype(
            np.min_scalar_type(num_buckets)
        ) // range_width
        order = np.argsort(bucket, kind="stable")
        row_starts = run_starts(bucket.take(order))
        packed = to_binary(records.take(order), row_starts)
        bucketed = pa.table(
            {"bucket": bucket[order[row_starts]].astype(np.int64), "records": packed}
        )
        yield from bucketed.to_batches(1 + len(packed) // 8)


def _chunk_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for records in arrays:
        buffer += _as_byte_view(records)
        if len(buffer) >= _PORTION_BYTES:
            yield np.frombuffer(buffer, records.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, records.dtype)


def _as_byte_view(values: np.ndarray) -> memoryview:
    return np.ascontiguousarray(values).view(np.uint8).data


def _iter_packed_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        packed, bounds = from_binary(batch["records"], np.uint8)
        rows = (packed[start:end] for start, end in pairwise(bounds.tolist()))
        yield from zip(batch["bucket"].to_numpy().tolist(), rows)
