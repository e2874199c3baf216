"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

One row per document and shingle would be several times the size of the corpus. Documents are therefore hashed into
*blocks* and shingles into *buckets*, both of bounded size. Each block pre-aggregates its shingle counts into one
packed row per bucket, so even the most frequent shingle is shuffled only once per block. Each bucket sums the counts
and returns document frequencies for the few shingles that occur in more than one document.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ratewell.llm.words import Words, run_starts, span_hashes, text_slices
from ratewell.session import get_shuffle_partitions

KEY, WEIGHT = np.dtype("<u8"), np.dtype("<f4")
# Column prefixes for the TF-IDF and TF-only weightings.
WEIGHTINGS = ("", "tf_")

# A shingle's key is its bucket plus this many bytes of its hash. The bucket count grows with the corpus, so the key
# collision rate stays at about one shingle in a million at any scale.
_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
_MIN_BUCKETS, _MAX_BUCKETS = 64, 2**24 - 1
_PACKED_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts array<long>"
_VECTORS_SCHEMA = "doc_id long, keys binary, " + ", ".join(
    f"{prefix}weights binary, {prefix}shared double, {prefix}private double"
    for prefix in WEIGHTINGS
)


def shingle_vectors(
    docs: DataFrame, width: int, min_shared: float, block_bytes: int = 2**23
) -> DataFrame:
    """Compute vectors for documents with at least a ``min_shared`` fraction of their weight on shared shingles.

    A shingle that occurs ``tf`` times in a text and appears in ``df`` of all ``n`` documents has weight
    ``(1 + ln(tf)) * (1 + ln((1 + n) / (1 + df)))``. ``keys`` and ``weights`` hold the packed, sorted shingles that also
    occur in other documents, and ``shared`` is their total weight. The other shingles cannot match anything, so only
    their total weight, ``private``, is kept. ``tf_weights``, ``tf_shared`` and ``tf_private`` are the equivalents for
    weights of ``1 + ln(tf)``; a document qualifies if either weighting reaches ``min_shared``. ``docs`` must have a
    unique ``doc_id`` and a non-null ``text``.
    """
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))
    ).first()
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_blocks = num_partitions * max(
        1, math.ceil(total_bytes / block_bytes / num_partitions)
    )
    num_buckets = min(
        max(_MIN_BUCKETS, math.ceil(total_bytes / block_bytes)), _MAX_BUCKETS
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                _build_postings(texts, width, num_buckets)[0]
                for _, texts in text_slices(block["text"])
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        bucket_starts = run_starts(keys >> _KEY_BITS)
        block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
        sizes = np.diff(bucket_starts, append=len(keys))
        return _pack(block_ids, keys[bucket_starts] >> _KEY_BITS, sizes, keys, counts)

    def vectorize_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        shared_keys, frequencies, _ = _unpack(packed_counts.sort_by("bucket"))
        shared_keys = np.append(shared_keys, ~np.uint64(0))
        frequencies = np.append(frequencies, 1)
        vectors = []
        for rows, texts in text_slices(block["text"]):
            keys, doc_idx, tf = _build_postings(texts, width, num_buckets)
            key_idx = np.searchsorted(shared_keys, keys)
            doc_freq = np.where(shared_keys[key_idx] == keys, frequencies[key_idx], 1)
            weights = [
                ((1 + np.log(tf)) * idf).astype(WEIGHT)
                for idf in (1 + np.log((1 + num_docs) / (1 + doc_freq)), 1)
            ]
            vectors.append(
                _build_vectors(
                    block["doc_id"][rows],
                    keys,
                    doc_idx,
                    weights,
                    doc_freq > 1,
                    min_shared,
                )
            )
        return pa.concat_tables(vectors)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin. Hash partitioning so few large groups would cause skew."""
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def group_by_block() -> GroupedData:
        return repartition_and_group(
            docs.selectExpr(
                "doc_id", "text", f"int(pmod(xxhash64(doc_id), {num_blocks})) AS block"
            ),
            "block",
        )

    shared_counts = repartition_and_group(
        group_by_block().applyInArrow(count_block_shingles, _PACKED_COUNTS_SCHEMA),
        "bucket",
    ).applyInArrow(_sum_bucket_counts, _PACKED_COUNTS_SCHEMA)
    return (
        group_by_block()
        .cogroup(repartition_and_group(shared_counts, "block"))
        .applyInArrow(vectorize_block, _VECTORS_SCHEMA)
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts, row_idx = _unpack(bucket)
    _, key_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_idx, counts).astype(np.int64)[key_idx]
    shared_rows, sizes = np.unique(row_idx[totals > 1], return_counts=True)
    blocks, buckets = (
        bucket[name].to_numpy()[shared_rows] for name in ("block", "bucket")
    )
    return _pack(blocks, buckets, sizes, keys[totals > 1], totals[totals > 1])


def _build_postings(
    texts: list[str], width: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, document index and term frequency of each distinct shingle in each text, sorted by key.

    A text shorter than ``width`` words is a single shingle. A text with no words is one shingle of its characters.
    """
    words = Words(texts)
    lengths = np.minimum(words.counts, width)[words.owners]
    starts = np.flatnonzero(words.room() >= lengths)
    hashes = span_hashes(words.hashes(), starts, starts + lengths[starts])
    doc_idx = words.owners[starts]
    if len(wordless := np.flatnonzero(words.counts == 0)):
        text_hashes = span_hashes(
            words.codes.astype(np.uint32),
            words.origins[wordless] - 1,
            words.origins[wordless + 1] - 1,
        )
        hashes = np.append(hashes, text_hashes)
        doc_idx = np.append(doc_idx, wordless)
    keys, key_idx = np.unique(hashes % (num_buckets << _KEY_BITS), return_inverse=True)
    postings, term_freqs = np.unique(key_idx * len(texts) + doc_idx, return_counts=True)
    return keys[postings // len(texts)], postings % len(texts), term_freqs


def _build_vectors(
    doc_ids: pa.Array,
    keys: np.ndarray,
    doc_idx: np.ndarray,
    weights: list[np.ndarray],
    is_shared: np.ndarray,
    min_shared: float,
) -> pa.Table:
    totals = [
        [
            np.bincount(doc_idx, values * mask, len(doc_ids))
            for mask in (is_shared, ~is_shared)
        ]
        for values in weights
    ]
    meets_threshold = np.any(
        [shared >= min_shared * (shared + private) for shared, private in totals], 0
    )
    selected = np.flatnonzero(is_shared & meets_threshold[doc_idx])
    selected = selected[np.argsort(doc_idx[selected], kind="stable")]
    sizes = np.bincount(doc_idx[selected], minlength=len(doc_ids))[meets_threshold]
    columns = {
        "doc_id": doc_ids.filter(meets_threshold),
        "keys": _to_binary_array(keys[selected], sizes),
    }
    for prefix, values, (shared, private) in zip(WEIGHTINGS, weights, totals):
        columns[f"{prefix}weights"] = _to_binary_array(values[selected], sizes)
        columns |= {
            f"{prefix}shared": shared[meets_threshold],
            f"{prefix}private": private[meets_threshold],
        }
    return pa.table(columns)


def _pack(
    blocks: np.ndarray,
    buckets: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one packed row per entry of ``sizes``, holding that many consecutive ``keys`` and ``counts``."""
    low_bytes = (
        keys.astype(KEY, copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :_KEY_BYTES]
        .ravel()
    )
    counts = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), counts)
    columns = [
        blocks.astype(np.int32),
        buckets.astype(np.int32),
        _to_binary_array(low_bytes, sizes * _KEY_BYTES),
        counts,
    ]
    return pa.table(columns, ["block", "bucket", "keys", "counts"])


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened keys and counts, with the source row index of each."""
    row_idx = np.repeat(
        np.arange(len(packed)), pc.list_value_length(packed["counts"]).to_numpy()
    )
    low_bytes = np.zeros((len(row_idx), 8), np.uint8)
    low_bytes[:, :_KEY_BYTES] = np.frombuffer(
        b"".join(packed["keys"].to_pylist()), np.uint8
    ).reshape(-1, _KEY_BYTES)
    keys = (
        low_bytes.view(KEY).ravel()
        | packed["bucket"].to_numpy().astype(KEY)[row_idx] << _KEY_BITS
    )
    return keys, pc.list_flatten(packed["counts"]).to_numpy(), row_idx


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
