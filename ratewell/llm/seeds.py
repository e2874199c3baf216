"""Seeds for repeated-passage detection: hashes of word k-mers and their positions.

Many seeds are packed into each row to reduce storage and shuffle cost. :func:`with_first_occurrence` converts them to
one row per document and source.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.llm.buckets import (
    as_records,
    from_binary,
    match_in_buckets,
    sorted_order,
    to_binary,
)
from ratewell.llm.frames import materialize, materialized_briefly
from ratewell.llm.word_hashes import HashedWords, hashed_slices, with_word_hashes
from ratewell.llm.words import mix64, run_starts, span_hashes

PACKED_SEEDS_SCHEMA = "count long, seeds binary"
_SEEDS_PER_ROW = 2048
# Consecutive texts form blocks of about this many seeds. A block looks up each seed's first occurrence only once.
_BLOCK_SEEDS = 2**15
_POSITION_FIELDS = [("doc_id", "<i8"), ("at", "<i4")]
_SEED_DTYPE = np.dtype(
    [
        ("block", "<i8"),
        ("seed", "<i8"),
        *_POSITION_FIELDS,
        ("length", "<i4"),
        ("is_whole", "?"),
    ]
)
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<i8"), ("block", "<i8"), *_POSITION_FIELDS, ("is_shared", "?")]
)
_UINT64_MAX = np.iinfo(np.uint64).max


def minimizer_seeds(
    texts: DataFrame, seed_words: int, window: int, min_words: int
) -> DataFrame:
    """Return minimizer seeds, plus a whole-text seed for each text of at least ``min_words`` words.

    A minimizer is the k-mer with the smallest hash among ``window`` consecutive ones. Texts that have
    ``seed_words + window - 1`` consecutive words in common are guaranteed to share one.
    """

    def sample_seeds(words: HashedWords) -> Iterator[np.ndarray]:
        kmers = _hash_kmers(words, seed_words)
        minima = _sliding_extremum(np.minimum, kmers, window)
        positions = np.flatnonzero(
            (kmers == _sliding_extremum(np.maximum, minima[::-1], window)[::-1])
            & (kmers != 0)
        )
        yield _build_seed_records(words, kmers[positions], positions, seed_words)
        has_min_words = words.counts >= min_words
        starts = words.firsts[:-1][has_min_words]
        ends = words.firsts[1:][has_min_words]
        yield _build_seed_records(
            words,
            span_hashes(words.hashes, starts, ends),
            starts,
            ends - starts,
            is_whole=True,
        )

    return _extract_block_seeds(texts, sample_seeds)


def full_length_seeds(
    texts: DataFrame, seed_words: int, window: int, min_words: int
) -> DataFrame:
    """Return a seed for every span of ``min_words`` words whose minimizers are all shared, and so may be a repeat.

    The ``shared`` column of ``texts`` lists the positions of the minimizers that also occur in another text.
    """

    def select_seeds(words: HashedWords) -> Iterator[np.ndarray]:
        kmers = _hash_kmers(words, seed_words)
        positions = words.rows["shared"]
        offsets = np.repeat(
            words.firsts[:-1], pc.list_value_length(positions).to_numpy()
        )
        shared_idx = offsets + positions.flatten().to_numpy()
        shared_kmers = np.full(len(kmers), _UINT64_MAX, np.uint64)
        shared_kmers[shared_idx] = kmers[shared_idx]
        is_shared = _sliding_extremum(
            np.minimum, shared_kmers, window
        ) == _sliding_extremum(np.minimum, kmers, window)
        all_shared = _sliding_extremum(
            np.minimum, is_shared, min_words - seed_words - window + 2
        )
        starts = np.flatnonzero(all_shared & (words.room() >= min_words))
        yield _build_seed_records(
            words,
            span_hashes(words.hashes, starts, starts + min_words),
            starts,
            min_words,
        )

    return _extract_block_seeds(texts, select_seeds)


def with_first_occurrence(seeds: DataFrame, with_places: bool = False) -> DataFrame:
    """Join the seeds that occur in multiple documents to their first occurrence.

    The output is grouped by ``doc_id``, ``source_id`` (the document of the first occurrence) and ``is_whole``.
    ``start`` and ``end`` give the word range of a group's seeds, and the optional ``places`` lists their positions.
    The ``seeds`` column has three integers for each run of seeds that appears in the same order in the source: start
    word in the text, start word in the source, and length.

    A seed in a million documents produces a million rows rather than all pairs. Its occurrences are not shuffled to a
    single task either: each block of texts sends only its local first occurrence and receives the global one.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for records in unpacked_seeds(batches, _SEED_DTYPE):
            for block in np.split(records, run_starts(records["block"])[1:]):
                occurrences = as_records(
                    _OCCURRENCE_DTYPE,
                    *(block[name] for name in _OCCURRENCE_DTYPE.names[:-1]),
                    np.zeros(len(block), bool)
                )
                yield _find_first_occurrences(
                    occurrences.take(sorted_order(block["seed"]))
                )[0]

    def resolve_requests(requests: np.ndarray) -> Iterator[pa.RecordBatch]:
        requests = requests.take(sorted_order(requests["seed"]))
        earliest, group_ids = _find_first_occurrences(requests)
        shared_idx = np.flatnonzero(earliest["is_shared"][group_ids])
        earliest, zeros = earliest.take(group_ids[shared_idx]), np.zeros(
            len(shared_idx), bool
        )
        # Encode each response as a zero-length seed record.
        earliest_columns = (earliest[name] for name in ("seed", "doc_id", "at"))
        yield pack_seeds(
            as_records(
                _SEED_DTYPE,
                requests["block"][shared_idx],
                *earliest_columns,
                zeros,
                zeros
            )
        )

    unpack = partial(unpacked_seeds, layout=_SEED_DTYPE)
    match = partial(_group_by_source, with_places=with_places)
    schema = "doc_id long, source_id long, is_whole boolean, start int, end int, seeds array<int>"
    schema += ", places array<int>" if with_places else ""
    with materialized_briefly(seeds) as seed_df:
        num_seeds = count_seeds(seed_df)
        resolved = match_in_buckets(
            seed_df,
            build_requests,
            _OCCURRENCE_DTYPE,
            num_seeds * _OCCURRENCE_DTYPE.itemsize,
            resolve_requests,
            PACKED_SEEDS_SCHEMA,
        )
        with materialized_briefly(resolved) as responses:
            nbytes = (num_seeds + count_seeds(responses)) * _SEED_DTYPE.itemsize
            return materialize(
                match_in_buckets(
                    seed_df.union(responses), unpack, _SEED_DTYPE, nbytes, match, schema
                )
            )


def pack_seeds(records: np.ndarray) -> pa.RecordBatch:
    """Pack seed records into rows with the schema ``PACKED_SEEDS_SCHEMA``."""
    offsets = np.arange(0, len(records), _SEEDS_PER_ROW)
    return pa.record_batch(
        {
            "count": np.diff(offsets, append=len(records)),
            "seeds": to_binary(records, offsets),
        }
    )


def unpacked_seeds(
    batches: Iterator[pa.RecordBatch], layout: np.dtype
) -> Iterator[np.ndarray]:
    return (from_binary(batch["seeds"], layout)[0] for batch in batches)


def count_seeds(packed: DataFrame) -> int:
    return packed.agg(F.sum("count")).first()[0] or 0


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each seed, and the index of each input record's seed in that result.

    ``occurrences`` must be sorted by seed. ``is_shared`` is set for seeds that occur in multiple documents.
    """
    ids = np.ascontiguousarray(occurrences["doc_id"])
    pos = occurrences["at"]
    offsets = run_starts(occurrences["seed"])
    max_pos = np.iinfo(np.int32).max
    result = occurrences.take(offsets)
    group_ids = np.repeat(np.arange(len(offsets)), np.diff(offsets, append=len(ids)))
    first_id = ids[offsets]
    first_pos = np.full(len(offsets), max_pos, np.int32)
    np.minimum.at(first_id, group_ids, ids)
    is_first_doc = ids == first_id[group_ids]
    np.minimum.at(first_pos, group_ids, np.where(is_first_doc, pos, max_pos))
    result["doc_id"], result["at"] = first_id, first_pos
    result["is_shared"][
        group_ids.compress(occurrences["is_shared"] | ~is_first_doc)
    ] = True
    return result, group_ids


def _group_by_source(
    records: np.ndarray, with_places: bool
) -> Iterator[pa.RecordBatch]:
    """Join the seeds of complete blocks to their first-occurrence responses, and group by document and source."""
    is_response = records["length"] == 0
    if not is_response.any():
        return
    seeds = records.compress(~is_response)
    responses = records.compress(is_response)
    response_idx = (
        pc.index_in(pa.array(seeds["seed"]), pa.array(responses["seed"]))
        .fill_null(-1)
        .to_numpy()
    )
    shared_idx = np.flatnonzero(response_idx >= 0)
    keys = {
        "doc_id": seeds["doc_id"][shared_idx],
        "source_id": responses["doc_id"][response_idx[shared_idx]],
    }
    keys["is_whole"] = seeds["is_whole"][shared_idx]
    order = sorted_order(*keys.values())
    shared_idx = shared_idx[order]
    group_starts = run_starts(*(key[order] for key in keys.values()))
    pos = seeds["at"][shared_idx]
    src_pos = responses["at"][response_idx[shared_idx]]
    ends = pos + seeds["length"][shared_idx]
    is_run_start = np.append(
        True,
        (np.diff(src_pos - pos) != 0) | (pos[1:] < pos[:-1]) | (pos[1:] > ends[:-1]),
    )
    is_run_start[group_starts] = True
    runs = np.flatnonzero(is_run_start)
    bounds = np.append(group_starts, len(pos))
    merged = np.column_stack(
        [pos[runs], src_pos[runs], np.maximum.reduceat(ends, runs) - pos[runs]]
    )
    columns = {name: key[order[group_starts]] for name, key in keys.items()}
    columns |= {
        "start": np.minimum.reduceat(pos, group_starts),
        "end": np.maximum.reduceat(ends, group_starts),
    }
    columns["seeds"] = pa.ListArray.from_arrays(
        3 * runs.searchsorted(bounds).astype(np.int32), merged.ravel()
    )
    if with_places:
        columns["places"] = pa.ListArray.from_arrays(bounds.astype(np.int32), pos)
    yield pa.record_batch(columns)


def _extract_block_seeds(
    texts: DataFrame, extract_seeds: Callable[[HashedWords], Iterator[np.ndarray]]
) -> DataFrame:
    """Extract and pack the seeds of all texts, tagging each with the hash that identifies its block."""

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capacity = 0
        for words in hashed_slices(batches):
            for seeds in filter(len, extract_seeds(words)):
                if capacity <= 0:
                    block_id = mix64(seeds["doc_id"][:1].astype(np.uint64)).view(
                        np.int64
                    )
                    capacity = _BLOCK_SEEDS
                seeds["block"], capacity = block_id, capacity - len(seeds)
                yield pack_seeds(seeds)

    return with_word_hashes(texts).mapInArrow(extract_and_pack, PACKED_SEEDS_SCHEMA)


def _hash_kmers(words: HashedWords, k: int) -> np.ndarray:
    """Hash the ``k`` words starting at each position, or return 0 where fewer than ``k`` remain in the text."""
    starts = np.flatnonzero(words.room() >= k)
    kmers = np.zeros(len(words.hashes), np.uint64)
    kmers[starts] = span_hashes(words.hashes, starts, starts + k)
    return kmers


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of the ``width`` values starting at each position, zero-padding past the end."""
    current_width = 1
    values = np.append(values, np.zeros(width - 1, values.dtype))
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width = current_width + step
        values = ufunc(values[:-step], values[step:])
    return values


def _build_seed_records(
    words: HashedWords,
    seeds: np.ndarray,
    starts: np.ndarray,
    length: ArrayLike,
    is_whole: bool = False,
) -> np.ndarray:
    doc_idx = words.owners[starts]
    columns = (
        0,
        seeds.view(np.int64),
        words.ids[doc_idx],
        starts - words.firsts[doc_idx],
        length,
        is_whole,
    )
    return as_records(_SEED_DTYPE, *np.broadcast_arrays(*columns))
