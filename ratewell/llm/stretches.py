"""Candidate generation for edited passages: stretches of two texts that share both their first and last seed.

Every k-mer is a seed here. A single short seed is often shared by chance or through boilerplate, so it occurs in too
many documents to compare pairwise. Two seeds some distance apart are rarely shared, so a stretch can be compared with
all others that have the same endpoints.

A text can produce a hundred stretches per word, so they are never materialized. They go through one shuffle in packed
form, split into enough passes (sweeps) to keep each about the size of the texts, and only the matches are written.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.llm.buckets import (
    INNER_BITS,
    BucketMatcher,
    as_records,
    from_binary,
    in_hash_partition,
    match_in_buckets,
    sorted_order,
    to_binary,
)
from ratewell.llm.frames import materialize
from ratewell.llm.seeds import (
    PACKED_SEEDS_SCHEMA,
    pack_seeds,
    count_seeds,
    unpacked_seeds,
)
from ratewell.llm.word_hashes import HashedWords, hashed_slices, with_word_hashes
from ratewell.llm.words import mix64, run_starts, span_hashes
from ratewell.session import get_shuffle_partitions
from ratewell.sources.scratch import broadcast_if_small

END_WORDS = 5
_BUCKET_BYTES = 2**21
_PAIR_BATCH_SIZE = 2**16
# Seeds are shuffled in this many sequential passes to limit disk usage.
_NUM_PASSES = 2
# Approximate bytes of text per seed.
_WORD_BYTES = 6
# A seed with more occurrences than this is common, and so is a stretch between two such seeds.
_COMMON_SEED_THRESHOLD = 16
# A trial samples one in _TRIAL_STEP common stretches and compares each with the earliest _TRIAL_SOURCES stretches
# that have the same endpoints.
_TRIAL_STEP, _TRIAL_SOURCES = 8, 4
# Sample one in this many texts to estimate the number of buckets and sweeps needed for all stretches.
_SIZING_STEP = 32
_MASKS, _COUNTERS = 4, 32
# Size of the bitmap used to detect seeds that are no longer active. A collision with an active seed only adds work.
_SEED_FILTER_BITS = 2**26
_SEED_DTYPE = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("place", "<i4")])
_MARK_DTYPE = np.dtype([(name, "<i8") for name in ("seed", "doc_id", "mark")])
_OWNED_MARK_DTYPE = np.dtype([("owner", "<i8"), *_MARK_DTYPE.descr])
_DOCUMENT_SEEDS_SCHEMA = "doc_id long, seeds binary, marks binary"
_STRETCH_DTYPE = np.dtype(
    [(name, "<i8") for name in ("ends", "wording", "setting", "doc_id")]
    + [
        ("masks", "<u8", _MASKS),
        ("counts", "u1", _COUNTERS),
        ("at", "<i4"),
        ("length", "<i4"),
        ("slack", "i1"),
    ]
    + [("is_open", "?"), ("on_trial", "?")]
)
_PARTNER_DTYPE = np.dtype(
    [("ends", "<i8"), ("doc_id", "<i8"), ("mark", "<i8"), ("is_open", "?")]
)
# Seed coverage status: deep inside known passages, inside but within a stretch of a boundary, or not fully covered.
_DEEP, _NEAR, _OPEN = range(3)


def similar_stretches(
    texts: DataFrame,
    seeds: DataFrame,
    text_bytes: int,
    min_words: int,
    min_identity: float,
    trial: bool,
) -> DataFrame:
    """Pair each stretch that has an open endpoint with all earlier stretches that may be edited versions of it.

    Endpoints come from :func:`find_shared_seeds`. Returns one row per ``doc_id`` and ``source_id``. ``open`` holds four
    integers per pair of stretches: the length and word offset in the text, then the same in the source. A stretch is
    between three fifths of ``min_words`` and twice ``min_words`` long; a longer passage consists of several. With
    ``trial``, only a sample of the pairs of common stretches is returned.
    """
    min_length = max(3 * min_words // 5, END_WORDS + 1)
    max_length = 2 * min_words
    max_edit_rate = 1 - min_identity + 1e-9
    lengths = range(
        max(min_length - int(max_edit_rate * min_length), END_WORDS),
        max_length + int(max_edit_rate * max_length) + 1,
    )
    full_length, marks = min_words + int(max_edit_rate * min_words), seeds.select(
        "doc_id", "marks"
    )
    if trial:
        rare_marks = _find_rare_endpoint_marks(seeds, lengths, text_bytes).repartition(
            "doc_id"
        )
        marks = marks.join(
            rare_marks.groupBy("doc_id").agg(F.collect_list("mark").alias("rare")),
            "doc_id",
            "left",
        )
    marks = materialize(_select_endpoint_marks(marks, lengths, full_length, trial))
    candidate_docs = with_word_hashes(texts).join(
        broadcast_if_small(marks.drop("marks")), "doc_id"
    )
    candidate_docs = candidate_docs.selectExpr(
        "doc_id", "substring(word_hashes, 8 * skipped + 1, 8 * taken) AS word_hashes"
    )

    def get_marked_docs(condition: Column) -> DataFrame:
        return candidate_docs.filter(condition).join(marks.filter(condition), "doc_id")

    def iter_records(
        batches: Iterator[pa.RecordBatch], sweep: int, sweeps: int
    ) -> Iterator[np.ndarray]:
        for chunk in _iter_stretches(
            batches, lengths, full_length, trial, sweep, sweeps
        ):
            chunk["is_open"] &= (chunk["length"] + chunk["slack"] >= min_length) & (
                chunk["length"] <= max_length
            )
            yield chunk

    def match_bucket(stretches: np.ndarray) -> Iterator[pa.RecordBatch]:
        return _match_similar_stretches(
            _filter_candidate_stretches(stretches), min_words, max_edit_rate
        )

    output_schema = "doc_id long, source_id long, open array<int>"
    pairs = _match_by_endpoints(
        get_marked_docs,
        iter_records,
        _STRETCH_DTYPE,
        match_bucket,
        output_schema,
        text_bytes,
    )
    by_pair = pairs.repartition("doc_id", "source_id").groupBy("doc_id", "source_id")
    return by_pair.agg(F.flatten(F.collect_list("open")).alias("open"))


def find_shared_seeds(texts: DataFrame, text_bytes: int, reach: int) -> DataFrame:
    """Find all occurrences of seeds that repeat an earlier document somewhere within ``reach`` of an uncovered word.

    Returns one row per ``doc_id``, with its ``seeds`` and their ``marks`` in order, packed as eight bytes each. A mark
    is eight times the seed's word offset plus bit flags: 1 if the occurrence is open (a repeat outside the text's
    ``covered`` spans), 2 if the seed is active (open in any document), and 4 if the seed is common.
    """
    texts, sweep_bytes = (
        with_word_hashes(texts),
        text_bytes // _WORD_BYTES * _SEED_DTYPE.itemsize // _NUM_PASSES,
    )

    def match_bucket(bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        seeds = np.ascontiguousarray(bucket["seed"])
        order = sorted_order(seeds)
        equals_next = np.diff(seeds.take(order)) == 0
        duplicates = bucket.take(
            order.compress(
                np.append(equals_next, False) | np.append(False, equals_next)
            )
        )
        seeds, doc_ids, packed_positions = (
            np.ascontiguousarray(duplicates[name]) for name in _SEED_DTYPE.names
        )
        group_starts = run_starts(seeds)
        counts = np.diff(group_starts, append=len(doc_ids))
        status = np.where(
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), counts),
            packed_positions & 3,
            _DEEP,
        )
        max_status = np.repeat(np.maximum.reduceat(status, group_starts), counts)
        selected = np.flatnonzero(max_status != _DEEP)
        is_common = np.repeat(counts > _COMMON_SEED_THRESHOLD, counts)
        flags = (
            4 * is_common[selected]
            + 2 * (max_status[selected] == _OPEN)
            + (status[selected] == _OPEN)
        )
        yield pack_seeds(
            as_records(
                _MARK_DTYPE,
                seeds[selected],
                doc_ids[selected],
                8 * (packed_positions[selected] >> 2).astype(np.int64) + flags,
            )
        )

    def run_sweep(sweep: int) -> DataFrame:
        iter_records = partial(_iter_seed_records, reach=reach, sweep=sweep)
        return materialize(
            match_in_buckets(
                texts,
                iter_records,
                _SEED_DTYPE,
                sweep_bytes,
                match_bucket,
                PACKED_SEEDS_SCHEMA,
            )
        )

    return materialize(
        _group_marks_by_document(
            reduce(DataFrame.union, map(run_sweep, range(_NUM_PASSES)))
        )
    )


def exclude_covered_repeats(seeds: DataFrame) -> DataFrame:
    """Filter :func:`find_shared_seeds` to common seeds and update their marks for a column of newly ``covered`` spans."""

    def get_common_seeds(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (doc_idx, marks), hashes = (
            _unpack_marks(batch),
            from_binary(batch["seeds"], np.int64)[0],
        )
        common_idx = np.flatnonzero(marks & 4 != 0)
        doc_idx = doc_idx[common_idx]
        hashes = hashes[common_idx]
        marks = marks[common_idx]
        (starts, ends), positions = _sorted_spans(batch["covered"]), (doc_idx << 32) + (
            marks >> 3
        )
        is_covered = (
            positions + END_WORDS
            <= np.append(0, ends)[starts.searchsorted(positions, "right")]
        )
        return doc_idx, hashes, np.where(is_covered, marks & ~1, marks)

    def iter_open_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, marks in map(get_common_seeds, batches):
            yield pa.record_batch(
                {"bit": pc.unique(hashes[marks & 1 != 0] & _SEED_FILTER_BITS - 1)}
            )

    bits = seeds.mapInArrow(iter_open_bits, "bit long").groupBy(
        F.shiftright("bit", 6).alias("word")
    )
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")).toArrow()
    bitmap = np.zeros(_SEED_FILTER_BITS // 64, np.int64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    broadcast_bitmap = seeds.sparkSession.sparkContext.broadcast(bitmap)

    def update_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx, hashes, marks = get_common_seeds(batch)
            is_active = (
                broadcast_bitmap.value[(hashes & _SEED_FILTER_BITS - 1) >> 6]
                >> (hashes & 63)
                & 1
            )
            yield _build_document_batch(
                batch["doc_id"].to_numpy()[doc_idx],
                hashes,
                np.where(is_active, marks, marks & ~2),
            )

    return materialize(seeds.mapInArrow(update_marks, _DOCUMENT_SEEDS_SCHEMA))


def _group_marks_by_document(marks: DataFrame) -> DataFrame:
    """Regroup packed marks into one row per document."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in unpacked_seeds(batches, _MARK_DTYPE):
            doc_hashes = mix64(chunk["doc_id"].astype(np.uint64)).view(np.int64)
            yield as_records(
                _OWNED_MARK_DTYPE,
                doc_hashes,
                *(chunk[name] for name in _MARK_DTYPE.names),
            )

    def group_bucket(bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = sorted_order(bucket["doc_id"], bucket["mark"])
        yield _build_document_batch(
            *(bucket[name][order] for name in ("doc_id", "seed", "mark"))
        )

    total_bytes = count_seeds(marks) * _OWNED_MARK_DTYPE.itemsize
    return match_in_buckets(
        marks,
        iter_records,
        _OWNED_MARK_DTYPE,
        total_bytes,
        group_bucket,
        _DOCUMENT_SEEDS_SCHEMA,
    )


def _build_document_batch(
    doc_ids: np.ndarray, seeds: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    offsets = run_starts(doc_ids)
    return pa.record_batch(
        {
            "doc_id": doc_ids[offsets],
            "seeds": to_binary(seeds, offsets),
            "marks": to_binary(marks, offsets),
        }
    )


def _unpack_marks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch's ``marks`` into parallel arrays of row indices and marks."""
    marks, offsets = from_binary(batch["marks"], np.int64)
    return np.repeat(np.arange(len(batch)), np.diff(offsets)), marks


def _sorted_spans(covered: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted span starts and the running maximum of their ends, with the row index in the high 32 bits."""
    row_idx = np.repeat(
        np.arange(len(covered)), pc.list_value_length(covered).fill_null(0).to_numpy()
    )
    starts, ends = (row_idx << 32) + covered.flatten().flatten().to_numpy().reshape(
        -1, 2
    ).T
    order = np.argsort(starts)
    return starts[order], np.maximum.accumulate(ends[order])


def _merge_covered_spans(
    covered: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their row indices and start and end word offsets."""
    starts, ends = _sorted_spans(covered)
    is_new_span = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 2**32 - 1, ends & 2**32 - 1


def _select_endpoint_marks(
    marked_docs: DataFrame, lengths: range, full_length: int, trial: bool
) -> DataFrame:
    """Keep the ``marks`` that can bound a stretch with at least one active endpoint, dropping documents with none.

    A ``trial`` considers only the common marks and those listed in ``rare``. The ``taken`` words after the first
    ``skipped`` contain everything the stretches depend on: their context, and the whole of any repeated-word run that
    they end in.
    """
    min_distance = lengths[0] - END_WORDS
    max_distance = lengths[-1] - END_WORDS
    # A run is marked at every position if its seed is common, and is short otherwise.
    margin = END_WORDS + max(full_length - lengths[0], _COMMON_SEED_THRESHOLD)

    def filter_endpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx, marks = _unpack_marks(batch)
            marks = (doc_idx << 35) + marks
            if trial:
                doc_idx = (
                    pc.list_parent_indices(batch["rare"]).to_numpy().astype(np.int64)
                )
                marks = np.append(
                    marks[marks & 4 != 0],
                    (doc_idx << 35) + batch["rare"].flatten().to_numpy(),
                )
                marks.sort(kind="stable")
            positions, is_active = marks >> 3, marks & 2 != 0
            active_before = np.append(0, np.cumsum(is_active))
            selected = np.zeros(len(marks), bool)
            for min_offset, max_offset in (min_distance, max_distance), (
                -max_distance,
                -min_distance,
            ):
                low = positions.searchsorted(positions + min_offset)
                high = positions.searchsorted(positions + max_offset, "right")
                selected |= np.where(
                    is_active, high > low, active_before[high] > active_before[low]
                )
            selected, doc_idx = np.flatnonzero(selected), marks[selected] >> 35
            doc_starts = run_starts(doc_idx)
            run_bounds = np.append(
                run_starts(positions - np.arange(len(positions))), len(positions)
            )
            first = run_bounds[
                run_bounds.searchsorted(selected[doc_starts], "right") - 1
            ]
            last = (
                run_bounds[
                    run_bounds.searchsorted(
                        selected[np.roll(doc_starts, -1) - 1], "right"
                    )
                ]
                - 1
            )
            slice_start = np.maximum((positions[first] & 2**32 - 1) - margin, 0)
            slice_length = (positions[last] & 2**32 - 1) + margin - slice_start
            columns = {"doc_id": batch["doc_id"].take(doc_idx[doc_starts])}
            columns["marks"] = to_binary(marks[selected] - (doc_idx << 35), doc_starts)
            yield pa.record_batch(
                columns
                | {
                    "skipped": slice_start.astype(np.int32),
                    "taken": slice_length.astype(np.int32),
                }
            )

    return marked_docs.mapInArrow(
        filter_endpoints, "doc_id long, marks binary, skipped int, taken int"
    )


def _find_rare_endpoint_marks(
    seeds: DataFrame, lengths: range, text_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``mark`` for rare seeds bounding a stretch whose endpoints both occur in another document.

    Larger corpora share more seeds by chance. This filters out nearly all of them without reading any text.
    """

    def iter_records(
        batches: Iterator[pa.RecordBatch], sweep: int, sweeps: int
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            (doc_idx, marks), hashes = (
                _unpack_marks(batch),
                from_binary(batch["seeds"], np.uint64)[0],
            )
            doc_ids = batch["doc_id"].to_numpy()[doc_idx]
            positions = (doc_idx << 32) + (marks >> 3)
            rare_idx = np.flatnonzero(
                (marks & 4 == 0) & in_hash_partition(hashes, sweep, sweeps)
            )
            min_distance = lengths[0] - END_WORDS
            max_distance = lengths[-1] - END_WORDS
            for side, (low, high) in enumerate(
                [(min_distance, max_distance), (-max_distance, -min_distance)]
            ):
                for seed_idx, partner_idx in _iter_pair_batches(
                    positions.searchsorted(positions[rare_idx] + low),
                    positions.searchsorted(positions[rare_idx] + high, "right"),
                ):
                    flags = marks[rare_idx[seed_idx]] | marks[partner_idx]
                    seed_idx, partner_idx, flags = (
                        arr[flags & 2 != 0]
                        for arr in (rare_idx[seed_idx], partner_idx, flags)
                    )
                    # The high bits select the bucket, so all pairs for a seed are colocated and it is emitted once.
                    endpoint_keys = hashes[seed_idx] ^ (
                        mix64(hashes[partner_idx] + side) >> INNER_BITS
                    )
                    yield as_records(
                        _PARTNER_DTYPE,
                        endpoint_keys.view(np.int64),
                        doc_ids[seed_idx],
                        marks[seed_idx],
                        flags & 1 != 0,
                    )

    def match_bucket(seed_pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        seed_pairs = seed_pairs.take(sorted_order(seed_pairs["ends"]))
        doc_ids = seed_pairs["doc_id"]
        group_starts = run_starts(seed_pairs["ends"])
        counts = np.diff(group_starts, append=len(doc_ids))
        is_open_repeat = seed_pairs["is_open"] & (
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), counts)
        )
        has_match = np.repeat(
            np.logical_or.reduceat(is_open_repeat, group_starts), counts
        )
        marks = pa.table(
            {"doc_id": doc_ids[has_match], "mark": seed_pairs["mark"][has_match]}
        )
        yield from marks.group_by(marks.column_names, use_threads=False).aggregate(
            []
        ).to_batches()

    return _match_by_endpoints(
        seeds.where,
        iter_records,
        _PARTNER_DTYPE,
        match_bucket,
        "doc_id long, mark long",
        text_bytes,
    )


def _match_by_endpoints(
    filter_docs: Callable[[Column], DataFrame],
    iter_records: Callable[[Iterator[pa.RecordBatch], int, int], Iterator[np.ndarray]],
    layout: np.dtype,
    match_bucket: BucketMatcher,
    schema: str,
    text_bytes: int,
) -> DataFrame:
    """Partition records into buckets by their ``ends`` key and apply ``match_bucket`` to each bucket.

    ``filter_docs`` returns the rows of the documents that satisfy a condition, and ``iter_records`` yields the records
    of one sweep from those rows.
    """

    def measure_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"size": [sum(chunk.nbytes for chunk in iter_records(batches, 0, 1))]}
        )

    sample_sizes = materialize(
        filter_docs(F.xxhash64("doc_id") % _SIZING_STEP == 0).mapInArrow(
            measure_bytes, "size long"
        )
    )
    estimated_bytes = _SIZING_STEP * (sample_sizes.agg(F.sum("size")).first()[0] or 0)
    sweeps = 1 + estimated_bytes // max(
        2 * text_bytes,
        4 * get_shuffle_partitions(sample_sizes.sparkSession) * _BUCKET_BYTES,
    )

    def run_sweep(sweep: int) -> DataFrame:
        iter_sweep_records = partial(iter_records, sweep=sweep, sweeps=sweeps)
        return materialize(
            match_in_buckets(
                filter_docs(F.lit(True)),
                iter_sweep_records,
                layout,
                estimated_bytes // sweeps,
                match_bucket,
                schema,
            )
        )

    return reduce(DataFrame.union, map(run_sweep, range(sweeps)))


def _iter_seed_records(
    batches: Iterator[pa.RecordBatch], reach: int, sweep: int
) -> Iterator[np.ndarray]:
    """Yield the seed records of one sweep. ``place`` is four times the seed's word offset plus its coverage status."""
    for words in hashed_slices(batches):
        starts = np.flatnonzero(words.room() >= END_WORDS)
        seeds = span_hashes(words.hashes, starts, starts + END_WORDS)
        selected = np.flatnonzero(in_hash_partition(seeds, sweep, _NUM_PASSES))
        starts, seeds = starts[selected], seeds[selected]
        doc_idx = words.owners[starts]
        packed_positions = (
            4 * (starts - words.firsts[doc_idx])
            + _seed_coverage_status(words, reach)[starts]
        )
        yield as_records(
            _SEED_DTYPE, seeds.view(np.int64), words.ids[doc_idx], packed_positions
        )


def _seed_coverage_status(words: HashedWords, reach: int) -> np.ndarray:
    """Return the coverage status of the seed starting at each word, based on its text's ``covered`` spans."""
    status = np.full(len(words.hashes), _OPEN, np.int8)
    margin = max(reach - END_WORDS, 0)
    for row, start, end in zip(
        *(arr.tolist() for arr in _merge_covered_spans(words.rows["covered"]))
    ):
        span_status = status[words.firsts[row] + start :][
            : max(end - start - END_WORDS + 1, 0)
        ]
        left_margin = margin * (start > 0)
        right_margin = margin * (end < words.counts[row])
        span_status[:] = _NEAR
        span_status[left_margin : max(len(span_status) - right_margin, 0)] = _DEEP
    return status


def _iter_stretches(
    batches: Iterator[pa.RecordBatch],
    lengths: range,
    full_length: int,
    trial: bool,
    sweep: int,
    sweeps: int,
) -> Iterator[np.ndarray]:
    """Yield the stretches between pairs of a text's ``marks``, with endpoint and content hashes and word bitmasks.

    ``setting`` is the context hash, covering all words that a stretch could include if extended to ``full_length``.
    """
    for words in hashed_slices(batches):
        doc_idx, marks = _unpack_marks(words.rows)
        doc_offsets = words.firsts[:-1] - words.rows["skipped"].to_numpy()
        positions = doc_offsets[doc_idx] + (marks >> 3)
        hashes = words.hashes
        is_open, is_active, is_common = (marks & flag != 0 for flag in (1, 2, 4))
        seeds = span_hashes(hashes, positions, positions + END_WORDS)
        low = np.searchsorted(positions + END_WORDS, positions + lengths[0])
        high = np.searchsorted(
            positions + END_WORDS,
            np.minimum(positions + lengths[-1], words.firsts[doc_idx + 1]),
            "right",
        )
        # Within a repeated-word run, a stretch ends a multiple of the seed length from where it entered the run. It
        # also represents stretches that are a few words longer; that extra length is its slack.
        run_bounds = np.append(run_starts(hashes, words.owners), len(hashes))
        run_idx = np.searchsorted(run_bounds, positions, "right")
        run_before, run_after = (
            positions - run_bounds[run_idx - 1],
            run_bounds[run_idx] - positions - END_WORDS,
        )
        can_start, can_end = (
            (run_after < 0) | (distance % END_WORDS == 0)
            for distance in (run_after, run_before)
        )
        slack = np.where(run_after < 0, 0, END_WORDS - 1)
        end_idx = np.flatnonzero(can_end)
        mixed_seeds = mix64(seeds)
        ends_before = np.append(0, np.cumsum(can_end))
        can_start &= in_hash_partition(mixed_seeds, sweep, sweeps)
        for first, last in _iter_pair_batches(
            ends_before[low], ends_before[np.where(can_start, high, low)]
        ):
            last = end_idx.take(last)
            endpoint_keys = mix64(mixed_seeds.take(first) + seeds.take(last))
            is_candidate = is_active.take(first) | is_active.take(last)
            if trial:
                is_sampled = (endpoint_keys >> 32).astype(np.uint32) % _TRIAL_STEP == 0
                is_candidate &= is_sampled | ~(
                    is_common.take(first) & is_common.take(last)
                )
            if not (candidate_idx := np.flatnonzero(is_candidate)).size:
                continue
            first, last = first[candidate_idx], last[candidate_idx]
            starts, ends = positions[first], positions[last] + END_WORDS
            margin, stretch_doc_idx = (
                np.maximum(full_length - (ends - starts), 0),
                doc_idx[first],
            )
            context_starts = np.maximum(starts - margin, words.firsts[stretch_doc_idx])
            context_ends = np.minimum(ends + margin, words.firsts[stretch_doc_idx + 1])
            fingerprints = span_hashes(
                hashes,
                np.stack([starts, context_starts]),
                np.stack([ends, context_ends]),
            ).view(np.int64)
            context_hashes = (
                fingerprints[1] + (starts - context_starts) + (margin << 32)
            )
            has_open = is_open[first] | is_open[last]
            # Deduplicate by context hash within each document, but keep all open stretches.
            selected, order = has_open.copy(), sorted_order(
                dedup_keys := context_hashes + (stretch_doc_idx << 48)
            )
            selected[order[run_starts(dedup_keys[order])]] = True
            selected = np.flatnonzero(selected)
            first, last, starts, ends, stretch_doc_idx = (
                arr[selected] for arr in (first, last, starts, ends, stretch_doc_idx)
            )
            columns = {
                "ends": endpoint_keys[candidate_idx[selected]].view(np.int64),
                "wording": fingerprints[0][selected],
                "setting": context_hashes[selected],
                "doc_id": words.ids[stretch_doc_idx],
                "at": starts - doc_offsets[stretch_doc_idx],
                "length": ends - starts,
                "slack": slack[first] + slack[last],
                "is_open": has_open[selected],
                "on_trial": is_common[first] & is_common[last] & trial,
            }
            stretches = np.zeros(len(selected), _STRETCH_DTYPE)
            for name, column in columns.items():
                stretches[name] = column
            stretches["masks"] = _word_masks(*_restrict_to_spans(hashes, starts, ends))
            if (in_run := np.flatnonzero(columns["slack"])).size:
                stretches["counts"][in_run] = _word_counts(
                    *_restrict_to_spans(hashes, starts[in_run], ends[in_run])
                )
            yield stretches


def _filter_candidate_stretches(stretches: np.ndarray) -> np.ndarray:
    """Keep endpoint groups that have multiple distinct content hashes and at least one open stretch.

    The result is sorted by endpoints, content hash, context hash, document and position.
    """
    order = sorted_order(endpoint_keys := np.ascontiguousarray(stretches["ends"]))
    content_hashes = stretches["wording"][order]
    group_starts = run_starts(endpoint_keys[order])
    is_candidate = np.minimum.reduceat(
        content_hashes, group_starts
    ) < np.maximum.reduceat(content_hashes, group_starts)
    is_candidate &= np.logical_or.reduceat(stretches["is_open"][order], group_starts)
    selected = order[np.repeat(is_candidate, np.diff(group_starts, append=len(order)))]
    sort_keys = (
        stretches[name][selected]
        for name in ("ends", "wording", "setting", "doc_id", "at")
    )
    return stretches.take(selected[sorted_order(*sort_keys)])


def _match_similar_stretches(
    stretches: np.ndarray, min_words: int, max_edit_rate: float
) -> Iterator[pa.RecordBatch]:
    """Pair the open stretches from :func:`_filter_candidate_stretches` with earlier ones.

    Stretches with identical content are grouped, so each pair of distinct contents is compared once.
    """
    endpoint_keys, content_hashes, doc_ids = (
        np.ascontiguousarray(stretches[name]) for name in ("ends", "wording", "doc_id")
    )
    # Deduplicate sources by content and context, keeping the first occurrence.
    source_idx = run_starts(content_hashes, stretches["setting"])
    earliest_first = source_idx[
        sorted_order(endpoint_keys[source_idx], doc_ids[source_idx])
    ]
    rank = np.arange(len(earliest_first)) - np.searchsorted(
        endpoint_keys[earliest_first], endpoint_keys[earliest_first]
    )
    source_idx = np.sort(
        earliest_first[(rank < _TRIAL_SOURCES) | ~stretches["on_trial"][earliest_first]]
    )
    target_idx = np.flatnonzero(stretches["is_open"])
    target_bounds, source_bounds = (
        np.append(run_starts(content_hashes[idx]), len(idx))
        for idx in (target_idx, source_idx)
    )
    targets, sources = (
        {
            name: np.ascontiguousarray(records[name])
            for name in ("ends", "wording", "masks", "counts", "length", "slack")
        }
        for records in map(
            stretches.take,
            (target_idx[target_bounds[:-1]], source_idx[source_bounds[:-1]]),
        )
    )
    max_target_id = np.maximum.reduceat(doc_ids[target_idx], target_bounds[:-1])
    min_source_id = np.minimum.reduceat(doc_ids[source_idx], source_bounds[:-1])

    # An edit changes the length by at most one word, so only stretches of similar length are paired.
    target_group, source_group = (
        np.searchsorted(endpoint_keys, side["ends"]) << 32
        for side in (targets, sources)
    )
    by_length, max_edits = sorted_order(
        source_keys := source_group + sources["length"]
    ), max_edit_rate * (targets["length"] + targets["slack"])
    source_keys = source_keys[by_length]
    target_keys = target_group + targets["length"]
    max_edits = max_edits.astype(np.int64)
    for target_rows, source_rows in _iter_pair_batches(
        source_keys.searchsorted(target_keys - max_edits),
        source_keys.searchsorted(target_keys + max_edits, "right"),
    ):
        source_rows = by_length.take(source_rows)
        eligible = np.flatnonzero(
            (min_source_id[source_rows] < max_target_id[target_rows])
            & (targets["wording"][target_rows] != sources["wording"][source_rows])
        )
        target_rows, source_rows = _filter_by_edit_bounds(
            targets,
            sources,
            target_rows[eligible],
            source_rows[eligible],
            min_words,
            max_edit_rate,
        )
        for pair_idx, target_pos in _iter_pair_batches(
            target_bounds[target_rows], target_bounds[target_rows + 1]
        ):
            for occurrence_idx, source_pos in _iter_pair_batches(
                source_bounds[source_rows[pair_idx]],
                source_bounds[source_rows[pair_idx] + 1],
            ):
                later = target_idx[target_pos[occurrence_idx]]
                earlier = source_idx[source_pos]
                if (is_ordered := doc_ids[earlier] < doc_ids[later]).any():
                    yield _group_by_document_pair(
                        stretches, later[is_ordered], earlier[is_ordered]
                    )


def _filter_by_edit_bounds(
    targets: dict,
    sources: dict,
    target_rows: np.ndarray,
    source_rows: np.ndarray,
    min_words: int,
    max_edit_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs of ``target_rows`` and ``source_rows`` that the lower bounds on edit distance do not rule out."""

    def popcount(masks: np.ndarray) -> np.ndarray:
        return sum(np.bitwise_count(masks).T, np.int32(0))

    # An edit clears at most one bit from the masks of either side.
    max_edits = max_edit_rate * (
        targets["length"][target_rows] + targets["slack"][target_rows]
    )
    target_masks = targets["masks"].take(target_rows, 0)
    source_masks = sources["masks"].take(source_rows, 0)
    target_bit_count = popcount(target_masks)
    min_edits = np.maximum(target_bit_count, popcount(source_masks)) - popcount(
        target_masks & source_masks
    )
    # Short runs of the same few words differ only in length, which is not evidence of an edited passage around them.
    is_run = (
        (targets["length"][target_rows] < min_words)
        & (min_edits == 0)
        & (target_bit_count <= END_WORDS)
    )
    selected = np.flatnonzero((min_edits <= max_edits) & ~is_run)
    target_rows = target_rows[selected]
    source_rows = source_rows[selected]

    # A whole run sets only one bit, so compare word counts for runs. An alignment may add a seed length at either end.
    target_length = targets["length"][target_rows]
    source_length = sources["length"][source_rows]
    max_length = np.maximum(target_length, source_length)
    overlap = np.minimum(
        targets["counts"].take(target_rows, 0), sources["counts"].take(source_rows, 0)
    ).sum(1, np.uint8)
    has_counts = (targets["slack"][target_rows] > 0) & (max_length < 256)
    selected = ~has_counts | (
        max_length - overlap <= max_edit_rate * (target_length + 2 * END_WORDS)
    )
    return target_rows[selected], source_rows[selected]


def _group_by_document_pair(
    stretches: np.ndarray, later: np.ndarray, earlier: np.ndarray
) -> pa.RecordBatch:
    doc_ids = stretches["doc_id"]
    order = np.lexsort((doc_ids[earlier], doc_ids[later]))
    later, earlier = later[order], earlier[order]
    group_starts = run_starts(doc_ids[later], doc_ids[earlier])
    spans = np.column_stack(
        [
            stretches[name][side]
            for side in (later, earlier)
            for name in ("length", "at")
        ]
    )
    span_lists = pa.ListArray.from_arrays(
        4 * np.append(group_starts, len(order)).astype(np.int32), spans.ravel()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[later[group_starts]],
            "source_id": doc_ids[earlier[group_starts]],
            "open": span_lists,
        }
    )


def _iter_pair_batches(
    low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``low[i] <= j < high[i]``, in batches of bounded size."""
    indexes = np.flatnonzero(high > low)
    sizes = (high - low)[indexes]
    batch_starts = run_starts(np.cumsum(sizes) // _PAIR_BATCH_SIZE).tolist()
    for batch_slice in map(slice, batch_starts, [*batch_starts[1:], len(indexes)]):
        idx = indexes[batch_slice]
        counts = sizes[batch_slice]
        yield np.repeat(idx, counts), np.arange(counts.sum()) + np.repeat(
            high[idx] - np.cumsum(counts), counts
        )


def _restrict_to_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes inside the spans, and the span offsets rebased to them. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    skipped = np.cumsum(np.maximum(starts - np.append(0, max_ends[:-1]), 0))
    shifts = np.repeat(skipped, np.diff(max_ends - skipped, prepend=0))
    return (
        hashes.take(np.arange(len(shifts)) + shifts),
        starts - skipped,
        ends - skipped,
    )


def _word_masks(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute 64-bit masks for each span, where each word sets one bit in one of the masks.

    Uses a sparse table: masks are built for all power-of-two lengths, and two overlapping ones cover any other span.
    """
    bits = np.zeros((len(hashes), _MASKS), np.uint64)
    masks = np.empty((len(starts), _MASKS), np.uint64)
    bits[np.arange(len(hashes)), (hashes >> 6) % _MASKS] = np.uint64(1) << (hashes & 63)
    lengths = ends - starts
    for width in (2**level for level in range(int(lengths.max()).bit_length())):
        if half := width // 2:
            bits = bits[:-half] | bits[half:]
        span_idx = np.flatnonzero((width <= lengths) & (lengths < 2 * width))
        masks[span_idx] = bits.take(starts[span_idx], 0) | bits.take(
            ends[span_idx] - width, 0
        )
    return masks


def _word_counts(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a hashed word histogram of one-byte counters for each span. Only valid for spans under 256 words."""
    one_hot = np.zeros((len(hashes) + 1, _COUNTERS), np.uint8)
    one_hot[np.arange(1, len(one_hot)), (hashes >> 8) % _COUNTERS] = 1
    prefix_sums = np.cumsum(one_hot.view(np.uint64), 0)
    return (prefix_sums.take(ends, 0) - prefix_sums.take(starts, 0)).view(np.uint8)
