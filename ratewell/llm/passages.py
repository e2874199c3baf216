"""Detect verbatim and lightly edited passages repeated across documents, using seed-chain-align.

1. Sample short k-mer seeds from every text and join them to their first occurrence in the corpus.
2. A short seed's first occurrence may lie outside the target passage. Where all short seeds are shared, also join
   every k-mer of the full passage length, so that no verbatim repeat can be missed.
3. Chain the collinear matches of each (document, source) pair, with a gap penalty.
4. Align each chain word by word. Only the chunks of the two texts around the chain are shuffled to that task.
5. The steps above handle exact duplicates and most light edits cheaply. Search the uncovered text again without
   sampling: every five-word k-mer is a seed, and any two seeds match all earlier documents that contain both.
6. In a large near-duplicate cluster that would generate all pairs. A trial pass therefore first matches stretches
   (spans between two seeds) with frequent seeds against only the earliest documents that contain them. Stretches
   that remain uncovered are then matched against all such documents.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewell.llm.chaining import (
    Alignment,
    Match,
    align,
    align_between,
    collinear_chains,
    merge_matches,
)
from ratewell.llm.frames import (
    materialize,
    deduplicate_by_id,
    pack_rows,
    unpack_rows,
    exclude_ids,
)
from ratewell.llm.seeds import full_length_seeds, minimizer_seeds, with_first_occurrence
from ratewell.llm.spans import SPAN_FIELDS, merge_spans, remove_spans
from ratewell.llm.stretches import (
    END_WORDS,
    find_shared_seeds,
    similar_stretches,
    exclude_covered_repeats,
)
from ratewell.llm.word_hashes import with_word_hashes
from ratewell.llm.words import Words, text_slices
from ratewell.session import session_options
from ratewell.sources.scratch import MAX_BROADCAST_ROWS, broadcast_if_small
from ratewell.sources.tables import spread

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PIECE_WORDS = 128
_FOUND = (
    "doc_id",
    *SPAN_FIELDS,
    "source_doc_id",
    *(f"source_{name}" for name in SPAN_FIELDS),
    "edits",
)
_ROWS_AT_ONCE = 1024
_FIRST_SOURCES = 16
_Aligner = Callable[["_Excerpt", "_Excerpt", pa.Array], Iterator[Alignment]]


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 8,
    window: int = 16,
) -> DataFrame:
    """Return one row per passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    The output has ``doc_id`` and the passage's ``start_word``, ``end_word``, ``start_char`` and ``end_char``
    (zero-based, end-exclusive); the same columns for its source, prefixed ``source_``; ``edits``, the number of
    word-level edits between the two; and ``identity``, one minus the edits per word, which is at least
    ``min_identity``. Case and punctuation are ignored. A passage nested in a longer one in the same document is
    dropped.

    Every verbatim repeat is covered. An edited repeat is guaranteed to be found, regardless of which other documents
    contain parts of it, if it has an edited span of 0.6 to 2 times ``min_words`` that meets ``min_identity`` and
    begins and ends with five unedited words. ``seed_words`` and ``window`` control sampling in the cheap first pass
    and do not affect this guarantee.

    Null, empty and short texts yield no passages, and repeats within one document are not reported. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are dropped, and other columns are ignored.
    """
    if min_words < seed_words + window - 1 or not 0 < min_identity < 1:
        raise ValueError(
            "A passage must hold a whole window of seeds, and the identity lies between 0 and 1."
        )
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    # Arrow batches for Python are held off-heap in several copies. Every step that uses them runs inside this block.
    with session_options(
        docs.sparkSession,
        {_BATCH_BYTES: docs.sparkSession.conf.get(_BATCH_BYTES, "2m")},
    ):
        hashed = materialize(
            with_word_hashes(spread(texts).withColumn("bytes", F.octet_length("text")))
        )
        found, originals = _sampled_search(
            texts, hashed, min_words, min_identity, seed_words, window
        )
        return _drop_nested_passages(
            _with_remaining_passages(
                found, spread(texts), originals, min_words, min_identity
            )
        )


def remove_repeated_passages(docs: DataFrame, **options: object) -> DataFrame:
    """Remove the passages that :func:`find_repeated_passages` reports with ``options``, keeping first occurrences.

    Rows are deduplicated by id. Rows with a null id pass through unchanged.
    """
    unique_docs = deduplicate_by_id(docs)
    passages = find_repeated_passages(unique_docs, **options)
    spans = passages.groupBy("doc_id").agg(
        merge_spans(F.collect_list(F.struct(*SPAN_FIELDS))).alias("spans")
    )
    rows = pack_rows(unique_docs, doc_id=F.col("doc_id")).join(spans, "doc_id", "left")
    text = remove_spans(F.col("row.text"), F.col("spans"))
    return unpack_rows(
        rows.withColumn("row", F.col("row").withField("text", text))
    ).union(docs.filter("doc_id IS NULL"))


def _sampled_search(
    texts: DataFrame,
    hashed: DataFrame,
    min_words: int,
    min_identity: float,
    seed_words: int,
    window: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the passages found from sampled and full-length seeds, and ``hashed`` without exact duplicates."""
    # The sampled seeds of a verbatim passage span at least this many words, from the first seed to the last.
    min_span = min_words - 2 * (window - 1)
    has_min_span = F.max("end") - F.min("start") >= min_span

    sampled = with_first_occurrence(
        minimizer_seeds(hashed, seed_words, window, min_words), with_places=True
    )
    doc_stats = sampled.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.when(~F.col("is_whole"), F.col("places")))).alias(
            "shared"
        ),
        F.bool_or(F.col("is_whole") & (F.col("source_id") < F.col("doc_id"))).alias(
            "is_copy"
        ),
        has_min_span.alias("is_suspect"),
    )
    candidates = materialize(doc_stats.filter("is_suspect"))
    # An exact duplicate only needs its whole-text seed.
    shared_positions = candidates.filter("NOT is_copy").select("doc_id", "shared")
    candidate_texts = hashed.join(
        broadcast_if_small(shared_positions.select("doc_id")), "doc_id", "left_semi"
    )
    overlapping_texts = candidate_texts.join(shared_positions, "doc_id")
    full_length = with_first_occurrence(
        full_length_seeds(overlapping_texts, seed_words, window, min_words)
    )
    minimizer_matches = exclude_ids(
        sampled.filter("NOT is_whole"), candidates.filter("is_copy")
    )
    pairs = (
        minimizer_matches.unionByName(sampled.filter("is_whole"))
        .drop("places")
        .unionByName(full_length)
        .filter("source_id < doc_id")
        .groupBy("doc_id", "source_id")
        .agg(
            F.flatten(F.collect_list("seeds")).alias("seeds"),
            has_min_span.alias("wide"),
        )
        .filter("wide")
    )
    chains = materialize(_build_chains(pairs, min_span, min_words))
    aligner = partial(
        _align_chains, penalty=min_identity / (1 - min_identity), min_words=min_words
    )
    # A source may not be a candidate itself: its seeds are closer together than those of a text with inserted words.
    found = materialize(
        _align_pairs(
            chains, _split_into_chunks(_paired_texts(spread(texts), chains)), aligner
        )
    )
    # Exact duplicates are already covered, and add no matches beyond those of their originals.
    return found, exclude_ids(hashed, candidates.filter("is_copy"))


def _with_remaining_passages(
    found: DataFrame,
    texts: DataFrame,
    hashed: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Add the passages around all similar stretches that have an endpoint not covered by ``found``."""
    text_bytes = hashed.agg(F.sum("bytes")).first()[0] or 0
    seeds = find_shared_seeds(
        _with_covered_spans(hashed, found), text_bytes, reach=2 * min_words
    )
    trial_pairs = similar_stretches(
        hashed, seeds, text_bytes, min_words, min_identity, trial=True
    )
    found = _with_aligned_stretches(found, trial_pairs, texts, min_words, min_identity)
    seeds = exclude_covered_repeats(_with_covered_spans(seeds, found))
    remaining_pairs = similar_stretches(
        hashed, seeds, text_bytes, min_words, min_identity, trial=False
    )
    return _with_aligned_stretches(
        found, remaining_pairs, texts, min_words, min_identity
    )


def _with_aligned_stretches(
    found: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Align the ``open`` stretches of each document pair and add the resulting passages to ``found``.

    Each document is aligned with its top-ranked sources first, and with more in each round, until its stretches are
    covered or no sources remain. A passage that occurs in many documents is thus aligned with only a few of them.
    """
    aligner = partial(
        _align_stretches, penalty=min_identity / (1 - min_identity), min_words=min_words
    )
    source_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc(F.size("open")), "source_id")
    )
    max_sources = _FIRST_SOURCES
    while not (ranked := materialize(pairs.withColumn("place", source_rank))).isEmpty():
        top_pairs = ranked.filter(F.col("place") <= max_sources)
        chunks = _split_into_chunks(_paired_texts(texts, top_pairs))
        new_passages = materialize(
            _align_pairs(
                _with_context_chunks(top_pairs, 2 * min_words), chunks, aligner
            )
        )
        pairs = _filter_uncovered_pairs(
            _with_covered_spans(
                ranked.filter(F.col("place") > max_sources), new_passages
            )
        )
        found = found.union(new_passages)
        max_sources = max_sources**2
    return found


def _with_covered_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add a ``covered`` column with the start and end word of each passage in ``found`` for the row's document."""
    spans = found.groupBy("doc_id").agg(
        F.collect_set(F.array("start_word", "end_word")).alias("covered")
    )
    return rows.join(
        spans.hint("broadcast") if found.count() <= MAX_BROADCAST_ROWS else spans,
        "doc_id",
        "left",
    )


def _filter_uncovered_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the ``open`` stretches with an endpoint outside the ``covered`` spans, and drop pairs that have none."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uncovered = []
            for flat_stretches, covered in zip(batch["open"], batch["covered"]):
                stretches = flat_stretches.values.to_numpy().reshape(-1, 4)
                seed_starts = np.stack(
                    [stretches[:, 1], stretches[:, 1] + stretches[:, 0] - END_WORDS]
                )
                starts, ends = np.array(sorted([[-1, -1], *(covered.as_py() or ())])).T
                covered_ends = np.maximum.accumulate(ends)[
                    np.searchsorted(starts, seed_starts, "right") - 1
                ]
                uncovered.append(
                    stretches[(covered_ends < seed_starts + END_WORDS).any(0)].ravel()
                )
            out = batch.select(["doc_id", "source_id"]).append_column(
                "open", pa.array(uncovered, pa.list_(pa.int32()))
            )
            yield out.filter([len(values) > 0 for values in uncovered])

    return pairs.mapInArrow(
        filter_batches, "doc_id long, source_id long, open array<int>"
    )


def _with_context_chunks(pairs: DataFrame, margin: int) -> DataFrame:
    """Select the ``open`` stretches as ``chains`` and add both texts' chunk ids within ``margin`` words of them."""

    def get_chunk_ids(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lower = np.maximum(starts - margin, 0) // _PIECE_WORDS
        upper = (starts + lengths + margin) // _PIECE_WORDS + 1
        return np.flatnonzero(
            np.cumsum(
                np.bincount(lower, minlength=upper.max() + 1) - np.bincount(upper)
            )
        )

    def add_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_spans = [
                flat_stretches.values.to_numpy().reshape(-1, 2, 2)
                for flat_stretches in batch["chains"]
            ]
            for side, name in enumerate(("pieces", "source_pieces")):
                chunk_ids = pa.array(
                    [get_chunk_ids(*spans[:, side].T) for spans in pair_spans],
                    pa.list_(pa.int64()),
                )
                batch = batch.append_column(name, chunk_ids)
            yield batch

    schema = "doc_id long, source_id long, chains array<int>, pieces array<long>, source_pieces array<long>"
    return pairs.selectExpr("doc_id", "source_id", "open AS chains").mapInArrow(
        add_chunk_ids, schema
    )


def _build_chains(pairs: DataFrame, min_span: int, margin: int) -> DataFrame:
    """Build each pair's ``chains`` of at least ``min_span`` words, with both texts' chunk ids within ``margin`` words.

    The chains are flattened into one array, each encoded as its match count followed by three integers per match.
    """

    def get_chunk_ids(ranges: Iterable[tuple[int, int]]) -> list[int]:
        bounds = {
            ((start - margin) // _PIECE_WORDS, (end + margin) // _PIECE_WORDS)
            for start, end in ranges
        }
        return sorted(
            {
                chunk_id
                for first, last in bounds
                for chunk_id in range(max(first, 0), last + 1)
            }
        )

    def chain_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, src_id, seeds in zip(
                batch["doc_id"], batch["source_id"], batch["seeds"]
            ):
                chains, spans, src_spans = [], [], []
                for matches in collinear_chains(
                    merge_matches(*seeds.values.to_numpy().reshape(-1, 3).T)
                ):
                    (start, src_start, _), (last_start, src_last_start, length) = (
                        matches[0],
                        matches[-1],
                    )
                    if last_start + length - start >= min_span:
                        spans.append((start, last_start + length))
                        src_spans.append((src_start, src_last_start + length))
                        chains.append(len(matches))
                        for match in matches:
                            chains += match
                if chains:
                    rows.append(
                        (
                            doc_id.as_py(),
                            src_id.as_py(),
                            chains,
                            get_chunk_ids(spans),
                            get_chunk_ids(src_spans),
                        )
                    )
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)),
                    ["doc_id", "source_id", "chains", "pieces", "source_pieces"],
                )

    chain_fields = "chains array<long>, pieces array<long>, source_pieces array<long>"
    return pairs.mapInArrow(
        chain_matches, f"doc_id long, source_id long, {chain_fields}"
    )


def _paired_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the texts that appear in ``pairs`` as either document or source."""
    ids = materialize(
        pairs.selectExpr("explode(array(doc_id, source_id)) AS doc_id").distinct()
    )
    return texts.join(broadcast_if_small(ids), "doc_id")


def _split_into_chunks(texts: DataFrame) -> DataFrame:
    """Split texts at word boundaries into numbered chunks, each with its starting character offset."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in text_slices(batch["text"]):
                words = Words(text_slice)
                chunk_ids, offsets = np.divmod(
                    np.arange(len(words.owners)) - words.firsts[words.owners],
                    _PIECE_WORDS,
                )
                splits = np.flatnonzero(offsets == 0)
                starts, ends, doc_idx = (
                    words.starts[splits],
                    words.ends[np.roll(splits, -1) - 1],
                    words.owners[splits],
                )
                chunks = pa.array(
                    [words.joined[start:end] for start, end in zip(starts, ends)],
                    pa.string(),
                )
                cols = [
                    batch["doc_id"][rows].take(doc_idx),
                    chunk_ids[splits],
                    starts - words.origins[doc_idx],
                    chunks,
                ]
                yield pa.record_batch(cols, ["owner", "piece", "first_char", "text"])

    return texts.select("doc_id", "text").mapInArrow(
        split_batches, "owner long, piece long, first_char long, text string"
    )


class _TextChunk(NamedTuple):
    """A chunk of either text in a pair. ``words`` has three rows: hashes, and start and end character offsets."""

    doc_id: int
    source_id: int
    owner: int
    piece: int
    words: np.ndarray
    chains: pa.ListScalar


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextChunk]:
    """Tokenize the chunks of many pairs in bulk and yield them one at a time."""
    for batch in batches:
        for rows, text_slice in text_slices(batch["text"]):
            words, batch_slice = Words(text_slice), batch[rows]
            offsets = (batch_slice["first_char"].to_numpy() - words.origins[:-1])[
                words.owners
            ]
            table = np.stack(
                [
                    words.hashes().view(np.int64),
                    words.starts + offsets,
                    words.ends + offsets,
                ]
            )
            keys = (
                batch_slice[name].to_numpy().tolist()
                for name in ("doc_id", "source_id", "owner", "piece")
            )
            chunk_tables = (
                table[:, start:end] for start, end in pairwise(words.firsts.tolist())
            )
            # Keep the chains in Arrow: as Python lists they would use many times the memory of the batch.
            yield from map(_TextChunk, *keys, chunk_tables, batch_slice["chains"])


class _Excerpt:
    """Words from selected chunks of one text, indexed from the first chunk. Gaps between chunks never match."""

    def __init__(self, chunks: list[_TextChunk], filler: int):
        self.first_word = chunks[0].piece * _PIECE_WORDS
        offsets = [chunk.piece * _PIECE_WORDS - self.first_word for chunk in chunks]
        table = np.full((3, offsets[-1] + chunks[-1].words.shape[1]), filler)
        for offset, chunk in zip(offsets, chunks):
            table[:, offset : offset + chunk.words.shape[1]] = chunk.words
        self.words = table[0].tolist()
        self._starts = table[1]
        self._ends = table[2]

    def span(self, start: int, end: int) -> tuple[int, int, int, int]:
        return (
            self.first_word + start,
            self.first_word + end,
            self._starts[start],
            self._ends[end - 1],
        )


def _align_chains(
    text: _Excerpt, source: _Excerpt, chains: pa.Array, penalty: float, min_words: int
) -> Iterator[Alignment]:
    covered = bytearray(len(text.words))
    short_alignments = set()
    values = iter(chains.to_numpy().tolist())
    triples = zip(values, values, values)
    for size in values:
        chain = [
            (pos - text.first_word, src_pos - source.first_word, n)
            for pos, src_pos, n in islice(triples, size)
        ]
        if all([covered.find(0, pos, pos + length) < 0 for pos, _, length in chain]):
            continue
        chain = list(map(Match._make, chain))
        if any(alignment.holds(chain) for alignment in short_alignments):
            continue
        for alignment in align(text.words, source.words, chain, penalty):
            if alignment.end - alignment.start < min_words:
                short_alignments.add(alignment)
            else:
                covered[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
                yield alignment


def _align_stretches(
    text: _Excerpt, source: _Excerpt, listed: pa.Array, penalty: float, min_words: int
) -> Iterator[Alignment]:
    """Align each stretch between its two end seeds, longest first, skipping those an earlier alignment resolves."""
    stretches = listed.to_numpy().reshape(-1, 4)
    length, pos, src_length, src_pos = stretches[np.lexsort(stretches.T[::-1])].T
    pos = pos - text.first_word
    src_pos = src_pos - source.first_word
    pending = np.stack(
        [pos, src_pos, pos + length - END_WORDS, src_pos + src_length - END_WORDS]
    )
    covered = np.zeros(len(text.words), bool)
    while pending.size:
        seed_starts = pending[:, -1].tolist()
        pending = pending[:, :-1]
        anchors = Match(*seed_starts[:2], END_WORDS), Match(*seed_starts[2:], END_WORDS)
        for alignment in align_between(
            text.words, source.words, anchors, penalty, min_words
        ):
            first, src_first, last, src_last = pending
            if alignment.end - alignment.start < min_words:
                resolved = (alignment.start <= first) & (
                    last + END_WORDS <= alignment.end
                )
                resolved &= (alignment.source_start <= src_first) & (
                    src_last + END_WORDS <= alignment.source_end
                )
            else:
                covered[alignment.start : alignment.end] = True
                resolved = np.all(
                    [
                        covered[start + i]
                        for start in (first, last)
                        for i in range(END_WORDS)
                    ],
                    0,
                )
                yield alignment
            pending = pending[:, ~resolved]


def _align_pairs(chains: DataFrame, chunks: DataFrame, aligner: _Aligner) -> DataFrame:
    def align_pair(
        doc_id: int, source_id: int, rows: list[_TextChunk]
    ) -> Iterator[tuple]:
        text = _Excerpt([row for row in rows if row.owner == doc_id], filler=0)
        source = _Excerpt([row for row in rows if row.owner == source_id], filler=1)
        flat_chains = next(row.chains.values for row in rows if row.chains.is_valid)
        for start, end, *source_span, edits in aligner(text, source, flat_chains):
            yield doc_id, *text.span(start, end), source_id, *source.span(
                *source_span
            ), edits

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = groupby(_read_chunks(batches), attrgetter("doc_id", "source_id"))
        for passages in batched(
            (row for key, group in pairs for row in align_pair(*key, list(group))),
            _ROWS_AT_ONCE,
        ):
            yield pa.record_batch(list(np.array(passages, np.int64).T), list(_FOUND))

    chunk_keys_expr = """posexplode(concat(
        transform(pieces, piece -> named_struct('owner', doc_id, 'piece', piece)),
        transform(source_pieces, piece -> named_struct('owner', source_id, 'piece', piece))))"""
    return (
        chains.selectExpr("doc_id", "source_id", "chains", chunk_keys_expr)
        .selectExpr(
            "doc_id", "source_id", "col.*", "if(pos = 0, chains, NULL) AS chains"
        )
        .join(chunks, ["owner", "piece"])
        .repartition("doc_id", "source_id")
        .sortWithinPartitions("doc_id", "source_id", "piece")
        .mapInArrow(align_batches, ", ".join(f"{name} long" for name in _FOUND))
        .withColumns(
            {
                name: F.col(name).cast("int")
                for name in _FOUND
                if not name.endswith("doc_id")
            }
        )
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    sort_keys = [
        "start_word",
        F.desc("end_word"),
        "edits",
        "source_doc_id",
        "source_start_word",
    ]
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", F.max("end_word").over(preceding_rows))
        .filter("reached IS NULL OR reached < end_word")
        .selectExpr(*_FOUND, "1 - edits / (end_word - start_word) AS identity")
    )
