"""Encode texts as word hashes, so that a multi-pass search only tokenises them once."""

import gc
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewell.llm.buckets import from_binary, to_binary
from ratewell.llm.words import Words, run_starts, text_slices

_SLICE_WORDS = 2**15
_SLICE_ROWS = 512


def with_word_hashes(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``word_hashes`` (eight bytes per word). No-op if ``word_hashes`` already exists."""
    if "word_hashes" in df.columns:
        return df

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                words = Words(texts)
                passthrough = batch[row_slice].drop_columns("text")
                yield passthrough.append_column(
                    "word_hashes", to_binary(words.hashes(), words.firsts[:-1])
                )

    return df.mapInArrow(
        hash_batches, df.drop("text").schema.add("word_hashes", "binary")
    )


class HashedWords:
    """The ``word_hashes`` of a record batch, flattened into one array."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.ids = rows["doc_id"].to_numpy()
        # ``firsts`` and ``counts`` hold each text's word offset and word count; ``owners`` maps words to text indices.
        self.hashes, self.firsts = from_binary(rows["word_hashes"], np.uint64)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(rows)), self.counts)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self.hashes))


def hashed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[HashedWords]:
    """Yield size-bounded slices of consecutive rows, without splitting any row's words across slices."""
    _freeze_worker_gc()
    for batch in batches:
        counts = np.diff(from_binary(batch["word_hashes"], np.uint64)[1])
        slice_starts = run_starts(
            np.cumsum(np.maximum(counts, _SLICE_WORDS // _SLICE_ROWS)) // _SLICE_WORDS
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield HashedWords(batch[start:end])


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection that follows every task. Runs once per Python worker."""
    gc.collect()
    gc.freeze()
