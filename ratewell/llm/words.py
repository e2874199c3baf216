"""Vectorised tokenisation and word hashing within a Spark task.

Texts are processed in size-bounded slices, so task memory scales with the longest text rather than the partition size.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_BYTES = 2**18
_SLICE_ROWS = 512
_HASH_BASE = 0x9E3779B97F4A7C15


def word_character(character: str) -> str:
    """Lowercase a letter, digit or combining mark; return an empty string for any other character."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LNM" else ""


class Words:
    """A batch of texts tokenised into flat arrays. A word is a maximal run of characters that ``normalise`` keeps."""

    def __init__(
        self, texts: Sequence[str], normalise: Callable[[str], str] = word_character
    ):
        self.joined = "".join(f"\n{text}\n" for text in texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.int32).astype(
            np.intp
        )
        lookup = np.bincount(self.codes)
        unique_codes = np.flatnonzero(lookup)
        lookup[unique_codes] = [
            ord(normalise(chr(code)) or "\0") for code in unique_codes.tolist()
        ]
        self.folded = lookup.astype(np.uint32).take(self.codes)
        boundaries = np.flatnonzero(np.diff(self.folded != 0, prepend=False))
        # Character offsets into ``joined``: the start and end of each word, and the start of each text.
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.origins = np.cumsum([1, *(len(text) + 2 for text in texts)])
        # ``firsts`` and ``counts`` hold each text's word offset and word count; ``owners`` maps words to text indices.
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.folded, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the normalised strings of the selected words."""
        folded = self.folded.tobytes().decode("utf-32-le")
        return [
            folded[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.firsts[self.owners + 1] - np.arange(len(self.owners))

    def single_spaced(self) -> np.ndarray:
        """Return the ``folded`` indices of each text's words, with one separator before, between and after them."""
        mask = self.folded != 0
        mask[self.ends] = mask[self.origins[:-1] - 1] = True
        return np.flatnonzero(mask)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each ``values[start:end]``, in constant time per span."""
    powers, inverses = (
        _default_powers()
        if len(values) < 2 * _SLICE_BYTES
        else _powers(len(values) + 1)
    )
    prefix_sums = np.empty(len(values) + 1, np.uint64)
    prefix_sums[0], prefix_sums[1:] = 0, values
    prefix_sums[1:] *= powers[: len(values)]
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums.take(ends) - prefix_sums.take(starts)) * inverses.take(starts)
    )


def _powers(count: int) -> np.ndarray:
    """Return two rows of ``count`` powers of the hash base mod 2**64, with exponents 1, 2, 3, ... and 1, 0, -1, ..."""
    factors = np.repeat(
        np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64), count, 1
    )
    factors[:, 0] = _HASH_BASE
    return np.cumprod(factors, 1, out=factors)


@cache
def _default_powers() -> np.ndarray:
    return _powers(2 * _SLICE_BYTES)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[slice, list[str]]]:
    """Yield consecutive row slices with their full decoded texts.

    Nulls become empty strings, and invalid UTF-8 is decoded as replacement characters.
    """
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = run_starts(
        np.cumsum(np.maximum(sizes, _SLICE_BYTES // _SLICE_ROWS)) // _SLICE_BYTES
    ).tolist()
    for row_slice in map(slice, slice_starts, [*slice_starts[1:], len(texts)]):
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in texts[row_slice].to_pylist()
        ]


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF returning ``return_type``, one slice of texts at a time."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in text_slices(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return map_slices.asNondeterministic()(text.cast("string"))
