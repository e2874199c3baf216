"""Collinear chaining of exact matches between two word sequences, and alignment of the resulting chains."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count, product
from operator import add
from typing import NamedTuple

import numpy as np

# Penalty for each word that a chain skips in either text; each matched word scores 1.
GAP_COST = 0.125
# Maximum number of edits in a gap between two matches of a chain, or in an extension past either end.
MAX_EDITS = 16
# X-drop threshold: an extension stops once its score falls more than this many edit penalties below its best.
_DROP_OFF = 5
# Number of words compared at a time when scanning a long match.
_STRIDE = 16
# An extension is attempted only if the texts share an n-gram of this many words within its search window.
_PROBE_WORDS = 3


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at offset ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int


class Alignment(NamedTuple):
    """Two half-open word ranges, aligned with ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def holds(self, chain: Sequence[Match]) -> bool:
        """Return whether the chain is contained in both ranges."""
        return all(
            self.start <= at <= self.end - length
            and self.source_start <= source_at <= self.source_end - length
            for at, source_at, length in (chain[0], chain[-1])
        )


class MaxFenwickTree:
    """A Fenwick tree with logarithmic-time updates and prefix-maximum queries."""

    def __init__(self, size: int, lowest: tuple):
        self._nodes = [lowest] * (size + 1)

    def put(self, position: int, value: tuple) -> None:
        """Update the maximum at the 1-based ``position`` with ``value``."""
        nodes, size = self._nodes, len(self._nodes)
        while position < size and nodes[position] < value:
            nodes[position] = value
            position += position & -position

    def greatest(self, position: int) -> tuple:
        nodes, best = self._nodes, self._nodes[0]
        while position:
            if nodes[position] > best:
                best = nodes[position]
            position &= position - 1
        return best


def merge_matches(
    at: np.ndarray, source_at: np.ndarray, length: np.ndarray
) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into longer matches."""
    runs, last_run = [], [None, 0, 0]
    for diagonal, start, end in sorted(
        zip((source_at - at).tolist(), at.tolist(), (at + length).tolist())
    ):
        if diagonal != last_run[0] or start > last_run[2]:
            runs.append(last_run := [diagonal, start, end])
        elif end > last_run[2]:
            last_run[2] = end
    return sorted(
        [Match(start, start + diagonal, end - start) for diagonal, start, end in runs]
    )


def collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Split sorted ``matches`` into chains that advance in both texts, highest-scoring chain first.

    The gap cost separates into one term for each of its two matches. A sweep over the text inserts each match, once
    it has ended, into a Fenwick tree indexed by source end offset; the best predecessor is then a prefix maximum.
    """
    if len(matches) == 1:
        return [list(matches)]
    starts, source_starts, lengths = zip(*matches)
    ends = list(map(add, starts, lengths))
    source_ends = list(map(add, source_starts, lengths))
    # A match can only be a predecessor if it ends before another match starts in the source.
    last_start = max(source_starts)
    pending = [index for index, end in enumerate(source_ends) if end <= last_start]
    pending.sort(key=ends.__getitem__, reverse=True)
    positions = sorted({source_ends[index] for index in pending})
    tree = MaxFenwickTree(len(positions), (-np.inf, -1))
    scores = list(lengths)
    predecessors = [-1] * len(matches)
    for index, source_start in enumerate(source_starts):
        if position := bisect_right(positions, source_start):
            while pending and ends[pending[-1]] <= starts[index]:
                candidate = pending.pop()
                value = scores[candidate] + GAP_COST * (
                    ends[candidate] + source_ends[candidate]
                )
                tree.put(
                    bisect_right(positions, source_ends[candidate]), (value, candidate)
                )
            value, predecessor = tree.greatest(position)
            if (gain := value - GAP_COST * (starts[index] + source_start)) > 0:
                scores[index], predecessors[index] = lengths[index] + gain, predecessor

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        chains += [chain[::-1]] if chain else []
    return chains


def align(
    text: list[int], source: list[int], chain: Sequence[Match], penalty: float
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend its ends, splitting it wherever a gap needs too many edits.

    An edit costs ``penalty`` matched words. Each gap together with its following match must have a non-negative
    score, as must each extension, so the edit rate of any alignment is at most ``1 / (1 + penalty)``.
    """
    current = None
    for at, source_at, length in chain:
        if current:
            overlap = max(0, current.end - at, current.source_end - source_at)
            if at + length <= current.end:
                continue
            text_next = at + overlap
            source_next = source_at + overlap
            run_length = _long_match_length(text, source, text_next, source_next)
            limit = min(
                MAX_EDITS, int((text_next + run_length - current.end) / (1 + penalty))
            )
            edits = _bounded_edit_distance(
                text[current.end : text_next],
                source[current.source_end : source_next],
                limit,
            )
            if overlap < length and edits is not None:
                current = current._replace(
                    end=text_next + run_length,
                    source_end=source_next + run_length,
                    edits=current.edits + edits,
                )
                continue
            yield _extend_alignment(text, source, current, penalty)
        run_length = _long_match_length(text, source, at, source_at)
        current = Alignment(at, at + run_length, source_at, source_at + run_length, 0)
    yield _extend_alignment(text, source, current, penalty)


def align_between(
    text: list[int],
    source: list[int],
    ends: Sequence[Match],
    penalty: float,
    min_words: int,
) -> Iterator[Alignment]:
    """Align and extend the span between two matches, if its edit rate is at most ``1 / (1 + penalty)``.

    An alignment shorter than ``min_words`` may use its remaining edit budget to extend to further matching words.
    """

    def get_edit_budget(num_words: int) -> int:
        return int(num_words / (1 + penalty) + 1e-9)

    def iter_extensions(
        at: int, source_at: int, step: int, max_edits: int
    ) -> Iterator[tuple[int, int, int]]:
        for edits, (min_diagonal, wavefront) in zip(
            range(max_edits + 1), _wavefronts(text, source, at, source_at, step)
        ):
            for diagonal, offset in enumerate(wavefront, min_diagonal):
                if (
                    text[at + step * (offset - 1)]
                    == source[source_at + step * (offset + diagonal - 1)]
                ):
                    yield offset, offset + diagonal, edits

    first, last = ends
    left_len = min(
        _match_length(text, source, first.at - 1, first.source_at - 1, -1), first.length
    )
    right_len = min(
        _match_length(text, source, last.at, last.source_at, 1), 2 * last.length
    )
    current = Alignment(
        first.at - left_len,
        last.at + right_len,
        first.source_at - left_len,
        last.source_at + right_len,
        0,
    )
    text_span = text[current.start : current.end]
    source_span = source[current.source_start : current.source_end]
    limit = get_edit_budget(len(text_span))
    # The unmatched word count is a cheap lower bound on the edit distance that rules out most pairs.
    if (
        _count_unmatched_words(text_span, source_span) > limit
        or (edits := _myers_edit_distance(text_span, source_span)) > limit
    ):
        return
    current = current._replace(edits=edits)
    while (extended := _extend_alignment(text, source, current, penalty)) != current:
        current = extended
    if current.end - current.start < min_words:
        remaining_edits = get_edit_budget(2 * min_words) - current.edits
        left_extensions = iter_extensions(
            current.start - 1, current.source_start - 1, -1, remaining_edits
        )
        right_extensions = iter_extensions(
            current.end, current.source_end, 1, remaining_edits
        )
        candidates = [
            _apply_extensions(current, left, right)
            for left, right in product(left_extensions, right_extensions)
            if (num_words := current.end - current.start + left[0] + right[0])
            >= min_words
            and current.edits + left[2] + right[2] <= get_edit_budget(num_words)
        ]
        current = max(
            candidates,
            key=lambda x: x.end - x.start - (1 + penalty) * x.edits,
            default=current,
        )
    yield current


def _extend_alignment(
    text: list[int], source: list[int], alignment: Alignment, penalty: float
) -> Alignment:
    def find_best_extension(at: int, source_at: int, step: int) -> tuple[int, int, int]:
        run_length = _match_length(text, source, at, source_at, step)
        best = (run_length, run_length, 0)
        best_score = run_length
        if not _may_pay(
            text,
            source,
            at + step * run_length,
            source_at + step * run_length,
            step,
            penalty,
        ):
            return best
        for edits, (min_diagonal, wavefront) in zip(
            range(MAX_EDITS + 1), _wavefronts(text, source, at, source_at, step)
        ):
            ranks = [
                (-2 * offset - diagonal, abs(diagonal), diagonal)
                for diagonal, offset in enumerate(wavefront, min_diagonal)
            ]
            diagonal = min(ranks)[2]
            offset = wavefront[diagonal - min_diagonal]
            score = offset - (1 + penalty) * edits
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if score < best_score - _DROP_OFF * penalty:
                break
        return best

    left = find_best_extension(alignment.start - 1, alignment.source_start - 1, -1)
    return _apply_extensions(
        alignment, left, find_best_extension(alignment.end, alignment.source_end, 1)
    )


def _may_pay(
    text: list[int],
    source: list[int],
    at: int,
    source_at: int,
    step: int,
    penalty: float,
) -> bool:
    """Return False if no extension past a mismatch can improve the score.

    Without a shared n-gram, each edit advances the extension by at most ``n`` words, which gives no net gain.
    """
    n = min(_PROBE_WORDS, 1 + int(penalty))

    def iter_ngrams(words: list[int], start: int, lookahead: int) -> Iterator[tuple]:
        window = (
            words[start : start + lookahead + 1]
            if step > 0
            else words[max(start - lookahead, 0) : start + 1]
        )
        return zip(*[window[shift:] for shift in range(n)])

    return not set(iter_ngrams(text, at, MAX_EDITS * n)).isdisjoint(
        iter_ngrams(source, source_at, MAX_EDITS * (n + 1))
    )


def _apply_extensions(
    alignment: Alignment, left: tuple[int, int, int], right: tuple[int, int, int]
) -> Alignment:
    """Extend both ends of an alignment; each extension is a tuple of (text words, source words, edits)."""
    return Alignment(
        alignment.start - left[0],
        alignment.end + right[0],
        alignment.source_start - left[1],
        alignment.source_end + right[1],
        alignment.edits + left[2] + right[2],
    )


def _bounded_edit_distance(
    text: list[int], source: list[int], limit: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``limit``."""
    diagonal = len(source) - len(text)
    if abs(diagonal) <= limit:
        for edits, (min_diagonal, wavefront) in zip(
            range(limit + 1), _wavefronts(text, source, 0, 0, 1)
        ):
            if edits >= abs(diagonal) and wavefront[diagonal - min_diagonal] == len(
                text
            ):
                return edits
    return None


def _count_unmatched_words(text: list[int], source: list[int]) -> int:
    """Return the size of the multiset difference ``text - source``."""
    get_source_count = Counter(source).get
    return sum(
        [
            excess
            for word, freq in Counter(text).items()
            if (excess := freq - get_source_count(word, 0)) > 0
        ]
    )


def _myers_edit_distance(text: list[int], source: list[int]) -> int:
    """Compute the edit distance with Myers' bit-vector algorithm, which suits short texts with many edits.

    Each source word advances one column of the distance matrix, encoded as positive and negative vertical deltas.
    """
    match_masks, bit = {}, 1
    for word in text:
        match_masks[word] = match_masks.get(word, 0) | bit
        bit += bit
    v_pos, v_neg, mask = bit - 1, 0, bit - 1
    for word in source:
        diag_zero = match_masks.get(word, 0) | v_neg
        diag_zero |= ((diag_zero & v_pos) + v_pos) ^ v_pos
        h_pos = (v_neg | (diag_zero | v_pos) ^ mask) << 1 | 1
        v_pos = ((diag_zero & v_pos) << 1 | (diag_zero | h_pos) ^ mask) & mask
        v_neg = diag_zero & h_pos & mask
    return len(source) + v_pos.bit_count() - v_neg.bit_count()


def _wavefronts(
    text: list[int], source: list[int], at: int, source_at: int, step: int
) -> Iterator[tuple[int, list]]:
    """For 0, 1, 2, ... edits, yield the lowest diagonal and each diagonal's furthest text offset along ``step``."""
    text_remaining, source_remaining = (
        (len(text) - at, len(source) - source_at)
        if step > 0
        else (at + 1, source_at + 1)
    )
    min_diagonal = 0
    wavefront = [_match_length(text, source, at, source_at, step)]
    while True:
        yield min_diagonal, wavefront
        previous = [-2, -2, *wavefront, -2, -2]
        wavefront = []
        for diagonal, lower, same, upper in zip(
            count(min_diagonal - 1), previous, previous[1:], previous[2:]
        ):
            if -text_remaining <= diagonal <= source_remaining:
                offset = same + 1 if same > upper else upper + 1
                offset = offset if offset > lower else lower
                max_offset = (
                    text_remaining
                    if text_remaining < source_remaining - diagonal
                    else source_remaining - diagonal
                )
                text_pos = at + step * offset
                source_pos = source_at + step * (offset + diagonal)
                while offset < max_offset and text[text_pos] == source[source_pos]:
                    offset = offset + 1
                    text_pos = text_pos + step
                    source_pos = source_pos + step
                wavefront.append(offset if offset < max_offset else max_offset)
        min_diagonal -= min_diagonal > -text_remaining


def _long_match_length(
    text: list[int], source: list[int], at: int, source_at: int
) -> int:
    """Compute a forward :func:`_match_length`, comparing blocks of words to speed up long matches."""
    start = at
    while (
        at + _STRIDE <= len(text)
        and text[at : at + _STRIDE] == source[source_at : source_at + _STRIDE]
    ):
        at, source_at = at + _STRIDE, source_at + _STRIDE
    return at - start + _match_length(text, source, at, source_at, 1)


def _match_length(
    text: list[int], source: list[int], at: int, source_at: int, step: int
) -> int:
    """Count consecutive matching words from the given offsets, in the direction of ``step``."""
    start = at
    text_size = len(text)
    source_size = len(source)
    while (
        0 <= at < text_size
        and 0 <= source_at < source_size
        and text[at] == source[source_at]
    ):
        at, source_at = at + step, source_at + step
    return abs(at - start)
