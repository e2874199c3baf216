"""A weighted finite-state grammar that scores the toxicity of a clause from its word categories (``Kind``).

The insult and threat transducers each rewrite one match in a clause as ``MATCH``. The negation, reported-speech and
target transducers read that output in turn and weight the match by its context. Weights multiply along a path, and a
clause's score is the weight of its best path through the composed transducer.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

Kind = IntEnum(
    "Kind",
    "WORD INSULT VIOLENCE INTENT TARGET WRITER NEGATION REPORT QUOTE MATCH",
    start=0,
)

# Weights are relative to an insult without context, which has weight 1.
THREAT_WEIGHT = 1.5
BARE_VIOLENCE_WEIGHT = 0.5
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2
TARGETED_WEIGHT = 2.0
# Maximum number of words between a match and its negation, intent marker or target.
NEGATION_REACH = 2
INTENT_REACH = 3
TARGET_REACH = 4
# Maximum number of words between a first-person pronoun and a reporting verb, as in "I already said".
WRITER_REACH = 1

State = Hashable
Arc = tuple[Kind, float, State]


class Transducer(NamedTuple):
    """``arcs(state, kind)`` yields each transition's output, weight and next state; ``final`` gives the final weight."""

    starts: tuple[State, ...]
    arcs: Callable[[State, Kind], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0


def union(*transducers: Transducer) -> Transducer:
    def arcs(state: tuple[int, State], kind: Kind) -> Iterator[Arc]:
        for output, weight, next_state in transducers[state[0]].arcs(state[1], kind):
            yield output, weight, (state[0], next_state)

    starts = tuple(
        (index, start)
        for index, transducer in enumerate(transducers)
        for start in transducer.starts
    )
    return Transducer(starts, arcs, lambda state: transducers[state[0]].final(state[1]))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arcs(state: tuple[State, State], kind: Kind) -> Iterator[Arc]:
        for intermediate, first_weight, first_next in first.arcs(state[0], kind):
            for output, second_weight, second_next in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_next, second_next)

    starts = tuple(
        (first_start, second_start)
        for first_start in first.starts
        for second_start in second.starts
    )
    return Transducer(
        starts, arcs, lambda state: first.final(state[0]) * second.final(state[1])
    )


def build_insult_transducer() -> Transducer:
    def arcs(state: str, kind: Kind) -> Iterator[Arc]:
        yield kind, 1.0, state
        if state == "before" and kind == Kind.INSULT:
            yield Kind.MATCH, 1.0, "matched"

    return Transducer(("before",), arcs, lambda state: float(state == "matched"))


def build_threat_transducer() -> Transducer:
    """Match a violent verb adjacent to a target, with a higher weight if an intent marker closely precedes it."""

    def arcs(state: str | tuple[int, bool], kind: Kind) -> Iterator[Arc]:
        if state == "matched" or state == "needs person" and kind == Kind.TARGET:
            yield kind, 1.0, "matched"
        elif state != "needs person":
            intent_remaining, follows_target = state
            yield kind, 1.0, (
                _countdown(intent_remaining, kind == Kind.INTENT, INTENT_REACH),
                kind == Kind.TARGET,
            )
            if kind == Kind.VIOLENCE:
                weight = THREAT_WEIGHT if intent_remaining else BARE_VIOLENCE_WEIGHT
                yield Kind.MATCH, weight, (
                    "matched" if follows_target else "needs person"
                )

    return Transducer(((0, False),), arcs, lambda state: float(state == "matched"))


def build_negation_transducer() -> Transducer:
    def arcs(remaining: int, kind: Kind) -> Iterator[Arc]:
        # A target ends the negation scope, as in "no, you idiot".
        next_state = (
            0
            if kind == Kind.TARGET
            else _countdown(remaining, kind == Kind.NEGATION, NEGATION_REACH)
        )
        yield kind, (
            NEGATED_WEIGHT if remaining and kind == Kind.MATCH else 1.0
        ), next_state

    return Transducer((0,), arcs)


def build_reported_speech_transducer() -> Transducer:
    """Down-weight a match inside quotation marks, or anywhere after a reporting verb, as reported speech.

    A verb with a first-person subject, as in "I told you", does not reduce the weight.
    """

    def arcs(state: tuple[str, int], kind: Kind) -> Iterator[Arc]:
        mode, writer_remaining = state
        next_mode = "told" if kind == Kind.REPORT and not writer_remaining else mode
        if kind == Kind.QUOTE and mode != "told":
            next_mode = "own" if mode == "quoted" else "quoted"
        weight = REPORTED_WEIGHT if mode != "own" and kind == Kind.MATCH else 1.0
        yield kind, weight, (
            next_mode,
            _countdown(writer_remaining, kind == Kind.WRITER, WRITER_REACH),
        )

    return Transducer((("own", 0),), arcs)


def build_target_transducer() -> Transducer:
    """Up-weight a match, at most once, if a target appears shortly before or after it."""

    def arcs(state: str | tuple[Kind, int], kind: Kind) -> Iterator[Arc]:
        if state == "aimed":
            yield kind, 1.0, state
        elif kind not in (Kind.TARGET, Kind.MATCH):
            yield kind, 1.0, (state[0], max(0, state[1] - 1))
        elif state[1] and state[0] != kind:
            yield kind, TARGETED_WEIGHT, "aimed"
        else:
            yield kind, 1.0, (kind, TARGET_REACH + 1)

    return Transducer(((Kind.TARGET, 0),), arcs)


class Grammar:
    """The composed transducer, compiled into transition tables over its reachable states."""

    def __init__(self) -> None:
        composed = reduce(
            compose,
            [
                union(build_insult_transducer(), build_threat_transducer()),
                build_negation_transducer(),
                build_reported_speech_transducer(),
                build_target_transducer(),
            ],
        )
        states = list(composed.starts)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        arcs = defaultdict(list)
        for state in states:
            for kind in set(Kind) - {Kind.MATCH}:
                for output, weight, next_state in composed.arcs(state, kind):
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    arcs[kind, state_ids[state]].append(
                        (output == Kind.MATCH, weight, state_ids[next_state])
                    )
        self._starts = dict.fromkeys(range(len(composed.starts)), 1.0)
        self._arcs = [
            [arcs[kind, state_id] for state_id in range(len(states))] for kind in Kind
        ]
        self._finals = [composed.final(state) for state in states]

    def score(self, kinds: Iterable[int], strengths: Iterable[float]) -> float:
        """Return the weight of a clause's best path, scaled by the matched word's strength, or 0 if nothing matches."""
        scores = self._starts
        for kind, strength in zip(kinds, strengths):
            prev_scores, scores, arcs = scores, {}, self._arcs[kind]
            for state, path_weight in prev_scores.items():
                for is_match, weight, next_state in arcs[state]:
                    total = (
                        path_weight * weight * strength
                        if is_match
                        else path_weight * weight
                    )
                    if total > scores.get(next_state, 0.0):
                        scores[next_state] = total
        return max(
            path_weight * self._finals[state] for state, path_weight in scores.items()
        )


def _countdown(remaining: int, restart: bool, reach: int) -> int:
    return reach + 1 if restart else max(0, remaining - 1)
