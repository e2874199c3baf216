"""Lexicon for the toxicity grammar: a small built-in vocabulary plus insults learned from labelled data."""

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.llm.frames import materialize
from ratewell.llm.grammar import Kind
from ratewell.llm.words import Words, run_starts, span_hashes, text_slices

# English, German, French and Spanish words of each kind. "t" comes from tokenising "isn't", and "j" from "j'ai".
VOCABULARY = {
    Kind.INSULT: """asshole bastard cretin dumbass idiot idiots imbecile jerk moron morons scumbag
        arschloch dummkopf trottel abruti connard crétin imbécile gilipollas idiota imbécil""",
    Kind.VIOLENCE: """hurt kill murder punch shoot stab strangle erschießen töten umbringen
        frapper tuer golpear matar""",
    Kind.INTENT: "going gonna ll shall will werde werden allons vais vamos voy",
    Kind.TARGET: "you your yourself yourselves dich dir euch te toi tu vous eres tú usted ustedes",
    Kind.WRITER: "i we ich wir j je yo",
    Kind.NEGATION: "never no nobody not t kein keine nicht niemals jamais pas nunca",
    Kind.REPORT: """called claimed claims said says shouted told wrote yelled nannte sagt sagte schrieb
        déclaré dit dice dijo llamó""",
}

# A learned term is a whole word, or a stem with a trailing "*" that matches every longer word with that prefix.
MIN_STEM, MAX_STEM = 4, 12
MAX_LEARNED_TERMS = 50_000

_WORD_STATS_SCHEMA = "word string, texts long, toxic long, contexts long"
_PREFIX_HASH_BITS = 18
_MIN_CONTEXTS = 4
# Standard deviations by which a term's toxic rate must exceed the midpoint between the base rate and 1.
_CONFIDENCE = 2.5


def learn_insults(labelled_df: DataFrame) -> dict[str, float]:
    """Return the words and stems that occur mostly in rows with ``toxic`` = 1, mapped to their toxic rate.

    A word counts once per text. Its toxic occurrences must follow several distinct words, so that the vocabulary of
    a text with many near-duplicates is not mistaken for insults. The result is limited to the ``MAX_LEARNED_TERMS``
    terms with the most toxic occurrences.
    """
    aggregations = [
        F.sum("texts").alias("texts"),
        F.sum("toxic").alias("toxic"),
        F.bit_or("contexts").alias("contexts"),
    ]
    partial_stats = labelled_df.select("text", "toxic").mapInArrow(
        _compute_word_stats, _WORD_STATS_SCHEMA
    )
    word_stats = materialize(partial_stats.groupBy("word").agg(*aggregations))
    base_rate = (
        word_stats.agg(F.try_divide(F.sum("toxic"), F.sum("texts"))).first()[0] or 0.0
    )
    stems = [
        F.expr(f"if(length(word) > {n}, left(word, {n}) || '*', NULL)")
        for n in range(MIN_STEM, MAX_STEM + 1)
    ]
    midpoint = (1 + base_rate) / 2
    margin = _CONFIDENCE * F.sqrt(midpoint * (1 - midpoint) / F.col("texts"))
    learned_terms = (
        word_stats.withColumn(
            "entry", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("entry")
        .agg(*aggregations)
        .withColumn("share", F.col("toxic") / F.col("texts"))
        .filter(
            (F.col("share") > midpoint + margin)
            & (F.bit_count("contexts") >= _MIN_CONTEXTS)
        )
    )
    return dict(
        learned_terms.orderBy(F.desc("toxic"), "entry")
        .limit(MAX_LEARNED_TERMS)
        .select("entry", "share")
        .collect()
    )


class Lexicon:
    """Classifies words by exact match, falling back to the longest matching stem."""

    def __init__(self, insults: Mapping[str, float]):
        self._entries = {
            entry.lower(): (Kind.INSULT, strength)
            for entry, strength in insults.items()
        }
        self._entries |= {
            word: (kind, 1.0)
            for kind, words in VOCABULARY.items()
            for word in words.split()
        }
        words = Words(list(self._entries))
        if (words.counts != 1).any() or any(
            len(entry) <= MIN_STEM for entry in insults if entry.endswith("*")
        ):
            raise ValueError(
                f"Each entry of a lexicon is one word, or a stem of at least {MIN_STEM} characters."
            )
        # Nearly all words are out of vocabulary; a prefix hash filter rejects them without a dictionary lookup.
        self._known_openings = np.zeros(2**_PREFIX_HASH_BITS, bool)
        self._known_openings[_prefix_hashes(words)] = True

    def classify(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the kind and strength of each word."""
        kinds = np.zeros(len(words.starts), int)
        strengths = np.ones(len(words.starts))
        candidates = np.flatnonzero(self._known_openings[_prefix_hashes(words)])
        if len(candidates):
            kinds[candidates], strengths[candidates] = zip(
                *map(cache(self._look_up), words.spelled(candidates))
            )
        return kinds, strengths

    def _look_up(self, word: str) -> tuple[Kind, float]:
        stems = (
            f"{word[:length]}*"
            for length in range(min(len(word) - 1, MAX_STEM), MIN_STEM - 1, -1)
        )
        return next(
            filter(None, map(self._entries.get, (word, *stems))), (Kind.WORD, 1.0)
        )


def _prefix_hashes(words: Words) -> np.ndarray:
    hashes = span_hashes(
        words.folded, words.starts, np.minimum(words.starts + MIN_STEM, words.ends)
    )
    return (hashes >> 64 - _PREFIX_HASH_BITS).view(np.int64)


def _compute_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per slice and word, the text count, toxic text count and a 64-bit mask of preceding words in toxic texts."""
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            words = Words(texts)
            hashes = words.hashes()
            order = np.argsort(hashes, kind="stable")
            occurrences = order[run_starts(hashes[order], words.owners[order])]
            if not len(occurrences):
                continue
            group_starts = run_starts(hashes[occurrences])
            prev_hashes = np.where(
                occurrences == words.firsts[words.owners[occurrences]],
                0,
                hashes[occurrences - 1],
            )
            toxic = (
                batch["toxic"][rows]
                .to_numpy()
                .astype(np.int64)[words.owners[occurrences]]
            )
            yield pa.record_batch(
                {
                    "word": words.spelled(occurrences[group_starts]),
                    "texts": np.diff(group_starts, append=len(occurrences)),
                    "toxic": np.add.reduceat(toxic, group_starts),
                    "contexts": np.bitwise_or.reduceat(
                        toxic << (prev_hashes >> 58).view(np.int64), group_starts
                    ),
                }
            )
