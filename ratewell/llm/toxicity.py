"""Toxicity scoring based on clause matching.

A lexicon classifies each word, a weighted grammar scores every clause containing an insult or a violent verb, and a
small logistic regression converts a text's clause scores into a probability. Labels are used to learn corpus-specific
insults and fit the regression; without labels, the built-in lexicon and default coefficients apply.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.llm.frames import materialize, deduplicate_by_id, pack_rows, unpack_rows
from ratewell.llm.grammar import Grammar, Kind
from ratewell.llm.lexicon import Lexicon, learn_insults
from ratewell.llm.words import Words, apply_text_udf
from ratewell.sources.scratch import broadcast_if_small
from ratewell.sources.tables import spread

# The intercept (log odds with no match), then the weights of the highest clause score, the second highest, and the
# square root of the total score per 100 words. The second clause distinguishes repeated abuse from one ambiguous word.
DEFAULT_COEFFICIENTS = (-4.0, 2.5, 1.0, 1.5)

_CLAUSE_DELIMITERS = [ord(mark) for mark in ".!?;\n…。！？"]
_QUOTES = [ord(mark) for mark in '"“”„«»']
_CLAUSE_TYPE = pa.struct(
    [("start_char", pa.int32()), ("end_char", pa.int32()), ("score", pa.float64())]
)
_MATCH_SCHEMA = (
    "n_words long, clauses array<struct<start_char: int, end_char: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. ``insults`` maps additional words, or stems ending in ``*``, to a strength from 0 to 1."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_labels`` labelled documents, sampled by a hash of their IDs.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls and other values are ignored, and a document with
    conflicting labels is treated as toxic. Texts are deduplicated. ``max_labels`` limits both the broadcast size and
    the number of feature rows collected to the driver.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", F.col("text").cast("string"))
    labelled = deduplicate_by_id(
        materialize(
            texts.join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        )
    )
    labelled = spread(materialize(labelled.select("text", "toxic").distinct()))
    insults = learn_insults(labelled)
    matched = labelled.select(
        "toxic", _match_clauses(F.col("text"), insults).alias("matched")
    )
    examples = matched.select("toxic", *_build_features(F.col("matched")))
    sample = np.array(sorted(examples.collect())).reshape(-1, len(examples.columns))
    return ToxicityModel(insults, _fit_logistic(sample[:, 1:], sample[:, 0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score``, the probability that ``text`` as a whole is toxic, and ``clauses``, the matched clauses.

    Each clause has a zero-based ``start_char``, an exclusive ``end_char`` and a grammar ``score``. Returns one row per
    input row without a shuffle, overwriting any existing ``score`` and ``clauses`` columns. A null or empty text has
    no clauses and gets the same baseline score as any other text with no matches.
    """
    df = pack_rows(docs, matched=_match_clauses(F.col("text"), model.insults))
    log_odds = sum(
        weight * feature
        for weight, feature in zip(
            model.coefficients, _build_features(F.col("matched"))
        )
    )
    return unpack_rows(
        df, score=1 / (1 + F.exp(-log_odds)), clauses=F.col("matched.clauses")
    )


def _build_features(matched: Column) -> list[Column]:
    """Build the feature columns in coefficient order. Match density uses a minimum text length of 50 words."""
    scores = matched["clauses"]["score"]
    density = (
        100
        * F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
        / F.greatest(matched["n_words"], F.lit(50))
    )
    top_scores = [
        F.zeroifnull(F.get(F.sort_array(scores, asc=False), rank)) for rank in (0, 1)
    ]
    return [F.lit(1.0), *top_scores, F.sqrt(density)]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Return the MAP coefficients under a unit-variance Gaussian prior centred on the defaults.

    Feature weights are non-negative, so a match never lowers a score. Each coordinate descent step minimises a
    quadratic upper bound on the loss, which guarantees convergence.
    """
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    max_change = np.inf
    curvatures = (features**2).sum(0) / 4 + 1
    features, inverse, counts = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    labels = np.bincount(inverse, labels, len(features))
    while max_change > 1e-7:
        previous = coefficients.copy()
        for index, lower_bound in enumerate((-np.inf, 0.0, 0.0, 0.0)):
            errors = counts / (1 + np.exp(-features @ coefficients)) - labels
            gradient = (
                features[:, index] @ errors
                + coefficients[index]
                - DEFAULT_COEFFICIENTS[index]
            )
            coefficients[index] = max(
                lower_bound, coefficients[index] - gradient / curvatures[index]
            )
        max_change = np.abs(coefficients - previous).max()
    return tuple(coefficients.round(4).tolist())


def _match_clauses(text: Column, insults: Mapping[str, float]) -> Column:
    lexicon, grammar = Lexicon(insults), Grammar()

    def match_batch(texts: list[str]) -> pa.Array:
        words = Words(texts)
        kinds, strengths = lexicon.classify(words)
        # Words wraps each text in newlines, so clauses and quotations never cross text boundaries.
        ends, quotes, newlines = (
            np.flatnonzero(np.isin(words.codes, marks))
            for marks in (_CLAUSE_DELIMITERS, _QUOTES, [10])
        )
        end_indices = np.unique(
            np.searchsorted(
                ends, words.starts[(kinds == Kind.INSULT) | (kinds == Kind.VIOLENCE)]
            )
        )
        starts = ends[end_indices - 1] + 1
        ends = ends[end_indices]
        line_starts = newlines[np.searchsorted(newlines, starts) - 1]
        starts_in_quote = (
            np.searchsorted(quotes, starts) - np.searchsorted(quotes, line_starts)
        ) % 2

        insert_at = np.searchsorted(words.starts, quotes)
        positions = np.insert(words.starts, insert_at, quotes)
        kinds, strengths = np.insert(kinds, insert_at, Kind.QUOTE), np.insert(
            strengths, insert_at, 1.0
        )
        bounds = zip(
            np.searchsorted(positions, starts),
            np.searchsorted(positions, ends),
            starts_in_quote.tolist(),
        )
        scores = np.array(
            [
                grammar.score(
                    [Kind.QUOTE] * quoted + kinds[a:b].tolist(),
                    [1.0] * quoted + strengths[a:b].tolist(),
                )
                for a, b, quoted in bounds
            ]
        )
        first = np.searchsorted(words.starts, starts[scores > 0])
        stop = np.searchsorted(words.starts, ends[scores > 0])
        text_offsets = words.origins[words.owners[first]]
        columns = [
            words.starts[first] - text_offsets,
            words.ends[stop - 1] - text_offsets,
            scores[scores > 0],
        ]
        clauses = pa.StructArray.from_arrays(columns, _CLAUSE_TYPE.names).cast(
            _CLAUSE_TYPE
        )
        clauses = pa.ListArray.from_arrays(
            np.searchsorted(first, words.firsts), clauses
        )
        return pa.StructArray.from_arrays(
            [words.counts, clauses], ["n_words", "clauses"]
        )

    return apply_text_udf(match_batch, _MATCH_SCHEMA, text)
