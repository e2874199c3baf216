"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram binds its letters by multiplying their vectors, each
rotated by its position. A text's profile bundles its trigrams by summing them, a language's prototype bundles the
profiles of its training texts, and a text is assigned to the prototype with the highest cosine similarity.

Texts are NFC-normalised, so precomposed and decomposed accented letters are equivalent. Other combining marks, such
as the vowel signs of Indic scripts, have their own vectors.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.llm.frames import pack_rows, unpack_rows
from ratewell.llm.words import Words, apply_text_udf, text_slices

UNDETERMINED = "und"
# Limits the size of the model, which is broadcast to every task.
MAX_LANGUAGES = 4096

_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes: ``vectors`` has one unit-norm row for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


def learn_prototypes(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> Prototypes:
    """Train one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Each task pre-aggregates its own texts before Spark combines the partial sums, so language skew adds no cost.
    Rows with no language or no letters are ignored, duplicate rows count each time, and empty input yields no
    languages.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError(
            "The number of dimensions must be a multiple of 8, and at least 64."
        )
    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                encoded_langs = batch["lang"][rows].dictionary_encode()
                profiles = bundled_profiles(
                    texts, encoded_langs.indices.to_numpy(), dimensions, seed
                )
                for language, profile in zip(
                    encoded_langs.dictionary.to_pylist(), profiles
                ):
                    totals[language] += profile.astype(np.int64)
        for language, total in totals.items():
            if total.any():
                yield pa.record_batch(
                    {
                        "lang": [language] * dimensions,
                        "place": np.arange(dimensions),
                        "value": total,
                    }
                )

    profile_sums = (
        labelled_df.mapInArrow(
            sum_partition_profiles, "lang string, place long, value long"
        )
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    vectors = profile_sums["value"].to_numpy().astype(float).reshape(-1, dimensions)
    languages = tuple(profile_sums["lang"].unique().to_pylist())
    return Prototypes(
        languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), seed
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred``, the language nearest to each full ``text``, and ``score``, its cosine similarity clipped at 0.

    Each row is returned once, without a shuffle; input columns with these two names are replaced. A text that is
    null or has no letters gets ``und`` and 0, as does every text if no language was learned. Ties go to the
    language that sorts first.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    seed = prototypes.seed
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def predict_languages(texts: list[str]) -> pa.Array:
        profiles = bundled_profiles(
            texts, np.arange(len(texts)), broadcast_vectors.value.shape[1], seed
        )
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        undetermined = np.where(norms > 0, -np.inf, 0.0)
        cosines = np.where(
            norms > 0,
            profiles @ broadcast_vectors.value.T / np.maximum(norms, 1),
            -np.inf,
        )
        cosines = np.hstack([cosines, undetermined])
        return pa.StructArray.from_arrays(
            [labels[cosines.argmax(1)], cosines.max(1).clip(0, 1)], ["lang", "score"]
        )

    packed_df = pack_rows(
        docs,
        found=apply_text_udf(
            predict_languages, "lang string, score double", F.col("text")
        ),
    )
    return unpack_rows(
        packed_df, lang_pred=F.col("found.lang"), score=F.round("found.score", 9)
    )


def filter_identified_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a learned language with a score of at least ``min_score``.

    The cosine similarity of unrelated profiles has a standard deviation of 1 / sqrt(dimensions), about 0.02, so the
    default rejects scores indistinguishable from chance, along with null texts and texts without letters.
    """
    predictions_df = identify_languages(pack_rows(docs, text=F.col("text")), prototypes)
    return unpack_rows(
        predictions_df.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def letter_bits(code_point: int, dimensions: int, seed: int) -> np.ndarray:
    """Return the vector of a code point (0 for the word separator) as packed bits, where a set bit encodes -1."""
    return np.frombuffer(
        hashlib.shake_128(f"{seed}:{code_point}".encode()).digest(dimensions // 8),
        np.uint8,
    )


def bundled_profiles(
    texts: list[str], group_ids: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return a matrix whose row ``g`` sums the trigram vectors of the texts whose entry in ``group_ids`` is ``g``."""
    alphabet, trigram_groups, trigram_ids, counts = _count_trigrams(texts, group_ids)
    letter_vectors = np.stack(
        [letter_bits(code_point, dimensions, seed) for code_point in alphabet.tolist()]
    )
    # On packed bits, rotating by eight positions is a one-byte roll and multiplication is XOR.
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    unique_trigrams, offsets, columns = np.unique(
        trigram_ids, return_index=True, return_inverse=True
    )
    offsets = np.append(offsets, len(trigram_ids))
    negative_counts = np.zeros(
        (group_ids.max() + 1, dimensions),
        np.float32 if counts.sum() < 2**24 else np.float64,
    )
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        first, second, third = np.unravel_index(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], [len(alphabet)] * 3
        )
        trigram_bits = np.unpackbits(
            rotated[0][first] ^ rotated[1][second] ^ rotated[2][third], axis=1
        )
        entries = slice(offsets[start], offsets[start + len(trigram_bits)])
        count_matrix = np.zeros(
            (len(negative_counts), len(trigram_bits)), negative_counts.dtype
        )
        count_matrix[trigram_groups[entries], columns[entries] - start] = counts[
            entries
        ]
        negative_counts += count_matrix @ trigram_bits.astype(negative_counts.dtype)
    return (
        np.bincount(trigram_groups, counts, len(negative_counts))[:, None]
        - 2.0 * negative_counts
    )


def _count_trigrams(texts: list[str], group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the alphabet and parallel arrays of group ids, trigram ids and counts, sorted by trigram id."""
    words = Words(
        [
            unicodedata.normalize("NFC", text) if any(map(str.isalpha, text)) else ""
            for text in texts
        ],
        _normalize_char,
    )
    positions = words.single_spaced()
    code_points = words.folded[positions].astype(np.intp)
    present = np.bincount(code_points) > 0
    alphabet_size = int(present.sum())
    num_groups = int(group_ids.max()) + 1
    char_ids = (np.cumsum(present) - 1)[code_points]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, words.origins - 1))
    )
    keys = (
        (char_ids[:-2] * alphabet_size + char_ids[1:-1]) * alphabet_size + char_ids[2:]
    ) * num_groups + group_ids[text_idx[2:]]
    keys, counts = np.unique(keys[text_idx[:-2] == text_idx[2:]], return_counts=True)
    return np.flatnonzero(present), keys % num_groups, keys // num_groups, counts


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""
