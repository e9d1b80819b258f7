"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector binds its letter vectors by
rotating each according to its position and multiplying them elementwise. A profile is a weighted
sum of trigram vectors, and a text is assigned the language whose prototype has the highest cosine
similarity to its profile. Profile size is independent of the alphabet and the text length.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.arrays import run_starts, splitmix64
from buyerflow.llm.columns import doc_id, sanitized_text
from buyerflow.llm.tasks import Batches, map_batches, map_texts

UNDETERMINED = "und"
DIMENSIONS = 2048
# Bounds the prototype broadcast. Fewer languages than this exist, so more labels are an error.
MAX_LANGUAGES = 8192

_CODE_POINT_BITS = sys.maxunicode.bit_length()
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages`, each with a corresponding unit-norm row in `prototypes`."""

    languages: list[str]
    prototypes: np.ndarray


class TrigramCounts(NamedTuple):
    """Trigram counts per group of texts. Each trigram packs three code points into one integer."""

    groups: np.ndarray
    trigrams: np.ndarray
    counts: np.ndarray


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per `lang` value from the full text of all its documents.

    Rows with a null `lang` or no letters are skipped, duplicate rows are counted each time, and
    other columns are ignored. Empty input produces a model with no languages. All sums are over
    integer values, so the model is independent of row order.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def count_batch_trigrams(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            batch_counts = count_trigrams(batch["text"], languages.indices.to_numpy())
            labels = languages.dictionary.take(batch_counts.groups)
            yield {
                "lang": labels,
                "trigram": batch_counts.trigrams,
                "count": batch_counts.counts,
            }

    def build_partial_profiles(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            columns = (languages.indices, batch["trigram"], batch["count"])
            totals = TrigramCounts(*(column.to_numpy() for column in columns))
            partials = build_profiles(
                totals, len(languages.dictionary), dimensions, np.float64
            )
            yield {"lang": languages.dictionary, "part": list(partials)}

    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    counts = map_texts(
        labelled, count_batch_trigrams, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    prototypes = (
        map_batches(totals, build_partial_profiles, "lang string, part array<double>")
        .select("lang", F.posexplode("part").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    profiles = np.array([row.profile for row in prototypes]).reshape(-1, dimensions)
    return LanguageModel([row.lang for row in prototypes], _normalize_rows(profiles))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full `text`; return `doc_id`, `lang_pred` and `score`.

    The score is the cosine similarity clipped to [0, 1], and ties go to the first language by name.
    Null text, text without letters or an empty model yields `UNDETERMINED` with score 0. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict_batches(batches: Batches) -> Iterator[dict]:
        n_languages, dimensions = prototypes.value.shape
        for batch in batches:
            counts = count_trigrams(batch["text"], np.arange(len(batch)))
            profiles = build_profiles(
                counts, len(batch), dimensions, np.float32
            ).astype(np.float64)
            similarities = np.full((len(batch), n_languages + 1), -np.inf)
            similarities[:, :-1] = np.round(
                _normalize_rows(profiles) @ prototypes.value.T, 9
            )
            best_idx = np.where(
                profiles.any(axis=1), similarities.argmax(axis=1), n_languages
            )
            scores = similarities.max(axis=1).clip(0, 1)
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": scores,
            }

    texts = docs.select(doc_id(), sanitized_text())
    return map_texts(
        texts, predict_batches, "doc_id long, lang_pred string, score double"
    )


def count_trigrams(texts: pa.Array, groups: np.ndarray) -> TrigramCounts:
    """Count lowercase trigrams centred on a letter per group, treating non-letters as spaces."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(f" {' '.join(strings)}  ".encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(c.lower()[0] if c.isalpha() else " ")
        for c in map(chr, distinct_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    radix = len(alphabet)
    key_type = np.int32 if (int(groups.max()) + 1) * radix**3 < 2**31 else np.int64
    letter_lookup = np.zeros(distinct_code_points[-1] + 1, key_type)
    letter_lookup[distinct_code_points] = alphabet_indices
    letter_ids = letter_lookup.take(code_points)

    keys = np.repeat(groups.astype(key_type), [len(text) + 1 for text in strings])
    for shifted_ids in (letter_ids[:-2], letter_ids[1:-1], letter_ids[2:]):
        keys = keys * radix + shifted_ids
    # Space sorts before every letter, so its id is 0.
    keys = np.sort(np.compress(letter_ids[1:-1] != 0, keys))
    starts = np.flatnonzero(run_starts(keys))
    group_ids, *decoded_ids = np.unravel_index(
        keys[starts], (groups.max() + 1, radix, radix, radix)
    )
    first, second, third = (alphabet[ids] for ids in decoded_ids)
    trigrams = (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third
    return TrigramCounts(group_ids, trigrams, np.diff(starts, append=len(keys)))


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's letter vectors, using XOR on sign bits for elementwise multiplication."""
    n_words = dimensions // 64
    sign_bits = np.zeros((len(trigrams), n_words), np.uint64)
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) & (
            1 << _CODE_POINT_BITS
        ) - 1
        seeds = code_points[:, None] * n_words + np.arange(n_words)
        sign_bits ^= np.roll(splitmix64(seeds.astype(np.uint64)), position, axis=1)
    return 1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)


def build_profiles(
    trigram_counts: TrigramCounts, n_groups: int, dimensions: int, dtype: type
) -> np.ndarray:
    """Build each group's profile, weighting trigrams by round(sqrt(count)) so none dominates."""
    encoded = pa.array(trigram_counts.trigrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    weights = np.rint(np.sqrt(trigram_counts.counts))
    profiles = np.zeros((n_groups, dimensions), dtype)
    for start in range(0, len(vocabulary), _TRIGRAM_BATCH_SIZE):
        vectors = trigram_vectors(
            vocabulary[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        batch_indices = np.flatnonzero(
            (columns >= start) & (columns < start + len(vectors))
        )
        group_ids, rows = np.unique(
            trigram_counts.groups[batch_indices], return_inverse=True
        )
        weight_matrix = np.zeros((len(group_ids), len(vectors)), dtype)
        weight_matrix[rows, columns[batch_indices] - start] = weights[batch_indices]
        profiles[group_ids] += weight_matrix @ vectors.astype(dtype)
    return profiles


def _normalize_rows(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
