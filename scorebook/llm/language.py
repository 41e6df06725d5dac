"""Language identification with hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Each letter maps to a random vector of +1 and -1. A trigram vector binds its letter vectors, each
permuted by position, and a text profile bundles (sums) the text's trigram vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from scorebook.llm.arrays import chunk_texts, combine_hashes
from scorebook.llm.columns import utf8
from scorebook.llm.vectors import normalise_rows

UNDETERMINED = "und"

_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one unit-length prototype per language, in the order of ``languages``."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest prototype's ``lang`` and its cosine ``score`` in [0, 1].

        Ties are broken by language in code point order. Returns ``und`` with score 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        prototypes = self.prototypes

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            cosines = np.full((len(texts), len(labels)), -2.0)
            offset = 0
            for chunk in chunk_texts(texts):
                profiles = normalise_rows(
                    build_text_profiles(chunk, prototypes.shape[1])
                )
                has_letters = profiles.any(axis=1, keepdims=True)
                cosines[offset : offset + len(chunk), :-1] = np.where(
                    has_letters, profiles @ prototypes.T, -3
                )
                offset += len(chunk)
            cosines = cosines.round(12)
            lang = pa.array(labels[cosines.argmax(axis=1)], pa.string())
            score = cosines.max(axis=1).clip(0, 1)
            return pa.record_batch({"lang": lang, "score": score}).to_struct_array()

        return predict_language(utf8(text))


def fit_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    dimensions: int = 2048,
    max_languages: int = 1024,
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its documents.

    Rows with a null language, null text or no letters do not contribute. Duplicate rows are each
    counted, and other columns are ignored. The sums are integers, so the model does not depend on
    partitioning. Raises ``ValueError`` for more than ``max_languages`` labels, which bounds the
    size of the model sent to every task.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            labels = iter(batch["lang"].to_pylist())
            for chunk in chunk_texts(batch["text"]):
                for profile, language in zip(
                    build_text_profiles(chunk, dimensions), labels
                ):
                    sums[language] += profile
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch(
                    {"lang": [language], "profile": [total.astype(np.int64)]}
                )

    profile_rows = (
        documents.select(col(language_column).cast("string"), utf8(text_column))
        .toDF("lang", "text")
        .filter("lang IS NOT NULL")
        .mapInArrow(sum_profiles, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("place", "part"))
        .groupBy("lang", "place")
        .agg(F.sum("part").alias("total"))
        .groupBy("lang")
        .agg(expr("array_sort(collect_list(struct(place, total))).total AS profile"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    prototypes = np.array([row.profile for row in profile_rows], float).reshape(
        -1, dimensions
    )
    return LanguageModel([row.lang for row in profile_rows], normalise_rows(prototypes))


def build_text_profiles(texts: Sequence[bytes], dimensions: int) -> np.ndarray:
    """Return one profile per text: the weighted sum of its trigram vectors.

    Each trigram is weighted by the rounded square root of its count, so that a frequently repeated
    word does not dominate the profile.
    """
    trigrams, counts = _count_trigrams(texts)
    weights = np.sqrt(counts, dtype=np.float32).round()
    profiles = np.zeros((len(texts), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        profiles += weights[:, batch] @ _encode_trigrams(
            trigrams[batch], dimensions
        ).astype(np.float32)
    return 2 * profiles - weights.sum(axis=1, keepdims=True, dtype=float)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, using XOR for binding and rotation for permutation."""
    letters = combine_hashes(
        trigrams[:, :, None], np.arange(dimensions // 64, dtype=np.uint64)
    )
    packed = (
        np.roll(letters[:, 0], 2, axis=1)
        ^ np.roll(letters[:, 1], 1, axis=1)
        ^ letters[:, 2]
    )
    return np.unpackbits(packed.view(np.uint8), axis=1)


def _count_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as code points, and a text-by-trigram count matrix.

    Texts are lowercased. Text boundaries and runs of non-letters collapse to the symbol 0.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    char_counts = np.bincount(code_points)
    alphabet = np.array(
        [0, *(cp for cp in np.flatnonzero(char_counts) if chr(cp).isalpha())]
    )
    symbol_lookup = np.zeros(len(char_counts), np.int64)
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[code_points]
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    keep_mask = np.append(
        True, (symbols[1:] + symbols[:-1] > 0) | (text_ids[1:] != text_ids[:-1])
    )
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]

    radix = len(alphabet)
    in_same_text = text_ids[:-2] == text_ids[2:]
    codes = ((symbols[:-2] * radix + symbols[1:-1]) * radix + symbols[2:])[in_same_text]
    encoded = pa.array(codes).dictionary_encode()
    num_trigrams = len(encoded.dictionary)
    flat_indices = (
        text_ids[2:][in_same_text] * num_trigrams + encoded.indices.to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_trigrams).reshape(
        len(texts), num_trigrams
    )
    letters = np.stack(
        np.unravel_index(encoded.dictionary.to_numpy(), (radix,) * 3), axis=1
    )
    return alphabet[letters].astype(np.uint64), counts
