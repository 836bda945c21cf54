"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear SVMs over hashed character n-grams. A family's SVMs are
trained only on its own languages, so they learn the small differences between closely related
languages. Each SVM is trained in a separate task, and prediction is a map-only operation over the
documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    substring,
)

from spendloom.errors import DataValidationError
from spendloom.llm.sampling import sampling_hash, sample_diverse_texts
from spendloom.llm.texts import sigmoid, map_texts, release_memory
from spendloom.operators.columns import create_literal_df
from spendloom.session import materialize

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of closely related languages. Unlisted labels go into a catch-all family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_OTHER_FAMILY, _ALL_FAMILIES = "other", ""

_FEATURE_BITS, _LONGEST_GRAM = 14, 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_EXAMPLES_PER_LANGUAGE = 20
# The full model is shipped to every task; this limit keeps it under 100 MB.
_MAX_BINARY_CLASSIFIERS = 1_500
_MAX_DUAL = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Gives a confidence of 0.98 on an SVM's margin and 0.5 on its decision boundary.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``labels``. ``weights`` has one column per label pair; the last row is the bias."""

    labels: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the label with the most votes and a confidence based on its minimum margin.

        Ties are broken by the largest minimum pairwise margin.
        """
        margins = np.full((len(self.labels),) * 2, np.inf)
        label_pairs = combinations(range(len(self.labels)), 2)
        for (i, j), margin in zip(
            label_pairs, values @ self.weights[features], strict=True
        ):
            margins[i, j], margins[j, i] = margin, -margin
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.labels[best_index], float(
            sigmoid(_CONFIDENCE_SLOPE * min_margins[best_index])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A top-level family classifier plus one language classifier per family, keyed by family."""

    contests: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str | None, str, float]:
        """Return a text's family, its language and the product of the two stages' confidences."""
        if not self.contests or (feature_vector := _extract_features(text)) is None:
            return None, UNDETERMINED_LANGUAGE, 0.0
        family, family_confidence = self.contests[_ALL_FAMILIES].decide(*feature_vector)
        language, language_confidence = self.contests[family].decide(*feature_vector)
        return family, language, family_confidence * language_confidence


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``language`` and a ``score`` in [0, 1] for each document.

    Predictions use the full text. Texts that are null or contain no letters get ``und`` with score
    0, as do all texts if the model is empty. Exact ties are broken alphabetically by label. Rows are
    processed independently, so null and duplicate doc_ids pass through unchanged. Other columns are
    ignored, and empty input gives an empty result.
    """
    predictions = documents.select(
        "doc_id", _predict_language(model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: tuple[str, ...] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``wanted``, if given.

    All columns are preserved. An empty model cannot classify texts, so it only filters out those
    with no letters.
    """
    if not model.contests:
        return documents.where(col("text").rlike(r"\p{L}"))

    def should_keep(text: bytes) -> bool:
        family, language, score = model.predict(text)
        return (
            family is not None
            and score >= min_score
            and (wanted is None or language in wanted)
        )

    return documents.where(map_texts(lambda: should_keep, "boolean", col("text")))


def train_language_model(
    documents: DataFrame,
    max_examples: int = 8_000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Training uses at most ``max_examples`` distinct texts, split evenly across languages and sampled
    so that duplicates and near-duplicates cannot dominate. Each text is augmented with a short
    excerpt so that the model also recognises short texts.
    """
    labelled = documents.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sampling_keys = materialize(
        labelled.select(col("lang").alias("label"), sampling_hash()).distinct()
    )
    max_languages = max_examples // _MIN_EXAMPLES_PER_LANGUAGE
    languages = [
        row.label
        for row in sampling_keys.select("label").distinct().take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise DataValidationError(
            f"more than {max_languages} languages need a larger max_examples"
        )
    if not languages:
        return LanguageModel({})

    family_lookup = {
        code: family for family, codes in families.items() for code in codes
    }
    family_by_language = {
        language: family_lookup.get(language, _OTHER_FAMILY)
        for language in sorted(languages)
    }
    # For each classifier, map its training languages to their class labels.
    label_maps = {_ALL_FAMILIES: family_by_language} | {
        family: {
            language: language
            for language in family_by_language
            if family_by_language[language] == family
        }
        for family in family_by_language.values()
    }
    sample = sample_diverse_texts(
        documents, sampling_keys, max_examples // len(languages)
    )
    return LanguageModel(
        _train_classifiers(_build_training_examples(sample), label_maps)
    )


def _predict_language(model: LanguageModel) -> Column:
    return_type = "struct<family: string, language: string, score: double>"
    return map_texts(lambda: model.predict, return_type, col("text"))


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a sparse unit vector of square-root hashed n-gram frequencies, plus a bias term."""
    if (ngram_counts := _count_ngrams(text)) is None:
        return None
    features, counts = ngram_counts
    return features, _sqrt_frequencies(counts)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / counts[-1])


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """Return hashed n-gram indices and counts. The last entry is the bias and holds the total count."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return None
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _LONGEST_GRAM):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    ngram_indices = np.concatenate(hashes) >> (32 - _FEATURE_BITS)
    counts = np.bincount(ngram_indices, minlength=2**_FEATURE_BITS + 1)
    counts[-1] = len(ngram_indices)
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _pack_ngram_counts(text: bytes) -> tuple[bytes, bytes, int] | None:
    """Pack ``_count_ngrams`` output into the smallest integer types, with the total kept separate.

    This typically takes three bytes per feature.
    """
    if (ngram_counts := _count_ngrams(text)) is None:
        return None
    features, counts = ngram_counts
    downcast_counts = counts[:-1].astype(np.min_scalar_type(counts[:-1].max()))
    return (
        features.astype(np.uint16).tobytes(),
        downcast_counts.tobytes(),
        int(counts[-1]),
    )


def _unpack_features(
    features: bytes, counts: bytes, total: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.frombuffer(features, np.uint16)
    unpacked_counts = np.frombuffer(counts, f"u{len(counts) // (len(indices) - 1)}")
    return indices, _sqrt_frequencies(np.append(unpacked_counts, total)).astype(
        np.float32
    )


def _build_training_examples(sample: DataFrame) -> DataFrame:
    """Build examples with ``lang`` and a packed n-gram ``profile`` for each text and its excerpt."""
    full_text = col("text").cast("string")
    excerpt = substring(
        full_text, pmod("draw", F.length(full_text) + 1), 8 + pmod("draw", lit(61))
    )
    texts = sample.select("label", explode(array(full_text, excerpt)).alias("text"))
    return_type = "struct<features: binary, counts: binary, total: bigint>"
    profile = map_texts(lambda: _pack_ngram_counts, return_type, col("text"))
    return texts.select(
        col("label").alias("lang"), sampling_hash(), profile.alias("profile")
    )


def _train_classifiers(
    examples: DataFrame, label_maps: Mapping[str, Mapping[str, str]]
) -> dict[str, OneVsOneClassifier]:
    labels = {
        classifier: tuple(sorted(set(label_map.values())))
        for classifier, label_map in label_maps.items()
    }
    label_pairs = {
        classifier: list(combinations(classes, 2))
        for classifier, classes in labels.items()
    }
    if sum(map(len, label_pairs.values())) > _MAX_BINARY_CLASSIFIERS:
        raise DataValidationError(
            "too many languages share a family; divide them into more families"
        )
    target_rows = [
        (classifier, pair_index, language, 1.0 if label == pair[0] else -1.0)
        for classifier, label_map in label_maps.items()
        for pair_index, pair in enumerate(label_pairs[classifier])
        for language, label in label_map.items()
        if label in pair
    ]
    weights = {
        classifier: np.zeros((2**_FEATURE_BITS + 1, len(pairs)), np.float32)
        for classifier, pairs in label_pairs.items()
    }
    if target_rows:
        targets = create_literal_df(
            examples.sparkSession, ["contest", "duel", "lang", "side"], target_rows
        )
        trained_svms = (
            examples.join(broadcast(targets), "lang")
            .groupBy("contest", "duel")
            .applyInArrow(
                _train_binary_svm, "contest string, duel bigint, weights binary"
            )
        )
        for classifier, pair_index, weight_bytes in trained_svms.collect():
            weights[classifier][:, pair_index] = np.frombuffer(weight_bytes, np.float32)
    return {
        classifier: OneVsOneClassifier(labels[classifier], weights[classifier])
        for classifier in label_maps
    }


def _train_binary_svm(duel: pa.Table) -> pa.Table:
    """Train a hinge-loss SVM for one label pair by dual coordinate descent (Hsieh et al., 2008)."""
    release_memory()
    # Sort only the row indices: filtering or sorting the table would copy every profile.
    order = pc.sort_indices(duel, [("draw", "ascending"), ("side", "ascending")])
    profiles = duel["profile"]
    targets = duel["side"].to_pylist()
    examples = []
    for row_index in order.to_pylist():
        if packed := profiles[row_index].as_py():
            features, values = _unpack_features(**packed)
            examples.append((features, targets[row_index] * values))
    weights = np.zeros(2**_FEATURE_BITS + 1, np.float32)
    duals = np.zeros(len(examples))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for i in shuffle(len(examples)):
            features, signed_values = examples[i]
            unclipped_dual = duals[i] + (1 - weights[features] @ signed_values) / (
                signed_values @ signed_values
            )
            if step := min(max(unclipped_dual, 0.0), _MAX_DUAL) - duals[i]:
                duals[i] += step
                weights[features] += step * signed_values
        if np.abs(duals - previous_duals).max(initial=0) < _TOLERANCE:
            break
    group_key = duel.select(["contest", "duel"]).slice(0, 1)
    return group_key.append_column("weights", pa.array([weights.tobytes()]))
