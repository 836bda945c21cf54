import math
import re
from collections import Counter
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendloom.errors import DataValidationError
from spendloom.llm import languages, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_duplicate_rows,
    generate_text,
    collect_records,
    sample,
    table,
)
from tests.support import collect_by_key

# Synthetic languages. Languages in the same family share most of their syllables.
NORDIC = ("sk", "en", "og", "et", "ar", "il")
IBERIAN = ("os", "que", "da", "el", "mu", "ra")
SYLLABLES = {
    "da": (*NORDIC, "æg", "øj"),
    "no": (*NORDIC, "kj", "øy"),
    "sv": (*NORDIC, "äk", "öd"),
    "es": (*IBERIAN, "ñe", "ión"),
    "pt": (*IBERIAN, "nh", "ção"),
    "unlisted": ("да", "ны", "ко", "ще"),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(cramped_spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(90)
    ]
    edge_case_rows = [(None, "da"), ("", "sv"), ("123", "es"), ("no label", None)]
    return languages.train_language_model(
        make_labelled_df(cramped_spark, rows * 2 + edge_case_rows), max_examples=300
    )


def test_distinguishes_similar_languages_within_a_family(spark, model):
    true_labels = list(SYLLABLES) * 20
    rows = [
        (n, generate_text(1000 + n, 30, SYLLABLES[lang]))
        for n, lang in enumerate(true_labels)
    ]
    predictions = collect_records(
        languages.identify_languages(make_documents_df(spark, rows), model)
    )
    assert all(
        row["language"] == true_labels[row["doc_id"]] and 0.4 < row["score"] <= 1
        for row in predictions
    )
    assert {row["language"]: row["family"] for row in predictions} == {
        **dict.fromkeys(("da", "no", "sv"), "germanic"),
        **dict.fromkeys(("es", "pt"), "romance"),
        "unlisted": "other",
    }
    assert model.contests["germanic"].weights.shape[1] == 3


def test_predictions_match_reference_ngram_voting(model):
    def extract_features(text):
        normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        ngrams = [
            normalised[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalised) - n + 1)
        ]
        hashes = (
            reduce(lambda h, c: (h + ord(c)) * 0x9E3779B1 % 2**32, g, 0) for g in ngrams
        )
        bucket_counts = Counter(value >> 18 for value in hashes)
        return {
            bucket: math.sqrt(n / len(ngrams)) for bucket, n in bucket_counts.items()
        } | {2**14: 1}

    def predict_label(classifier, text):
        margins = {label: [math.inf] for label in classifier.labels}
        for pair_index, (first, second) in enumerate(
            combinations(classifier.labels, 2)
        ):
            margin = sum(
                x * classifier.weights[bucket, pair_index]
                for bucket, x in extract_features(text).items()
            )
            margins[first].append(margin)
            margins[second].append(-margin)
        return max(
            margins, key=lambda x: (sum(m > 0 for m in margins[x]), min(margins[x]))
        )

    for seed in range(60):
        text = (
            generate_text(seed, 1 + seed % 4, sum(SYLLABLES.values(), ())).title()
            + ", 12!"
        )
        family = predict_label(model.contests[""], text)
        assert model.predict(text.encode())[:2] == (
            family,
            predict_label(model.contests[family], text),
        )


@pytest.mark.parametrize("repeats", [1, 300, 70_000])
def test_ngram_count_packing_is_lossless(repeats):
    text = f"{generate_text(1, 40, NORDIC)} {'ab ' * repeats}"
    indices, values = languages._extract_features(text.encode())
    unpacked_indices, unpacked_values = languages._unpack_features(
        *languages._pack_ngram_counts(text.encode())
    )
    assert unpacked_indices.tolist() == indices.tolist()
    assert unpacked_values.tolist() == values.astype(np.float32).tolist()


def test_training_examples_use_under_four_bytes_per_feature(spark):
    texts = [generate_text(n, 100, NORDIC) for n in range(20)]
    sampled_df = make_labelled_df(spark, [(text, "da") for text in texts]).selectExpr(
        "lang AS label", "binary(text) AS text", "xxhash64(text) AS draw"
    )
    num_features = sum(
        len(languages._extract_features(text.encode())[0]) for text in texts
    )
    profiles = languages._build_training_examples(sampled_df).toArrow()["profile"]
    assert len(profiles) == 2 * len(texts) and profiles.nbytes < 4 * num_features


def test_ties_resolve_to_first_label():
    classifier = languages.OneVsOneClassifier(("da", "no", "sv"), np.zeros((1, 3)))
    assert classifier.decide(np.array([0]), np.array([1.0])) == ("da", 0.5)


def test_training_is_robust_to_many_duplicates_and_empty_rows(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(90)
    ]
    noise = [
        *generate_duplicate_rows(generate_text("line", 20, NORDIC), 5_000),
        *map(str, range(5_000)),
    ]
    noisy_model = languages.train_language_model(
        make_labelled_df(spark, rows + [(t, "no") for t in noise]), 300
    )
    for i, lang in enumerate(list(SYLLABLES) * 20):
        assert (
            noisy_model.predict(generate_text(1000 + i, 30, SYLLABLES[lang]).encode())[
                1
            ]
            == lang
        )


def test_long_text_is_classified_without_truncation(model):
    text = f"{generate_text(1, 2_000, SYLLABLES['es'])} {generate_text(2, 200_000, SYLLABLES['sv'])}"
    assert model.predict(text.encode())[1] == "sv"


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    predictions = collect_records(
        languages.identify_languages(make_documents_df(spark, rows), model)
    )
    assert Counter(
        (row["doc_id"], row["language"] == "und") for row in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    texts = [
        generate_text(5, 50, SYLLABLES["pt"]),
        generate_text(5, 50, SYLLABLES["no"]),
        "42",
        None,
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    assert set(
        collect_by_key(
            languages.filter_by_language(documents_df, model), "doc_id", "score"
        )
    ) == {0, 1}
    filtered_df = languages.filter_by_language(documents_df, model, wanted=("no",))
    assert collect_by_key(filtered_df, "doc_id", "score") == {1: "score"}


def test_training_handles_one_or_zero_languages(spark):
    single_language_model = languages.train_language_model(
        make_labelled_df(spark, [("some words", "en")])
    )
    empty_model = languages.train_language_model(
        make_labelled_df(spark, [("some words", None)])
    )
    assert single_language_model.predict(b"anything") == ("germanic", "en", 1.0)
    assert empty_model.predict(b"anything") == (None, "und", 0.0)
    assert (
        languages.filter_by_language(
            make_documents_df(spark, [(1, "a"), (2, "1")]), empty_model
        ).count()
        == 1
    )


def test_training_raises_on_too_many_labels(spark):
    with pytest.raises(DataValidationError):
        languages.train_language_model(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_examples=20
        )
    with pytest.raises(DataValidationError, match="families"):
        languages.train_language_model(
            make_labelled_df(spark, [("a", str(label)) for label in range(60)])
        )


def test_holdout_accuracy(spark, medium_dir):
    true_labels = sample(medium_dir, column="lang")
    predictions = collect_records(queries.language_predictions(spark, medium_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels)
    assert sum(is_correct) > 0.97 * len(is_correct)
