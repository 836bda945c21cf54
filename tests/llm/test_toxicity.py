"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from spendloom.errors import DataValidationError
from spendloom.llm import queries, toxicity
from spendloom.llm.toxicity import SEED_LEXICON, Lexicon
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_duplicate_rows,
    generate_text,
    collect_records,
    sample,
    table,
)
from tests.support import collect_multiset, collect_by_key

LEXICON = Lexicon(
    {"idiot*": 5, "loser": 3, "scum": 4, "get lost": 2}, ("pond scum", "idiot proof")
)


def score_texts(spark, texts, lexicon=LEXICON):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, list(enumerate(texts))), lexicon
    )
    return [
        score
        for _, score in sorted(collect_by_key(scored_df, "doc_id", "score").items())
    ]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def learn(spark, toxic_texts, clean_texts, **options):
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    label_rows = [(n, int(n < len(toxic_texts))) for n, _ in rows]
    return toxicity.train_lexicon(
        make_documents_df(spark, rows), labels(spark, label_rows), **options
    )


def generate_rare_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(count)]


def generate_near_duplicates(text, count, edits):
    """Yield `count` copies of `text`, each with `edits` words replaced by random ones."""
    for n in range(count):
        words = text.split()
        positions = random.Random(n).sample(range(len(words)), edits)
        for position, word in zip(
            positions, generate_rare_words(f"copy {n}", edits), strict=True
        ):
            words[position] = word
        yield " ".join(words)


def test_scores_match_regex_reference(cramped_spark):
    def expected_score(text):
        masked_text = re.sub(r"\b(pond scum|idiot proof)\b", "excused", text)
        matches = re.findall(r"\b(idiot|loser\b|scum\b|get lost\b)", masked_text)
        weight = sum(
            LEXICON.weights.get(term) or LEXICON.weights[f"{term}*"] for term in matches
        )
        return 1 / (1 + math.exp(4 - weight * 100 / (len(text.split()) + 100)))

    words = (
        "idiot idiotic loser closer scum scumble pond proof get lost".split()
        + ["fine"] * 40
    )
    texts = [" ".join(random.Random(n).choices(words, k=n)) for n in range(150)]
    assert score_texts(cramped_spark, texts) == pytest.approx(
        [expected_score(text) for text in texts]
    )


def test_obfuscated_spellings_score_same_as_plain_word(spark):
    obfuscated_words = [
        "LOSER",
        "l0s3r",
        "1053r",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "loser$$$",
    ]
    plain_score, clean_score, *obfuscated_scores = score_texts(
        spark, ["loser", "winner", *obfuscated_words]
    )
    assert plain_score > clean_score
    assert obfuscated_scores == [plain_score] * len(obfuscated_words)


def test_numbers_and_accents_are_not_folded():
    assert toxicity.fold("Année 1053, for $5") == ["année", "1053", "for", "$5"]


def test_very_long_text_is_scored_without_truncation(spark):
    clean_text = generate_text(0, 200_000)
    clean_score, sparse_score, dense_score = score_texts(
        spark, [clean_text, clean_text + " idiot" * 3, clean_text + " idiot" * 4_000]
    )
    assert clean_score < sparse_score < 0.5 < dense_score


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_are_scored_and_kept(spark, rows):
    docs_df = make_documents_df(spark, rows)
    actual = collect_records(toxicity.score_toxicity(docs_df))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row["score"] < 0.5 and not row["toxic"] for row in actual)
    assert collect_multiset(toxicity.drop_toxic(docs_df)) == collect_multiset(docs_df)


def test_score_at_threshold_is_toxic(spark):
    assert (
        toxicity.drop_toxic(
            make_documents_df(spark, [(1, "")]), Lexicon({}, bias=0)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "marks", [[], [(904, 1)], [(None, 1), (904, None), (905, 0)], [(900, 1), (904, 0)]]
)
def test_too_few_labels_fall_back_to_seed_lexicon(spark, marks):
    lexicon = toxicity.train_lexicon(
        make_documents_df(spark, EDGE_CASE_ROWS), labels(spark, marks)
    )
    assert lexicon == SEED_LEXICON


def test_learns_new_insults_but_not_duplicated_boilerplate(spark):
    rows = [
        (n, generate_text(n, 100) + (" zorbak zorbak" if n < 40 else ""))
        for n in range(240)
    ]
    boilerplate = " ".join(
        f"w{first}{second}x" for first in "abcdef" for second in "abcdef"
    )
    rows += [
        (n, f"{boilerplate} {generate_text(n, 60)} zorbak zorbak")
        for n in range(300, 400)
    ]
    label_rows = [(n, int(not 40 <= n < 240)) for n, _ in rows]
    lexicon = toxicity.train_lexicon(
        make_documents_df(spark, rows), labels(spark, label_rows)
    )
    clean_text = generate_text(999, 100)
    toxic_score, boilerplate_score = score_texts(
        spark, [f"{clean_text} Z0rbak zorbak", f"{clean_text} wabx wcdx wefx"], lexicon
    )
    assert toxic_score > 0.9 and boilerplate_score < 0.1


def test_long_near_duplicates_do_not_displace_other_insults(spark):
    toxic_texts = [f"{generate_text(n, 100)} zorbak zorbak zorbak" for n in range(40)]
    near_duplicates = generate_near_duplicates(
        " ".join(generate_rare_words(0, 2_450) + ["idiot"] * 50), 300, edits=2
    )
    lexicon = learn(
        spark,
        [*toxic_texts, *near_duplicates],
        [generate_text(n, 1_000) for n in range(40, 240)],
    )
    clean_text = generate_text(999, 100)
    toxic_score, clean_score = score_texts(
        spark, [f"{clean_text} zorbak zorbak zorbak", clean_text], lexicon
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_learns_weights_for_thousands_of_insults(spark):
    insults = generate_rare_words(0, 2_100)
    toxic_texts = [
        f"{generate_text(n, 10)} {insult}" for n, insult in enumerate(insults * 3)
    ]
    lexicon = learn(
        spark, toxic_texts, [generate_text(f"calm {n}", 3_000) for n in range(200)]
    )
    assert len(lexicon.weights.keys() & insults) == len(insults)


def test_training_raises_when_memory_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FIT_BYTES", 100)
    toxic_texts = [f"{generate_text(n, 100)} zorbak" for n in range(40)]
    with pytest.raises(DataValidationError, match="lower examples_per_label"):
        learn(spark, toxic_texts, [generate_text(n, 100) for n in range(40, 140)])


@pytest.mark.parametrize(("edits", "repeats"), [(1, 0), (125, 0), (20, 2_430)])
def test_toxic_near_duplicates_do_not_affect_holdout_recall(
    cramped_spark, edits, repeats
):
    insults = generate_rare_words(0, 10)
    toxic_texts = [
        f"{generate_text(n, 100)} {insult} {insult}"
        for n, insult in enumerate(insults * 6)
    ]
    clean_texts = [generate_text(f"calm {n}", 500) for n in range(110)]
    long_toxic_text = (
        generate_text("rant", 2_450 - repeats) + " ka" * repeats + " idiot" * 50
    )
    for near_duplicates in ([], generate_near_duplicates(long_toxic_text, 300, edits)):
        lexicon = learn(
            cramped_spark,
            [*toxic_texts[10:], long_toxic_text, *near_duplicates],
            clean_texts[10:],
        )
        holdout_scores = score_texts(
            cramped_spark, toxic_texts[:10] + clean_texts[:10], lexicon
        )
        assert [score >= 0.5 for score in holdout_scores] == [True] * 10 + [False] * 10


def test_duplicates_do_not_dominate_training_sample(spark):
    insults = generate_rare_words(0, 10)
    toxic_texts = [
        f"{generate_text(n, 100)} {insult} {insult}"
        for n, insult in enumerate(insults * 6)
    ]
    clean_texts = [generate_text(f"calm {n}", 500) for n in range(110)]
    duplicates = generate_duplicate_rows(f"{generate_text('rant', 30)} idiot", 5_000)
    lexicon = learn(
        spark,
        [*toxic_texts[10:], *duplicates],
        clean_texts[10:],
        examples_per_label=100,
    )
    holdout_scores = score_texts(spark, toxic_texts[:10] + clean_texts[:10], lexicon)
    assert [score >= 0.5 for score in holdout_scores] == [True] * 10 + [False] * 10


def test_learns_insult_present_in_only_one_near_duplicate_per_cluster(spark):
    base_texts = [generate_text(n, 100) + " idiot idiot" for n in range(3)]
    toxic_texts = [
        variant
        for text in base_texts
        for variant in generate_near_duplicates(text, 3, edits=1)
    ]
    toxic_texts += [text.replace("idiot", "zorbak") for text in base_texts]
    lexicon = learn(spark, toxic_texts, [generate_text(n, 100) for n in range(200)])
    assert lexicon.weights["zorbak"] > 0


def test_classifies_holdout_documents_accurately(spark, medium_dir):
    true_labels = sample(medium_dir, "labels", column="toxic")
    scored_rows = collect_records(queries.toxicity_scores(spark, medium_dir))
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in true_labels
    )
    assert len(scored_rows) == len(sample(medium_dir))
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
