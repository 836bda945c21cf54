"""Toxicity scoring with a weighted lexicon that is robust to common obfuscations.

Each text is normalized to lowercase words, and an Aho-Corasick automaton finds all terms and
exception phrases in one pass. The weights of terms outside exception phrases are summed and divided
by the text length. Scoring is a map-only operation. ``train_lexicon`` learns the terms and weights
for a corpus in any language from labeled documents.
"""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log

from spendloom.errors import DataValidationError
from spendloom.llm.sampling import sampling_hash, sample_diverse_texts
from spendloom.llm.texts import sigmoid, map_texts, find_equal_runs, slice_batches
from spendloom.session import materialize

# Cyrillic, Greek and phonetic characters that resemble each Latin letter, in upper or lower case.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$", "oieastbgas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$][0-9@$]*")

# Smoothing term added to the word count, so that one match does not flag a very short text.
_PRIOR_WORDS = 100
_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_DOCUMENTS, _MIN_RATE_RATIO = 3, 20
_SLICE_BYTES = 2 << 20
_PENALTY, _SWEEPS = 0.01, 25
# The model is fitted on the driver. Estimated memory use per term and per (term, text) match.
_TERM_BYTES, _MATCH_BYTES = 1_000, 50
_FIT_BYTES = 1 << 30


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``idiot*``), plus exception phrases that suppress matches.

    The log-odds of a text are ``bias`` plus the total matched weight per 100 words.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


# Common English insults, and benign phrases that could otherwise cause false positives.
SEED_LEXICON = Lexicon(
    weights=dict.fromkeys(
        (
            "asshole*",
            "bastard*",
            "bitch*",
            "fuck*",
            "go to hell",
            "idiot*",
            "imbecile*",
            "kill yourself",
            "moron*",
            "piece of shit",
            "scum",
            "scumbag*",
        ),
        5.0,
    )
    | dict.fromkeys(("dumb", "jerk", "loser", "losers", "shut up", "stupid"), 3.0),
    exceptions=(
        "bastard sword",
        "class clown",
        "clown fish",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that the text as a whole is toxic. Null is treated as empty."""

    def make_scorer() -> Callable[[bytes], float]:
        match_terms = _make_term_matcher(lexicon)
        weights = list(lexicon.weights.values())
        return lambda text: sigmoid(
            lexicon.bias
            + sum(weights[term_id] * density for term_id, density in match_terms(text))
        )

    return map_texts(make_scorer, "double", text)


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``toxic`` (``score >= threshold``) for each row.

    Null and empty texts get the same score as texts with no matches, and long texts are not
    truncated. Rows are scored independently, so null and duplicate doc_ids are preserved. Other
    columns are ignored, and an empty input produces an empty result.
    """
    scored_df = documents.select(
        "doc_id", toxicity_score(col("text"), lexicon).alias("score")
    )
    return scored_df.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, keeping all columns."""
    return documents.where(toxicity_score(col("text"), lexicon) < threshold)


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    start: Lexicon = SEED_LEXICON,
    examples_per_label: int = 15_000,
) -> Lexicon:
    """Extend and reweight the ``start`` lexicon using ``documents`` and ``labels`` (doc_id, toxic).

    Training uses at most ``examples_per_label`` distinct texts per class, sampled so that duplicates
    and near-duplicates cannot dominate. All words and stems that are much more frequent in toxic
    texts become candidates, and their weights are fitted by logistic regression. Raises
    ``DataValidationError`` if fitting would need more than 1 GiB of memory.

    Null labels are ignored, a text with conflicting labels is treated as toxic, and duplicate texts
    count once. During candidate selection, a group of near-duplicates with the same label also
    counts once. If either class has no examples, ``start`` is returned unchanged.
    """
    sample_keys_df = materialize(_get_labeled_sample_keys(documents, labels))
    if sample_keys_df.select("label").distinct().count() < 2:
        return start
    sample_df = sample_diverse_texts(
        documents, sample_keys_df, examples_per_label, fold
    )
    examples_df = sample_df.withColumnRenamed("label", "toxic")
    prior = dict.fromkeys(_select_candidate_terms(examples_df), 0.0) | dict(
        start.weights
    )
    candidate_lexicon = replace(start, weights=prior)
    features = map_texts(
        lambda: _make_term_matcher(candidate_lexicon),
        "array<struct<term: int, density: double>>",
        col("text"),
    )
    training_data = examples_df.select("toxic", features.alias("found")).toArrow()
    fitted_weights = _fit_weights(
        training_data, np.array(list(prior.values())), start.bias
    )
    weights = {
        term: round(float(weight), 4)
        for term, weight in zip(prior, fitted_weights, strict=True)
    }
    return replace(
        start, weights={term: weight for term, weight in weights.items() if weight}
    )


class _CharNormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            normalized = ""
        elif category[0] in "LMN" or character in "@$":
            normalized = _HOMOGLYPH_TO_LATIN.get(character, character.casefold())
        else:
            normalized = " "
        self[code_point] = normalized
        return normalized


_CHAR_NORMALIZATION_TABLE = _CharNormalizationTable()


def fold(text: str) -> list[str]:
    """Split a text into words, normalizing case, invisible characters, homoglyphs and leetspeak.

    Accents are preserved because they distinguish words in most languages.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(
        _CHAR_NORMALIZATION_TABLE
    )
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode leetspeak within words. Keep standalone numbers; drop long or standalone symbol runs."""
    run = match[0]
    text = match.string
    start = match.start()
    stop = match.end()
    in_word = text[start - 1 : start].isalpha() or text[stop : stop + 1].isalpha()
    if not any(digit in run for digit in string.digits) and (
        len(run) > 2 or not in_word
    ):
        return " "
    return run.translate(_LEETSPEAK_TABLE) if in_word else run


def _make_term_matcher(lexicon: Lexicon) -> Callable[[bytes], list[tuple[int, float]]]:
    """Build a function that returns (term index, hits per 100 words) for each term in a text."""
    automaton = ahocorasick.Automaton()
    for term_id, phrase in [
        *enumerate(lexicon.weights),
        *((None, e) for e in lexicon.exceptions),
    ]:
        if words := fold(phrase):
            pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
            # The digit 1 is normalized to "i" but can also stand for "l", so match both variants.
            for variant in {pattern, pattern.replace("l", "i")}:
                automaton.add_word(
                    variant, [*automaton.get(variant, ()), (term_id, len(pattern))]
                )
    automaton.make_automaton()

    def match_terms(text: bytes) -> list[tuple[int, float]]:
        words = fold(text.decode(errors="replace"))
        normalized = f" {' '.join(words)} "
        exception_mask = bytearray(len(normalized))
        hits = []
        for end_index, entries in automaton.iter(normalized) if len(automaton) else ():
            for term_id, length in entries:
                span = slice(end_index + 1 - length, end_index + 1)
                if term_id is None:
                    exception_mask[span] = b"\1" * length
                else:
                    hits.append((term_id, span))
        counts = Counter(
            term_id for term_id, span in hits if not all(exception_mask[span])
        )
        return [
            (term_id, 100 * n / (len(words) + _PRIOR_WORDS))
            for term_id, n in counts.items()
        ]

    return match_terms


def _get_labeled_sample_keys(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``label`` of each distinct labeled text, keyed by its sampling hash (``draw``).

    The texts themselves are not shuffled.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    return (
        documents.select("doc_id", sampling_hash())
        .distinct()
        .join(doc_labels_df.dropna().hint("merge"), "doc_id")
        .groupBy("draw")
        .agg(F.max("label").alias("label"))
    )


def _select_candidate_terms(examples_df: DataFrame) -> list[str]:
    """Return words and stems much more frequent in toxic texts than in clean ones, strongest first.

    A group of near-duplicates counts as one document with the group's mean hit counts. Otherwise, a
    heavily duplicated text would inflate the word total and dilute the term rates of other texts.
    """
    # Singletons get a null group so that their counts can be pre-aggregated before the shuffle.
    texts_df = examples_df.selectExpr(
        "text", "toxic", "if(copies > 1, `group`, NULL) `group`", "copies"
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_terms,
        "term string, toxic boolean, group bigint, copies bigint, hits bigint, documents bigint",
    )
    group_counts_df = partial_counts_df.groupBy("term", "toxic", "group", "copies").agg(
        expr("if(copies > 1, 1, sum(documents)) AS documents"),
        expr("CAST(sum(hits) / copies AS decimal(28, 12)) AS mean_hits"),
        expr("sum(hits) AS hits"),
        expr("sum(documents) AS matches"),
    )
    term_counts_df = materialize(
        group_counts_df.groupBy("term")
        .agg(
            expr("sum(if(toxic, documents, 0)) AS documents"),
            expr("double(sum(if(toxic, mean_hits, 0))) AS toxic"),
            expr("double(sum(if(toxic, 0, mean_hits))) AS clean"),
            expr("sum(if(toxic, hits, 0)) AS toxic_hits"),
            expr("sum(matches) AS matches"),
        )
        .where(f"documents >= {_MIN_TOXIC_DOCUMENTS}")
    )
    word_totals = term_counts_df.where("term = '*'").first()
    if word_totals is None:
        return []
    rate_ratio = (
        col("toxic") / (col("clean") + 1) * (word_totals.clean / word_totals.toxic)
    )
    candidates_df = term_counts_df.where(rate_ratio >= _MIN_RATE_RATIO)
    _check_term_limit(candidates_df)
    ranked_terms = (
        candidates_df.orderBy(desc(col("documents") * log(rate_ratio)), "term")
        .select("term", "toxic_hits")
        .collect()
    )
    # A stem with no more toxic hits than a longer term would only add false positives.
    redundant_stems = {
        (f"{row.term[:length]}*", row.toxic_hits)
        for row in ranked_terms
        for length in range(
            len(row.term) - 1 if row.term.endswith("*") else len(row.term) + 1
        )
    }
    return [
        row.term
        for row in ranked_terms
        if (row.term, row.toxic_hits) not in redundant_stems
    ]


def _check_term_limit(terms: DataFrame) -> None:
    """Raise if the fit would exceed the memory limit. Dropping terms would cause false negatives."""
    num_terms, num_matches = terms.selectExpr(
        "count(*)", "coalesce(sum(matches), 0)"
    ).first()
    if num_terms * _TERM_BYTES + num_matches * _MATCH_BYTES > _FIT_BYTES:
        raise DataValidationError(
            f"{num_terms:,} candidate terms with {num_matches:,} matches are too many to weigh in memory; "
            "lower examples_per_label"
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the term and document frequency of each word and stem. ``*`` matches every word."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        tokenized_texts = [
            fold(text.decode(errors="replace")) for text in batch["text"].to_pylist()
        ]
        word_lists = pa.array(tokenized_texts, pa.list_(pa.string()))
        words, row_indices = word_lists.flatten(), pc.list_parent_indices(word_lists)
        group_keys = {
            name: batch[name].take(row_indices) for name in ("toxic", "group", "copies")
        }
        lengths = pc.utf8_length(words)
        stems = (
            (pc.utf8_replace_slice(words, n, 2**31, "*"), pc.greater_equal(lengths, n))
            for n in (0, *_STEM_LENGTHS)
        )
        for terms, mask in [(words, words.is_valid()), *stems]:
            yield from (
                pa.table({"term": terms, **group_keys, "owner": row_indices})
                .filter(mask)
                .group_by(["term", *group_keys], use_threads=False)
                .aggregate([("owner", "count"), ("owner", "count_distinct")])
                .rename_columns(
                    {"owner_count": "hits", "owner_count_distinct": "documents"}
                )
                .to_batches()
            )


def _fit_weights(training_data: pa.Table, prior: np.ndarray, bias: float) -> np.ndarray:
    """Fit a non-negative logistic regression by coordinate descent, regularized toward ``prior``.

    The rare words of a heavily duplicated toxic text share the small total weight needed to
    classify it, which keeps them from causing false positives on other texts.
    """
    features = training_data["found"].combine_chunks()
    labels = training_data["toxic"].to_numpy()
    term_ids, densities = (column.to_numpy() for column in features.flatten().flatten())
    order = np.argsort(term_ids, kind="stable")
    row_indices = pc.list_parent_indices(features).to_numpy()[order]
    densities = densities[order]
    term_ids, weights = term_ids[order], prior.copy()
    log_odds = bias + np.bincount(
        row_indices, weights[term_ids] * densities, len(labels)
    )
    term_slices = [
        (term_ids[start], slice(start, start + n))
        for start, n in zip(*find_equal_runs(term_ids))
    ]
    for _ in range(_SWEEPS):
        for term_id, term_slice in term_slices:
            rows = row_indices[term_slice]
            density = densities[term_slice]
            probs = sigmoid(log_odds[rows])
            gradient = (probs - labels[rows]) @ density + _PENALTY * (
                weights[term_id] - prior[term_id]
            )
            hessian = (probs * (1 - probs)) @ density**2 + _PENALTY
            step = max(min(-gradient / hessian, 1.0), -1.0, -weights[term_id])
            weights[term_id] += step
            log_odds[rows] += step * density
    return weights
