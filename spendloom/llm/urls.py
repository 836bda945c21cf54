"""URL filtering by rules, with a character language model classifier for unmatched URLs.

Accepted and rejected URLs each get a variable-order Markov model with Witten-Bell smoothing. A
URL's score is its mean log-likelihood ratio per character. Platt scaling, fitted on held-out
hosts, converts that score into the probability of rejection.

N-gram counts cover all labelled URLs. They use a small fixed alphabet, which caps the model at
14 MB regardless of corpus size, so scoring is a map-only step with a broadcast lookup table.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
)

from spendloom.llm.texts import (
    sigmoid,
    lengths_to_offsets,
    positions_within_runs,
    to_utf8_bytes,
)

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, drugs, pornography, piracy or advertising.
SUSPICIOUS_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "casinos",
    "jackpot",
    "poker",
    "roulette",
    "slots",
    "cialis",
    "pills",
    "viagra",
    "escort",
    "escorts",
    "porn",
    "porno",
    "xxx",
    "keygen",
    "warez",
    "ads",
    "adserver",
    "popunder",
)

# Each letter and separator has its own symbol, and all digits share one. Two extra symbols
# represent any other byte and the start or end of a URL.
_CHAR_CLASSES = (
    *(c + c.upper() for c in string.ascii_lowercase),
    *"-._~:/?#&=%+@,",
    string.digits,
)
_OTHER = len(_CHAR_CLASSES)
_END = len(_CHAR_CLASSES) + 1
_ALPHABET_SIZE = _END + 1
_BYTE_TO_SYMBOL = bytes(
    next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), _OTHER)
    for byte in range(256)
)
_CONTEXT_LENGTH = 3
_NUM_NGRAMS = _ALPHABET_SIZE ** (_CONTEXT_LENGTH + 1)
_NUM_FOLDS = 2
_HOST, _PATH, _REST = 1, 2, 3
_CALIBRATION_DIGITS, _NEWTON_STEPS = 3, 50


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs that match a host (or its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Mask:
    """Strips a URL's scheme, top-level domain, given host ``labels`` and leading path ``segments``.

    This prevents label leakage: examples labelled by rules differ in exactly those parts, so a
    model trained on them would only relearn the rules.
    """

    labels: tuple[str, ...] = ()
    segments: int = 0

    @classmethod
    def over(cls, rules: Sequence[UrlRule]) -> "Mask":
        labels = {label for rule in rules for label in rule.host.split(".")}
        depths = (rule.path.rstrip("/").count("/") for rule in rules)
        return cls(tuple(sorted(labels)), max(depths, default=0))

    def apply(self) -> Column:
        """Return the ``url`` column with the masked parts removed."""
        labels = split(_extract_host(), r"\.")
        segments = split(_extract_url_part(_PATH), "/")
        host_parts = F.filter(
            F.slice(labels, 1, size(labels) - 1), lambda x: ~x.isin(*self.labels)
        )
        path_parts = F.slice(segments, self.segments + 2, size(segments))
        host_and_path = concat_ws(
            "/", array_join(host_parts, "."), array_join(path_parts, "/")
        )
        return concat(host_and_path, _extract_url_part(_REST))


@dataclass(frozen=True)
class UrlModel:
    """Per-n-gram log-likelihood ratios and the Platt scaling parameters for their mean."""

    log_ratios: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0
    mask: Mask | None = None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with ASCII letters lower-cased. Host and path are empty if
    the URL is null or has no ``://``. The longest matching rule wins, and block rules win ties.
    """
    parsed = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        _extract_url_part(_PATH).alias("path"),
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    suspicious_words: Sequence[str] = SUSPICIOUS_WORDS,
) -> DataFrame:
    """Return the ``apply_rules`` columns and ``block_probability``, with a verdict for every row.

    A URL that matches no rule is blocked if its log-likelihood ratio is positive and its
    probability exceeds the threshold; ties are allowed. If no ``model`` is given, one is trained on
    the pages: hosts containing any of the ``suspicious_words`` are labelled rejected, and other
    pages allowed by a rule are labelled accepted. Block rules provide no labels, because they
    target a location and say nothing about character patterns.

    A null URL is treated as empty, and long URLs are not truncated. Null and duplicate page_ids
    pass through unchanged. Other columns are ignored, and empty input returns no rows.
    """
    with_rules = apply_rules(pages, rules)
    if model is None:
        is_suspicious = exists(
            split("host", "[^a-z]+"), lambda word: word.isin(*suspicious_words)
        )
        label = when(is_suspicious, True).when(col("verdict") == ALLOW, False)
        model = train_url_model(
            with_rules.select("url", label.alias("rejected")), Mask.over(rules)
        )
    score = _mean_log_ratio(pages.sparkSession, model.log_ratios[None], lit(0))
    probability = 1 / (1 + exp(-(model.slope * col("evidence") + model.intercept)))
    should_block = (col("evidence") > 0) & (col("block_probability") > threshold)
    return (
        with_rules.withColumn("spelling", _url_model_input(model.mask))
        .withColumn("evidence", score)
        .withColumn("block_probability", probability)
        .withColumn(
            "verdict", coalesce("verdict", when(should_block, BLOCK).otherwise(ALLOW))
        )
        .drop("spelling", "evidence")
    )


def train_url_model(examples: DataFrame, mask: Mask | None = None) -> UrlModel:
    """Fit both language models on each ``url`` with a non-null ``rejected``, duplicates included.

    Calibration uses cross-validation, with folds assigned by host. If any fold is missing a class,
    or the scores are not predictive on held-out hosts, return a neutral model that gives every URL
    a probability of 0.5.
    """
    labelled = examples.where("rejected IS NOT NULL").select(
        _url_model_input(mask).alias("spelling"),
        col("rejected").cast("int"),
        pmod(F.hash(_extract_host()), lit(_NUM_FOLDS)).alias("fold"),
    )
    counts = _count_ngrams(labelled)
    neutral_model = UrlModel(np.zeros(_NUM_NGRAMS, np.float32))
    if not counts.any(axis=2).all():
        return neutral_model

    total_counts = counts.sum(axis=0)
    out_of_fold_ratios = np.stack(
        [_compute_log_likelihood_ratios(total_counts - fold) for fold in counts]
    )
    score = _mean_log_ratio(examples.sparkSession, out_of_fold_ratios, col("fold"))
    histogram = (
        labelled.select(
            F.round(score, _CALIBRATION_DIGITS).alias("evidence"), "rejected"
        )
        .groupBy("evidence")
        .agg(F.sum("rejected"), count("*"))
    )
    slope, intercept = _fit_platt_scaling(*np.array(sorted(histogram.collect())).T)
    return (
        UrlModel(_compute_log_likelihood_ratios(total_counts), slope, intercept, mask)
        if slope > 0
        else neutral_model
    )


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(
        coalesce("url", lit("")), "(?s)://([^/?#]*)([^?#]*)(.*)", group_index
    )


def _extract_host() -> Column:
    return translate(
        _extract_url_part(_HOST), string.ascii_uppercase, string.ascii_lowercase
    )


def _url_model_input(mask: Mask | None) -> Column:
    """Return ``url`` as UTF-8 bytes, applying the mask if one is given."""
    return to_utf8_bytes(mask.apply() if mask else "url")


def _extract_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id of each symbol, end marker included, and the n-gram count per URL."""
    end_marker = bytes([_END])
    padded = [
        end_marker * _CONTEXT_LENGTH + url.translate(_BYTE_TO_SYMBOL) + end_marker
        for url in urls.to_pylist()
    ]
    symbols = np.frombuffer(b"".join(padded), np.uint8)
    lengths = np.array([len(url) - _CONTEXT_LENGTH for url in padded], np.int64)
    starts = np.repeat(
        lengths_to_offsets(lengths + _CONTEXT_LENGTH)[:-1], lengths
    ) + positions_within_runs(lengths)
    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(_CONTEXT_LENGTH + 1):
        ngram_ids = ngram_ids * _ALPHABET_SIZE + symbols[starts + offset]
    return ngram_ids, lengths


def _count_ngrams(labelled: DataFrame) -> np.ndarray:
    """Count n-grams by fold and label, pre-aggregating each batch before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_ids, lengths = _extract_ngrams(batch["spelling"])
            flat_indices = (
                np.repeat(batch["table"].to_numpy(), lengths) * _NUM_NGRAMS + ngram_ids
            )
            yield pa.record_batch(
                list(np.unique(flat_indices, return_counts=True)), ["cell", "hits"]
            )

    sparse_counts = (
        labelled.selectExpr("spelling", "2 * fold + rejected AS table")
        .mapInArrow(count_per_batch, "cell bigint, hits bigint")
        .groupBy("cell")
        .agg(F.sum("hits").alias("hits"))
        .toArrow()
    )
    counts = np.zeros(_NUM_FOLDS * 2 * _NUM_NGRAMS, np.int64)
    counts[sparse_counts["cell"].to_numpy()] = sparse_counts["hits"].to_numpy()
    return counts.reshape(_NUM_FOLDS, 2, _NUM_NGRAMS)


def _compute_log_likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    accepted, rejected = (
        np.log(_smooth_witten_bell(class_counts)).astype(np.float32)
        for class_counts in counts
    )
    return (rejected - accepted).ravel()


def _smooth_witten_bell(ngram_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each symbol given its context, using Witten-Bell interpolation.

    A context gets more weight the more often it occurs and the fewer distinct symbols follow it.
    The remaining mass backs off to the next lower order, and finally to a uniform distribution.
    """
    counts = ngram_counts.reshape(-1, _ALPHABET_SIZE)
    if len(counts) == 1:
        probs = np.full(counts.shape, 1 / _ALPHABET_SIZE)
    else:
        probs = np.tile(
            _smooth_witten_bell(ngram_counts.reshape(_ALPHABET_SIZE, -1).sum(axis=0)),
            (_ALPHABET_SIZE, 1),
        )
    is_seen = counts.any(axis=1)
    seen_counts = counts[is_seen]
    num_distinct = np.count_nonzero(seen_counts, axis=1, keepdims=True)
    probs[is_seen] = (seen_counts + num_distinct * probs[is_seen]) / (
        seen_counts.sum(axis=1, keepdims=True) + num_distinct
    )
    return probs


def _mean_log_ratio(
    spark: SparkSession, tables: np.ndarray, table_index: Column
) -> Column:
    """Return the mean log-likelihood ratio of ``spelling``, using ``tables[table_index]``."""
    # Unseen contexts duplicate their lower-order rows, so the broadcast tables compress well.
    broadcast_tables = spark.sparkContext.broadcast(
        pa.compress(tables.tobytes(), "zstd", asbytes=True)
    )
    uncompressed_size = tables.nbytes

    @arrow_udf("double")
    def mean_log_ratio(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lookup = np.frombuffer(
            pa.decompress(broadcast_tables.value, uncompressed_size, "zstd"), np.float32
        )
        for urls, table_indices in batches:
            ngram_ids, lengths = _extract_ngrams(urls)
            ratios = lookup[
                np.repeat(table_indices.to_numpy(), lengths) * _NUM_NGRAMS + ngram_ids
            ].astype(np.float64)
            yield pa.array(
                np.add.reduceat(ratios, lengths_to_offsets(lengths)[:-1]) / lengths
            )

    return mean_log_ratio("spelling", table_index)


def _fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit a Platt scaling slope and intercept to a histogram. Smoothed targets keep them finite."""
    negatives = totals - positives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design_matrix = np.stack((scores, np.ones_like(scores)))
    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(params @ design_matrix)
        hessian = design_matrix * (
            totals * probs * (1 - probs)
        ) @ design_matrix.T + 1e-6 * np.eye(2)
        params += np.linalg.solve(hessian, design_matrix @ (targets - totals * probs))
    return float(params[0]), float(params[1])
