"""Weighted MinHash fingerprints (consistent weighted sampling) using only built-in Spark functions.

Each text is treated as a bag of lowercased words weighted by term frequency. For every sample, a
term's score is computed from two Gamma(2, 1) draws and one uniform draw derived from its hash
(Ioffe, 2010). The probability that two texts have the same minimum score equals their generalised
Jaccard similarity: the sum of the per-term minimum counts divided by the sum of the maximum counts.

Term frequencies are computed within each row and minima are aggregated map-side, so only one row
per text is shuffled. The scores of a text's most frequent terms give an upper bound on each minimum.
A cheap lower bound then prunes most other terms without evaluating their logarithms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    expr,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

_HEX_DIGITS_PER_SAMPLE = 8
# Number of most frequent terms used to compute the pruning bound. Only affects performance.
_PRUNING_TERM_COUNT = 2


def compute_weighted_fingerprints(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of ``text``, with eight hex digits per sample.

    Fingerprints are independent of word order, and all texts that are null or have no words share
    one fingerprint. Null keys are preserved. Rows with identical keys and text are deduplicated,
    while distinct texts with the same key each produce a row. Long texts are not truncated. Other
    columns are ignored, and empty input gives an empty result.
    """
    aliased_keys = [col(key).alias(f"key_{n}") for n, key in enumerate(keys)]
    group_cols = [*(f"key_{n}" for n in range(len(keys))), "variant"]
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(r"\S+"), 0)
    terms = sort_array(transform(words, lambda word: xxhash64(word)))
    run_starts_sql = (
        "filter(sequence(0, size(terms)), n -> NOT get(terms, n - 1) <=> get(terms, n))"
    )
    bag_sql = """transform(slice(runs, 2, size(runs)), (stop, n) ->
                       named_struct('weight', double(stop - runs[n]), 'term', terms[stop - 1]))"""
    upper_bounds_sql = f"""aggregate(
        slice(sort_array(bag, false), 1, {_PRUNING_TERM_COUNT}), array_repeat(double('inf'), {samples}),
        (lows, c) -> transform(lows, (low, n) -> least(low, {_term_score_sql("c.term", "c.weight", "n")}))
    )"""
    weighted_terms = (
        df.select(
            *aliased_keys, xxhash64("text").alias("variant"), terms.alias("terms")
        )
        .withColumn("runs", expr(run_starts_sql))
        .withColumn("bag", expr(bag_sql))
        .withColumn("to_beat", expr(upper_bounds_sql))
        .select(*group_cols, "to_beat", inline_outer("bag"))
    )
    min_scores = [
        expr(
            f"min(if({_may_be_minimum_sql(n)}, {_term_score_sql('term', 'weight', n)}, NULL)) AS lowest_{n}"
        )
        for n in range(samples)
    ]
    hex_exprs = [
        f"lpad(hex(xxhash64(lowest_{n})), {_HEX_DIGITS_PER_SAMPLE}, '0')"
        for n in range(samples)
    ]
    return (
        weighted_terms.groupBy(*group_cols)
        .agg(*min_scores)
        .select(
            *(col(f"key_{n}").alias(key) for n, key in enumerate(keys)),
            expr(f"lower(concat({', '.join(hex_exprs)})) AS fingerprint"),
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of samples that match."""

    def split_samples(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS_PER_SAMPLE}}}"), 0)

    matches = zip_with(split_samples(left), split_samples(right), lambda a, b: a == b)
    return (
        array_size(array_remove(matches, False)) * _HEX_DIGITS_PER_SAMPLE / length(left)
    )


def _uniform_draws_sql(term: str, sample: int | str) -> list[str]:
    return [
        f"((shiftright(xxhash64({term}, {sample}), {shift}) & 65535) + 0.5D) * {2**-16}D"
        for shift in (0, 16, 32, 48)
    ]


def _term_score_sql(term: str, weight: str, sample: int | str) -> str:
    """Build the SQL expression for a term's score in one sample.

    The score depends on the weight only through its logarithm quantised to integer steps of r, so
    it identifies the sampled (term, step) pair.
    """
    u1, u2, u3, u4 = _uniform_draws_sql(term, sample)
    r = f"(-ln({u1} * {u2}))"
    c = f"(-ln({u3} * {u4}))"
    beta = f"(shiftrightunsigned(xxhash64({sample}, {term}), 11) * {2**-53}D)"
    steps = f"if({weight} = 1, 0, floor(ln({weight}) / {r} + {beta}))"
    return f"{c} * exp(-{r} * ({steps} - {beta} + 1))"


def _may_be_minimum_sql(sample: int) -> str:
    """Build a SQL predicate that is false only if a term cannot have the minimum score.

    Uses ``(1 - u3 * u4) * u1 * u2 / weight`` as a lower bound on the score.
    """
    u1, u2, u3, u4 = _uniform_draws_sql("term", sample)
    return f"(1 - {u3} * {u4}) * {u1} * {u2} < to_beat[{sample}] * weight"
