"""Tests for URL filtering. All URLs are synthetic test data."""

import math
import random
from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa
import pytest

from spendloom.llm import queries, urls
from spendloom.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import generate_text, collect_records, table
from tests.support import collect_by_key


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def learn(spark, rows):
    return urls.train_url_model(
        table(spark, rows, url=pa.string(), rejected=pa.bool_())
    )


def predict_block_probabilities(spark, page_urls, model):
    verdicts_df = urls.filter_urls(
        make_pages_df(spark, list(enumerate(page_urls))), [], model
    )
    return [
        probability
        for _, probability in sorted(
            collect_by_key(verdicts_df, "page_id", "block_probability").items()
        )
    ]


def generate_url(seed, is_spam):
    parts = (
        ("win", "bet", "-", "cash", "x")
        if is_spam
        else ("doc", "news", "lib", "or", "a")
    )
    return f"https://{generate_text(seed, 3, parts).replace(' ', '.', 1).replace(' ', '.test/')}"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://M.Example.NET/en/A?x=/y#z": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "ftp://org/fr/x://y": ("org", "/fr/x://y", "org/fr/", ALLOW),
        "http://example.net?next=/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = urls.apply_rules(
        make_pages_df(spark, list(enumerate(cases))), queries.URL_RULES
    )
    assert (
        collect_by_key(verdicts_df, "url", "host", "path", "rule", "verdict") == cases
    )


def test_block_rule_takes_precedence_on_tie(spark):
    verdicts_df = urls.apply_rules(
        make_pages_df(spark, [(1, "x://a/")]),
        [UrlRule(ALLOW, "a"), UrlRule(BLOCK, "a")],
    )
    assert verdicts_df.first().verdict == BLOCK


def test_scores_match_reference_witten_bell_model(cramped_spark):
    def log_likelihood(url, is_spam):
        counts_by_context = defaultdict(Counter)
        for padded in (
            f"$$${example}$" for example, label in examples if label == is_spam
        ):
            for position in range(3, len(padded)):
                for order in range(4):
                    counts_by_context[padded[position - order : position]][
                        padded[position]
                    ] += 1
        padded, total = f"$$${url}$", 0
        for position in range(3, len(padded)):
            probability = 1 / 43
            for char_counts in filter(
                None,
                (
                    counts_by_context[padded[position - order : position]]
                    for order in range(4)
                ),
            ):
                n_distinct = len(char_counts)
                probability = (
                    char_counts[padded[position]] + n_distinct * probability
                ) / (char_counts.total() + n_distinct)
            total += math.log(probability)
        return total / (len(url) + 1)

    examples = [(generate_url(n, n % 3 == 0), n % 3 == 0) for n in range(90)]
    model = learn(cramped_spark, examples)
    unseen_urls = ["https://docbet.test/winnews", "zzz", ""]
    log_likelihood_ratios = [
        log_likelihood(url, True) - log_likelihood(url, False) for url in unseen_urls
    ]
    expected = [
        1 / (1 + math.exp(-model.slope * x - model.intercept))
        for x in log_likelihood_ratios
    ]
    assert predict_block_probabilities(
        cramped_spark, unseen_urls, model
    ) == pytest.approx(expected, rel=1e-4)


def test_arbitrary_host_labels_do_not_generalize_to_unseen_hosts(spark):
    hosts = [f"https://{generate_text(n, 3).replace(' ', '')}.test" for n in range(600)]
    examples = [(f"{hosts[n % 400]}/{n}", n % 2 == 0) for n in range(8_000)]
    probabilities = predict_block_probabilities(
        spark, hosts[400:], learn(spark, examples)
    )
    assert probabilities == pytest.approx([0.5] * 200, abs=0.2)


def test_model_classifies_unmatched_urls_regardless_of_tld(spark):
    training_urls = [f"https://{generate_text(n, 1)}.org/fr/{n}" for n in range(200)]
    training_urls += [
        f"https://casino-{n}.com/{lang}/{n}" for n in range(20) for lang in ("en", "es")
    ]
    verdict_by_domain = {"kalomi": ALLOW, "casinocasino": BLOCK}
    cases = {
        f"https://{domain}.{tld}/es/1": verdict_by_domain[domain]
        for domain in verdict_by_domain
        for tld in ("com", "org", "io")
    }
    verdicts_df = urls.filter_urls(
        make_pages_df(spark, list(enumerate([*training_urls, *cases]))),
        queries.URL_RULES,
    )
    assert collect_by_key(verdicts_df, "url", "verdict").items() >= cases.items()


def test_mask_strips_url_components_used_by_rules(spark):
    cases = {
        "HTTPS://M.Shop.example.co/es/a/b?c=/d#e": "m.shop/a/b?c=/d#e",
        "http://example.net": "/",
        None: "/",
    }
    pages_df = make_pages_df(spark, list(enumerate(cases)))
    masked_df = pages_df.withColumn("left", urls.Mask.over(queries.URL_RULES).apply())
    assert collect_by_key(masked_df, "url", "left") == cases


def test_probabilities_are_calibrated_on_unseen_hosts(spark):
    rng = random.Random(0)
    noisy_examples = [
        (generate_url(n, n % 2), rng.random() < (0.8 if n % 2 else 0.1))
        for n in range(6_000)
    ]
    training_hosts = {url.split("/")[2] for url, _ in noisy_examples}
    url_generators = (
        (generate_url(f"{n} {attempt}", n % 2) for attempt in count())
        for n in range(400)
    )
    unseen_urls = [
        next(url for url in candidates if url.split("/")[2] not in training_hosts)
        for candidates in url_generators
    ]
    probabilities = predict_block_probabilities(
        spark, unseen_urls, learn(spark, noisy_examples)
    )
    assert sum(probabilities[1::2]) / 200 == pytest.approx(0.8, abs=0.05)
    assert sum(probabilities[::2]) / 200 == pytest.approx(0.1, abs=0.05)
    assert (
        sum((probability > 0.5) == n % 2 for n, probability in enumerate(probabilities))
        > 380
    )


@pytest.mark.parametrize(
    "rows", [[(1, None), (1, None), (None, ""), (2, "x://net/" + "é" * 10**6)], []]
)
def test_only_rules_block_when_training_data_lacks_a_class(spark, rows):
    actual = collect_records(
        urls.filter_urls(make_pages_df(spark, rows), queries.URL_RULES)
    )
    assert Counter(
        (row["page_id"], row["verdict"], row["block_probability"]) for row in actual
    ) == (
        Counter((page_id, BLOCK if page_id == 2 else ALLOW, 0.5) for page_id, _ in rows)
    )


def test_blocks_only_spam_among_unmatched_sample_pages(spark, medium_dir):
    unmatched_rows = [
        row
        for row in collect_records(queries.url_verdicts(spark, medium_dir))
        if not row["rule"]
    ]
    # In the sample data, only spam hostnames contain a hyphen.
    confusion_matrix = Counter(
        ("-" in row["host"], row["verdict"]) for row in unmatched_rows
    )
    assert confusion_matrix[True, BLOCK] > 9 * confusion_matrix[True, ALLOW]
    assert confusion_matrix[False, ALLOW] > 50 * confusion_matrix[False, BLOCK]
