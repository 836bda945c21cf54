import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from spendloom.llm import licenses, queries
from spendloom.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
    sample,
)
from tests.support import collect_by_key


def brute_force_containment(text, template):
    """Return the maximum fraction of the template's bigrams in any window twice its length."""
    text_bigrams, template_bigrams = (
        list(pairwise(re.findall(r"[a-z0-9]+", t.lower()))) for t in (text, template)
    )
    windows = (
        text_bigrams[start : start + 2 * len(template_bigrams)]
        for start in range(len(text_bigrams))
    )
    return max(len(set(window) & set(template_bigrams)) for window in windows) / len(
        set(template_bigrams)
    )


def test_detects_every_template_at_every_offset(cramped_spark):
    cases = [
        (template, offset) for template in LICENSE_TEMPLATES for offset in range(5)
    ]
    rows = [
        (n, f"{generate_text(n, offset)} {t.text.upper()} {generate_text(n, 9)}")
        for n, (t, offset) in enumerate(cases)
    ]
    actual = collect_by_key(
        licenses.scan_licenses(make_documents_df(cramped_spark, rows)),
        "doc_id",
        "licenses",
    )
    assert actual == {n: [template.license] for n, (template, _) in enumerate(cases)}


def test_fuzzy_matches_agree_with_brute_force(spark):
    template = LicenseTemplate("Made-Up-1.0", "permissive", generate_text(0, 40))
    rng = random.Random(1)
    rows = []
    for doc_id in range(300):
        words = [
            word if rng.random() > 0.1 else "other" for word in template.text.split()
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1, doc_id % 30)} {' '.join(words)} {generate_text(-1, 20)}",
            )
        )
    actual = collect_by_key(
        licenses.scan_licenses(make_documents_df(spark, rows), [template]),
        "doc_id",
        "matches",
    )
    scores = {
        doc_id: brute_force_containment(text, template.text) for doc_id, text in rows
    }
    expected = {doc_id: score for doc_id, score in scores.items() if score >= 0.8}
    assert 50 < len(expected) < 250
    assert {
        n: matches[0]["containment"] for n, matches in actual.items() if matches
    } == expected


def test_common_notices_map_to_exact_identifiers(spark):
    notices = {
        "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
        "Photo: CC BY-NC-SA 2.0": ["CC-BY-NC-SA-2.0"],
        "Released under MIT License": ["MIT"],
        "Creative Commons Attribution-NoDerivs 3.0": ["CC-BY-ND-3.0"],
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["CC-BY-NC-ND-3.0"],
        "Creative Commons Attribution-Share Alike 2.5 Generic": ["CC-BY-SA-2.5"],
        "a Creative Commons Attribution-NonCommercial licence": ["CC-BY-NC"],
        "the Apache License, Version 1.1, not Version 2.0": [],
        "all rights, or no rights reserved": [],
    }
    result_df = licenses.scan_licenses(
        make_documents_df(spark, list(enumerate(notices)))
    )
    assert collect_by_key(result_df, "doc_id", "licenses") == dict(
        enumerate(notices.values())
    )


def test_reports_character_offsets_and_most_restrictive_category(spark):
    text = f"Ünïcödé “the MIT License” {generate_text(2, 120_000)} © All\u00a0rights\nreserved."
    (row,) = collect_records(
        licenses.scan_licenses(make_documents_df(spark, [(1, text)]))
    )
    assert [text[match["start"] : match["stop"]] for match in row["matches"]] == [
        "the MIT License",
        "All\u00a0rights\nreserved",
    ]
    assert row["category"] == "proprietary"


def test_matches_do_not_cross_document_boundaries(spark):
    split_notice_df = (
        make_documents_df(spark, [(1, "all rights"), (2, "reserved")])
        .coalesce(1)
        .sort("doc_id")
    )
    assert collect_by_key(
        licenses.scan_licenses(split_notice_df), "doc_id", "licenses"
    ) == {1: [], 2: []}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_edge_case_rows_are_preserved_with_no_licenses(spark, rows):
    actual = collect_records(licenses.scan_licenses(make_documents_df(spark, rows)))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(row["licenses"] == [] and row["category"] is None for row in actual)


def test_band_count_is_minimal_for_target_recall():
    bands = licenses.min_bands_for_recall(0.25, 0.9999)
    assert (1 - 0.25**2) ** bands <= 0.0001 < (1 - 0.25**2) ** (bands - 1)


def test_detects_license_notices_in_sample_data(spark, medium_dir):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "the MIT License": "MIT",
    }
    assert collect_by_key(
        queries.license_notices(spark, medium_dir), "doc_id", "licenses"
    ) == {
        doc_id: [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in text
        ]
        for doc_id, text in sample(medium_dir).items()
    }
