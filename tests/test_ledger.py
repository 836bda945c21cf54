"""Test cost recognition and exposure aging against examples and a reference implementation."""

from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom import DEFAULT_RULES, BusinessRules
from spendloom.operators import exposure, ledger, postings
from tests.support import (
    SIMPLE_LINE_ATTRS,
    TODAY,
    collect_by_key,
    make_df,
    line,
    make_posting,
)


def make_postings_df(spark, events):
    """Build postings from ``(line, type, day, quantity)`` tuples, sequenced in input order."""
    rows_by_type = defaultdict(list)
    for seq, (line_id, posting_type, day, quantity) in enumerate(events):
        rows_by_type[posting_type].append(
            {**make_posting(line_id, day, quantity), "source_seq": seq}
        )
    return postings.union_postings(
        *(
            make_df(spark, "gr_postings", rows_by_type[posting_type])
            for posting_type in ("GR", "IR")
        )
    )


def make_single_line_journal(spark, events, rules=DEFAULT_RULES, **line_attrs):
    lines_df = make_df(spark, "po_lines", [line("1-1", **line_attrs)])
    postings_df = make_postings_df(spark, [("1-1", *event) for event in events])
    return postings.Journal.of(postings_df, postings.line_terms(lines_df, rules))


def collect_cost_impacts(spark, events, **kwargs):
    ledger_df = ledger.cost_ledger(make_single_line_journal(spark, events, **kwargs))
    return [row.cost_impact_qty for row in ledger_df.orderBy("source_seq").collect()]


def test_complex_line_recognises_greater_of_received_and_invoiced(spark):
    posting_types = ["GR", "IR", "GR", "IR", "GR", "IR", "GR", "GR", "GR", "IR"]
    quantities = [1, 2, 3, -1, 5, 9, -5, 6, -2, -2]
    events = zip(posting_types, range(1, 11), quantities, strict=True)
    assert collect_cost_impacts(spark, events) == [1, 1, 2, 0, 5, 1, 0, 0, 0, -2]


def test_receipt_sorts_before_invoice_on_same_day(spark):
    assert collect_cost_impacts(spark, [("IR", 1, 5), ("GR", 1, 5)]) == [0, 5]


def test_simple_line_recognises_receipts_only(spark):
    events = [("GR", 1, -3), ("IR", 2, 9), ("GR", 3, 0), ("GR", 4, None)]
    assert collect_cost_impacts(spark, events, **SIMPLE_LINE_ATTRS) == [-3, None]
    assert collect_cost_impacts(spark, events) == [0, 9, 0]


def test_business_rules_control_simple_line_classification(spark):
    rules = BusinessRules(simple_vendor_category="HUB")
    assert collect_cost_impacts(
        spark, [("IR", 1, 5)], rules=rules, **SIMPLE_LINE_ATTRS
    ) == [5]


def test_transaction_sequence_can_exceed_three_digits(skewed_spark):
    events = [("GR", 1, 1)] * 1000 + [("IR", None, 1), ("IR", date(1900, 1, 1), 1)]
    transactions_df = ledger.transactions(
        ledger.cost_ledger(make_single_line_journal(skewed_spark, events))
    )
    assert collect_by_key(transactions_df, "transaction_id", "was_undated") == {
        **{f"1-1-GR-20250101-{number:03d}": False for number in range(1, 1001)},
        "1-1-IR-19000101-001": True,
        "1-1-IR-19000101-002": False,
    }


@pytest.mark.parametrize(
    ("events", "quantity", "day"),
    [
        (
            [("GR", 1, 10), ("IR", 2, 15), ("GR", 3, 3), ("GR", 4, 5), ("IR", 5, 10)],
            7,
            5,
        ),
        ([("GR", 1, 5), ("IR", 1, 5), ("GR", 2, -2)], 2, 2),
        ([("IR", 1, 5), ("IR", 9, 3), ("GR", 9, 5)], 3, 9),
        ([("IR", 1, 5), ("GR", 2, 5), ("IR", None, 1)], 1, None),
    ],
)
def test_first_exposure_date_is_start_of_latest_episode(spark, events, quantity, day):
    exposures_df = exposure.compute_open_exposures(
        make_single_line_journal(spark, events, **SIMPLE_LINE_ATTRS), TODAY
    )
    actual = collect_by_key(
        exposures_df, "po_line_id", "grir_qty", "grir_value", "first_exposure_date"
    )
    assert actual == {"1-1": (quantity, 10 * quantity, day and date(2025, 1, day))}


def reference_impacts_and_exposures(events):
    """Sequentially compute the complex-line cost impact per posting and the exposure per line."""
    totals = defaultdict(lambda: {"GR": 0, "IR": 0})
    impacts = {}
    start_dates = {}
    sorted_events = sorted(
        enumerate(events), key=lambda item: (item[1][2] or 99, item[1][1], item[0])
    )
    for seq, (line_id, posting_type, day, quantity) in sorted_events:
        if (posting_type, quantity) == ("GR", 0):
            continue
        line_totals = totals[line_id]
        prev_recognised = max(line_totals.values())
        line_totals[posting_type] += quantity or 0
        impacts[seq] = max(line_totals.values()) - prev_recognised
        if line_totals["IR"] <= line_totals["GR"]:
            start_dates.pop(line_id, None)
        else:
            start_dates.setdefault(line_id, day and date(2025, 1, day))
    return impacts, {
        key: (totals[key]["IR"] - totals[key]["GR"], day)
        for key, day in start_dates.items()
    }


LINE_IDS = ["1-1", "1-2", "1-3", "1-4"]
random_events = st.lists(
    st.tuples(
        st.sampled_from(["1-1"] * 3 + LINE_IDS),
        st.sampled_from(["GR", "IR"]),
        st.none() | st.integers(1, 4),
        st.none() | st.integers(-4, 6),
    ),
    min_size=40,
    max_size=70,
)


@settings(max_examples=4, deadline=None, database=None)
@given(random_events)
def test_skewed_running_sums_match_reference_implementation(skewed_spark, events):
    expected_impacts, expected_exposures = reference_impacts_and_exposures(events)
    postings_df = make_postings_df(skewed_spark, events).repartition(3)

    def make_journal(**line_attrs):
        lines_df = make_df(
            skewed_spark, "po_lines", [line(key, **line_attrs) for key in LINE_IDS]
        )
        return postings.Journal.of(postings_df, postings.line_terms(lines_df))

    ledger_df = ledger.cost_ledger(make_journal())
    assert (
        collect_by_key(ledger_df, "source_seq", "cost_impact_qty") == expected_impacts
    )
    exposures_df = exposure.compute_open_exposures(
        make_journal(**SIMPLE_LINE_ATTRS), TODAY
    )
    assert (
        collect_by_key(exposures_df, "po_line_id", "grir_qty", "first_exposure_date")
        == expected_exposures
    )
