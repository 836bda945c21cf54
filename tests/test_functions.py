"""Test column expressions against hand-computed cases and exact arithmetic."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from spendloom.functions import codes, dates, identifiers, money, text
from spendloom.schemas import INT, MONEY, QUANTITY, TEXT, build_schema
from tests.support import make_df


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, data_type=TEXT):
        df = make_df(
            spark, build_schema(value=data_type), [{"value": value} for value in values]
        )
        expr = function(col("value"))
        if isinstance(expr, tuple):
            return [tuple(row) for row in df.select(*expr).collect()]
        return [row[0] for row in df.select(expr).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip, {"\t a b\N{NO-BREAK SPACE}\n": "a b", " ": "", None: None}),
        (text.is_blank, {None: True, "": True, "\N{EM SPACE}\t": True, " x": False}),
        (
            identifiers.split_line_id,
            {
                "A-B-7": ("A-B", 7),
                "77": ("77", None),
                "77-x": ("77", None),
                "77.0-02": ("77", 2),
                "77-1\n": ("77", None),
                "77-99999999999": ("77", None),
                None: (None, None),
            },
        ),
        (
            identifiers.normalize_line_id,
            {"77-00010": "77-10", "77-000": "77-0", "77-0x": "77-0x"},
        ),
        (identifiers.drop_float_suffix, {"7.0.0": "7.0", "7.00": "7.00", "70": "70"}),
        (
            identifiers.integer_text,
            {"04000000001.0": "4000000001", "00": "0", "1.5": None, "": None},
        ),
        (identifiers.integer_part, {"5101.0": "5101", "051.75": "51", "YARD": "YARD"}),
        (
            identifiers.split_asset,
            {
                " A | 1 ": ("A", "1"),
                "A|1|B": ("A", "1|B"),
                " A ": (" A ", None),
                "|": ("", ""),
            },
        ),
        (
            dates.parse_date,
            {
                "2024-02-29 00:00:00.000": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-3-2": None,
                "2025": None,
                "0000-01-01": None,
            },
        ),
        (
            codes.wbs_number,
            {"see J.31.0001234 J.32.000001": "J.31.000123", "j.31.000123": None},
        ),
        (codes.bracket_code, {"(x) (A1) (PUMP) (INSP)": "PUMP", "()": None}),
        (codes.split_codes, {"AA, ,BB,AA": ["AA", "BB", "AA"], ",": None, None: None}),
        (
            codes.codes_from_text,
            {
                "{A, B}": ["A", "B"],
                "{}": [],
                '["A", "B"]': ["A", "B"],
                "[]": None,
                "[A": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(apply, function, cases):
    assert apply(function, cases) == list(cases.values())


def test_age_bucket_upper_bounds_are_inclusive(apply):
    ages = [-1, 30, 31, 90, 91, 180, 181, 365, 366]
    labels = ["<1 month", "1-3 months", "3-6 months", "6-12 months", ">1 year"]
    assert apply(dates.age_bucket, ages, INT) == [
        labels[n] for n in (0, 0, 1, 1, 2, 2, 3, 3, 4)
    ]


def test_code_lists_round_trip_through_text(apply):
    code_lists = [
        ["A", "B", "A"],
        [],
        None,
        ['a "b"', "c,d", "{e}", "back\\slash", "", "NULL"],
    ]
    assert apply(codes.codes_to_text, code_lists[:3], ArrayType(TEXT)) == [
        "{A,B,A}",
        "{}",
        None,
    ]
    round_tripped = apply(
        lambda c: codes.codes_from_text(codes.codes_to_text(c)),
        code_lists,
        ArrayType(TEXT),
    )
    assert round_tripped == code_lists


def test_deterministic_uuid_is_well_formed_and_unique_per_key(apply):
    ids = apply(
        lambda key: identifiers.deterministic_uuid("lines", key),
        ["a", "b", "a", "", None],
    )
    assert ids[0] == ids[2] and len(set(ids)) == 4
    assert all(
        re.fullmatch(r"\w{8}-\w{4}-8\w{3}-a\w{3}-\w{12}", value) for value in ids
    )


def test_ties_round_towards_positive_infinity(apply):
    rounded = apply(money.round_half_ceiling, ["0.125", "-0.125", "-0.1251"], QUANTITY)
    assert rounded == [Decimal("0.13"), Decimal("-0.12"), Decimal("-0.13")]


def compute_line_values(spark, cases):
    schema = build_schema(quantity=QUANTITY, po_value_usd=MONEY, ordered_qty=QUANTITY)
    df = make_df(
        spark, schema, [dict(zip(schema.names, case, strict=True)) for case in cases]
    )
    return [
        row[0] for row in df.select(money.value_at_line_price("quantity")).collect()
    ]


def test_pricing_distinguishes_rounding_ties_from_near_ties(spark):
    cases = {
        (1, 1, 8): "0.12",
        (3, 1, 8): "0.38",
        (-1, 1, 8): "-0.12",
        (1, 1, -8): "-0.12",
        # Within a millionth of a cent of a tie, which a quotient with scale 6 cannot resolve.
        (1, 500_000, "99999999.9999"): "0.01",
        (3, 500_000, "100000000.0001"): "0.01",
    }
    assert compute_line_values(spark, cases) == [
        Decimal(amount) for amount in cases.values()
    ]


def test_pricing_returns_null_when_undefined_or_on_overflow(spark):
    cases = [
        (1, 1, 0),
        (None, 1, 1),
        (1, None, 1),
        (1, 1, None),
        (10**13, 10**15, "0.0001"),
    ]
    assert compute_line_values(spark, cases) == [None] * len(cases)


quantities = st.decimals(-(10**9), 10**9, places=4) | st.integers(-50, 50).map(Decimal)
values = st.decimals(-(10**9), 10**9, places=2)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(quantities, values, quantities.filter(bool)), min_size=30, max_size=60
    )
)
def test_pricing_matches_exact_arithmetic(spark, cases):
    def compute_expected(quantity, value, ordered_qty):
        cents = round(
            Fraction(quantity) * Fraction(value) / Fraction(ordered_qty) * 100
        )
        return Decimal(cents) / 100 if abs(cents) < 10**18 else None

    assert compute_line_values(spark, cases) == [
        compute_expected(*case) for case in cases
    ]
