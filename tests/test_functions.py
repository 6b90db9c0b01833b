"""Tests comparing the text, period and pricing functions with known values and Python reference implementations."""

import re
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.functions import periods, pricing, texts

large_batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def apply_column_function(session, function, values):
    df = session.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )
    parsed_df = df.withColumns(
        {"whole": texts.whole_kwh("text"), "day": df.text.try_cast("date")}
    )
    return dict(parsed_df.select("text", function("text")).collect())


def test_whole_kwh(session):
    valid_cases = {
        "1.234,99": 1234,
        "1.234.567": 1234567,
        "12.5": 125,
        "1,234.56": 1,
        "-5,9": -5,
        " 42 ": 42,
        "+7": 7,
    }
    zero_cases = dict.fromkeys([None, "", " ", "+", "-", ".", ",5", "-,5"], 0)
    boundary_cases = {
        "9.223.372.036.854.775.807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    }
    # Synthetic, deliberately malformed strings.
    invalid_cases = dict.fromkeys(
        [
            "abc",
            "9.223.372.036.854.775.808",
            "12\n",
            "\t12",
            "1 2",
            "1e3",
            "３２０",
            "--",
            "5-",
        ]
    )
    cases = valid_cases | zero_cases | boundary_cases | invalid_cases
    assert apply_column_function(session, texts.whole_kwh, cases) == cases


@large_batch_settings
@given(
    st.lists(st.text("0123456789.,+- \t\nx٣", max_size=8), min_size=200, max_size=200)
)
def test_whole_kwh_matches_python_reference(spark, values):
    def reference_whole_kwh(text):
        integer_part = text.replace(".", "").split(",")[0].strip(" ")
        return (
            0
            if integer_part in ("", "+", "-")
            else (
                int(integer_part) if re.fullmatch("[+-]?[0-9]+", integer_part) else None
            )
        )

    assert apply_column_function(spark, texts.whole_kwh, values) == {
        text: reference_whole_kwh(text) for text in values
    }


@large_batch_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=100, max_size=100))
def test_whole_kwh_parses_brazilian_number_format(spark, numbers):
    cases = {f"{number:_},99".replace("_", "."): number for number in numbers}
    assert apply_column_function(spark, texts.whole_kwh, cases) == cases


def test_classify_kwh_format(session):
    cases = {
        None: "missing",
        "x": "unreadable",
        "-,5": "blank",
        ".": "blank",
        "-1.200,5": "negative",
    }
    cases |= dict.fromkeys(["12.5", "1.2345", "1,234.567", "-1.2", "1."], "ambiguous")
    cases |= dict.fromkeys(["1.234.567,8", "+5", "5,-"], "ok")
    assert (
        apply_column_function(
            session, lambda text: texts.classify_kwh_format(text, "whole"), cases
        )
        == cases
    )


def test_dropped_wh(session):
    cases = {
        "1": 0,
        "1,": 0,
        "1,5": 500,
        "1,05": 50,
        "1,2349": 234,
        "1, 5": 0,
        "1,2,3": 200,
    }
    assert apply_column_function(session, texts.dropped_wh, cases) == cases


def test_installation_of(session):
    cases = {
        "123#456": "456",
        "456": "456",
        "1#2#3": "23",
        "123#": "",
        "#007": "007",
        "1# 2 ": " 2 ",
        None: None,
    }
    cases |= {
        "9" * 120: "9" * 99,
        "a#" + "🌞" * 120: "🌞" * 99,
        "a#" + "#9" * 60: "9" * 49,
    }
    assert apply_column_function(session, texts.installation_of, cases) == cases


def test_tax_id_and_significant_digits(session):
    # These tax IDs are synthetic.
    tax_id_cases = {
        "000.111.222-33": "00011122233",
        "00.111.222/0001-33": "00111222000133",
        "123": None,
        "١" * 11: None,
    }
    assert apply_column_function(session, texts.tax_id, tax_id_cases) == tax_id_cases
    digit_cases = {"UC-0-070 01": "7001", "000": "", "x": "", None: None}
    assert (
        apply_column_function(session, texts.significant_digits, digit_cases)
        == digit_cases
    )


def test_period_labels(session):
    labels = F.array(periods.semester_label("day"), periods.month_label("day"))
    cases = {
        "2023-06-30": ["Semestre_1_2023", "2023-06"],
        "2023-07-01": ["Semestre_2_2023", "2023-07"],
        "2024-12-31": ["Semestre_2_2024", "2024-12"],
        None: [None, None],
    }
    assert apply_column_function(session, lambda _: labels, cases) == cases


def to_cents(value: Fraction) -> Decimal | None:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return (
        None if cents >= 10**15 else Decimal(cents if value >= 0 else -cents).scaleb(-2)
    )


def amounts(precision, scale):
    unscaled = st.integers(-2000, 200_000) | st.integers(
        1 - 10**precision, 10**precision - 1
    )
    return st.none() | unscaled.map(lambda number: Decimal(number).scaleb(-scale))


QUOTAS = st.none() | st.integers(-5, 2000) | st.integers(-(2**31), 2**31 - 1)


@large_batch_settings
@given(
    st.lists(
        st.tuples(amounts(15, 2), QUOTAS, amounts(9, 4)), min_size=150, max_size=150
    )
)
@example(
    [
        (Decimal("2.01"), 2, Decimal(2)),
        (Decimal("-2.01"), 2, None),
        (None, None, Decimal(0)),
    ]
)
@example(
    [
        (Decimal("199.99"), 200, Decimal(1)),
        (Decimal(1), 0, Decimal(1)),
        (Decimal(200), 300, Decimal("0.8")),
    ]
)
@example(
    [(Decimal("9999999999999.99") * sign, 1, Decimal("0.0001")) for sign in (1, -1)]
)
@example(
    [
        (Decimal(10**10) + cent, 2**31 - 1, Decimal("99999.9999"))
        for cent in (0, Decimal("0.01"))
    ]
)
def test_pricing_matches_exact_arithmetic(session, rows):
    def reference_price(fee, kwh):
        return None if fee is None or not kwh else to_cents(Fraction(fee) / kwh)

    def reference_discount(fee, kwh, tariff):
        if tariff == 0:
            return 0
        if fee is None or tariff is None or not kwh:
            return None
        return to_cents(
            max(Fraction(0), 100 * (1 - Fraction(fee) / kwh / Fraction(tariff)))
        )

    schema = pa.schema(
        {"fee": pa.decimal128(15, 2), "kwh": pa.int32(), "tariff": pa.decimal128(9, 4)}
    )
    df = session.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
    )
    result_df = df.select(
        pricing.price_per_kwh("fee", "kwh"),
        pricing.discount_on_tariff("fee", "kwh", "tariff"),
    )
    assert result_df.collect() == [
        (reference_price(*row[:2]), reference_discount(*row)) for row in rows
    ]


def test_quota_variance(session):
    cases = "(100, 130L, 30L), (100, 70, -30), (100, 0, 0), (NULL, -5, 0), (NULL, 10, NULL), (100, NULL, NULL)"
    df = session.sql(
        f"VALUES {cases}, (-1, {2**63 - 1}, NULL) AS cases(quota, received, wanted)"
    )
    assert (
        df.select(pricing.quota_variance("quota", "received")).collect()
        == df.select("wanted").collect()
    )
