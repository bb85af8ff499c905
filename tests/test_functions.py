from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quartermill.functions import dates, money, text
from quartermill.period import Period, run_label
from quartermill.session import literal_table


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``expected`` to its value and, by default, null to null."""

    def assert_mapping(function, expected, input_type="string"):
        expected = {None: None, **expected}
        input_df = literal_table(
            spark, list(enumerate(expected)), f"position int, value {input_type}"
        )
        results = [
            row[1]
            for row in sorted(input_df.select("position", function("value")).collect())
        ]
        assert dict(zip(expected, results)) == expected

    return assert_mapping


def test_fold_name_transliterates_only_latin_script(check):
    check(
        text.fold_name,
        {
            " São João d’Oeste ": " SAO JOAO D'OESTE ",
            "Guaçú": "GUACU",
            "Weiß Cœur 2º Œ": "WEISS COEUR 2O OE",
            "Việt Ångström": "VIET ANGSTROM",
            "йод ≠ 東京": "ЙОД ≠ 東京",
        },
    )


def test_alias_rules_replace_whole_values_sequentially(check):
    rules = [("A|B", "C $1\\"), ("^D", "E"), ("E", "F")]
    check(
        lambda value: text.rewrite_aliases(value, rules),
        {"x\nBy\n": "C $1\\", "Dx": "F", "xD": "xD", "": ""},
    )


def test_classify_is_case_sensitive_and_labels_nulls(check):
    check(
        lambda value: text.classify(value, "Priv", "yes", "no", "maybe"),
        {"a Priv": "yes", "PRIV": "no", None: "maybe"},
    )


def test_normalizes_name_keys_and_tax_ids(check):
    check(text.name_key, {"Açaí & Cia. 2": "ACAICIA2", "...": None})
    check(
        text.normal_tax_id,
        {" 1.234/5-6": "00000000123456", "isento": None, "1" * 15: None, "١٢": None},
    )


def test_parse_date_accepts_only_strict_day_month_year(check):
    valid = {
        "5/1/2024": date(2024, 1, 5),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "29/02/2023",
        "05/01/24",
        "2024-01-05",
        "5/1/2024\n",
        " 5/1/2024",
        "5/13/2024",
        "0/1/2024",
        "1/1/0000",
        "",
    ]
    epoch_days = {
        date_str: (day - date(1970, 1, 1)).days for date_str, day in valid.items()
    }
    check(
        lambda value: F.unix_date(dates.parse_date(value)),
        epoch_days | dict.fromkeys(invalid),
    )


def test_parse_timestamp_accepts_only_whole_utc_seconds(check):
    invalid = [
        "1970-01-01T24:00:00Z",
        "1970-01-01T00:00:60Z",
        "1970-02-30T00:00:00Z",
        "1970-01-01T00:00:00.1Z",
    ]
    check(
        lambda value: F.unix_seconds(dates.parse_timestamp(value)),
        {"1970-01-01T00:01:05Z": 65} | dict.fromkeys(invalid),
    )


def test_dates_and_run_labels_use_utc(check):
    timestamps = [
        datetime(2024, 11, 6, 0, 0, 0, tzinfo=timezone.utc),
        datetime(2018, 11, 4, 0, 30, 0, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    ]
    check(dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")
    check(dates.format_run_time, {ts: run_label(ts) for ts in timestamps}, "timestamp")
    assert (
        run_label(datetime(2024, 11, 5, 10, 4, 5, tzinfo=timezone(timedelta(hours=-3))))
        == "2024.11.05_13h04m05s"
    )


def test_format_money_uses_two_decimal_places(check):
    expected = {
        "0": "R$ 0.00",
        "-1234.5": "R$ -1,234.50",
        "9999999999999999.99": "R$ 9,999,999,999,999,999.99",
    }
    check(
        money.format_money,
        {Decimal(amount): formatted for amount, formatted in expected.items()},
        money.AMOUNT_TYPE,
    )


def test_allocate_evenly_assigns_remainder_to_first_parties(check):
    shares = {
        "0.05": ["0.02", "0.02", "0.01"],
        "-0.01": ["-0.01", "0", "0"],
        "9999999999999999.97": [
            "3333333333333333.33",
            "3333333333333333.32",
            "3333333333333333.32",
        ],
    }
    check(
        lambda amount: F.array(
            *[
                money.allocate_evenly(amount, F.lit(party), F.lit(3))
                for party in (1, 2, 3)
            ]
        ),
        {Decimal(amount): list(map(Decimal, parts)) for amount, parts in shares.items()}
        | {None: [None] * 3},
        money.AMOUNT_TYPE,
    )


def test_period_construction_and_validation():
    day = date(2024, 5, 6)
    assert Period.quarter(2024, 1, day) == Period(
        "202403", date(2024, 1, 1), date(2024, 3, 31), day
    )
    with pytest.raises(ValueError, match="one word"):
        Period("../202403", day, day, day)
    with pytest.raises(ValueError, match="ends before"):
        Period("202403", day, date(2024, 1, 1), day)
