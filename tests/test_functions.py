"""Tests for column expressions. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyward.functions import cells, text
from tallyward.session import create_small_df


def assert_cases(spark, column_fn, cases: dict):
    input_df = create_small_df(spark, [(value,) for value in cases], "value string")
    assert dict(input_df.select("value", column_fn("value")).collect()) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {c for c in map(chr, range(0x3100)) if c.isspace()} - separators
    )


def test_normalize_text_uppercases_and_trims(spark):
    cases = {
        None: "NAN",
        "\xa0dewi \tsari\n": "DEWI \tSARI",
        "straße é": "STRASSE É",
        " ": "",
    }
    assert_cases(spark, text.normalize_text, cases)


def test_match_key_keeps_letters_and_inner_whitespace(spark):
    assert_cases(
        spark,
        text.match_key,
        {"R. HALIM": "R HALIM", "ÑO 1  A\xa0B 2": "O   A\xa0B", "1 -": ""},
    )


def test_strip_honorific_removes_one_dotted_prefix(spark):
    cases = {
        "Ny. Dewi": "Dewi",
        "TN.Budi": "Budi",
        "nn.\xa0\tSari ": "Sari ",
        "Ny Dewi": "Ny Dewi",
        " Ny. Dewi": " Ny. Dewi",
        "Ny. An. Rina": "An. Rina",
        "By. Ny. Dewi": "By. Ny. Dewi",
        None: None,
    }
    assert_cases(spark, text.strip_honorific, cases)


def test_extracts_payer_name_from_description(spark):
    cases = {
        "Rajal IGD a/n. Tn. Budi": "Budi",
        "Ranap Umum a/n Ny.Dewi": "Dewi",
        "Poli Anak An. Rina": "Rina",
        "Poli Anak An.Rina": "An.Rina",
        "a/n Andi": "Andi",
        "a/n Nn. Sari": "Nn. Sari",
        "Obat a/n Budi\n": "Obat Budi",
        "VAKSINASI a / n. Budi": "ASI a / n. Budi",
        "vaksin A\xa0/ N.\tBudi": "Budi",
        "a/n Nyoman": "oman",
        "a/n Ny.5": "Ny.5",
        "a/n Ny.": "",
        "a/n " + "Tn. " * 20_000 + "Budi": "Budi",
        "Vaksin": None,
        "Poli Bedah Budi": None,
    }
    assert_cases(spark, text.payer_name, cases)


def test_parse_date_accepts_only_iso_and_month_first_formats(spark):
    valid = {
        "2025-05-14": date(2025, 5, 14),
        "\xa02025-05-14 23:59:59\n": date(2025, 5, 14),
        "05/06/2025": date(2025, 5, 6),
        "2/29/2024": date(2024, 2, 29),
        "1500-03-01": date(1500, 3, 1),
    }
    invalid = [
        "14/05/2025",
        "2025-02-30",
        "2025-05-14 24:00:00",
        "2025-5-14",
        "45667",
        "0000-01-01",
    ]
    assert_cases(
        spark,
        cells.parse_date,
        valid | dict.fromkeys([*invalid, "٢٠٢٥-05-14", "", None]),
    )


def test_format_date_uses_day_first_format(spark):
    def reformat_date(value):
        return cells.format_date(cells.parse_date(value), null_as="")

    assert_cases(spark, reformat_date, {"2025-05-04 10:00:00": "04-05-2025", None: ""})


def test_to_amount_accepts_only_plain_numbers(spark):
    valid = {
        "150.000": "150",
        " +5.\t": "5",
        "-.005": "-0.01",
        "2.344999999999999999999999999999999999999999": "2.34",
        "1.5E3": "1500",
        "1e-999999999": "0",
        "0e999999999": "0",
        "0" * 50 + "7": "7",
        "999999999999999.995": "1000000000000000",
    }
    invalid = [
        "1e15",
        "1e999",
        "75,000",
        "Rp 5",
        "NaN",
        "Infinity",
        "-",
        ".",
        "1.2.3",
        "5d",
        "٥",
        "",
    ]
    amounts = {cell: Decimal(amount) for cell, amount in valid.items()}
    assert_cases(spark, cells.to_amount, amounts | dict.fromkeys(invalid))


def test_row_total_skips_invalid_values_and_whole_amount_truncates(spark):
    def compute_whole_total(value):
        return cells.to_whole_amount(cells.row_total(F.split(value, ";")))

    assert_cases(
        spark, compute_whole_total, {"100.6;-;50.3": 150, "-0.9;-1": -1, "gratis": 0}
    )


def test_strict_whole_amount_raises_on_fractional_value(spark):
    def parse_strict_whole_amount(value):
        return cells.to_whole_amount(cells.to_amount(value), strict=True)

    assert_cases(spark, parse_strict_whole_amount, {"10.00": 10, None: None})
    with pytest.raises(SparkRuntimeException, match="10.50"):
        assert_cases(spark, parse_strict_whole_amount, {"10.5": 10})
