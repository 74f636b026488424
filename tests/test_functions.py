"""Tests for parsing, name normalization and rounding. The edge-case strings are synthetic."""

import re
import unicodedata
from fractions import Fraction

import pytest

from tests.builders import make_df
from zonecast.functions.names import fold_name
from zonecast.functions.parsing import (
    MISSING_MARKERS,
    parse_iso_date,
    number,
    unless_missing,
    whole_number,
)
from zonecast.functions.rounding import (
    round_half_up,
    format_ratio,
    round_half_even,
    rounded_ratio,
)


def apply_to_texts(spark, function, texts) -> dict:
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", function("text"))
        .collect()
    )


def test_number_parsing_is_strict(spark):
    valid = {
        "7": 7,
        "07": 7,
        " 18\t": 18,
        "+8": 8,
        "1e1": 10,
        "3.9": 3.9,
        ".5": 0.5,
        "5.": 5,
        "-1.5E-1": -0.15,
    }
    invalid = [
        "7d",
        "7f",
        "inf",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "7,5",
        "7\n",
        "١",
        "",
        ".",
        "1 2",
        None,
    ]
    assert apply_to_texts(spark, number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_integer_parsing_truncates_and_rejects_int32_overflow(spark):
    expected = {
        "2.7": 2,
        "-1.5": -1,
        "0.4": 0,
        "03": 3,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "1e999": None,
        "dos": None,
    }
    assert apply_to_texts(spark, whole_number, expected) == expected


def test_date_parsing_rejects_invalid_dates_and_extra_characters(spark):
    valid = {"2024-1-5": "2024-01-05", "2024-02-29": "2024-02-29"}
    invalid = [
        "2023-02-29",
        "2024",
        "2025-06",
        "20240105",
        "2024-01-05 10:00",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
    ]
    parsed = apply_to_texts(
        spark, lambda text: parse_iso_date(text).cast("string"), [*valid, *invalid]
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_missing_markers_match_exactly(spark):
    non_markers = ["s/d", " NA", "Null", " "]
    result = apply_to_texts(spark, unless_missing, [*MISSING_MARKERS, *non_markers])
    assert result == dict.fromkeys(MISSING_MARKERS) | {
        text: text for text in non_markers
    }


def test_name_normalization_examples(spark):
    expected = {
        "  Núñez ": "NUÑEZ",
        "Villa \t Pueyrredón\xa0": "VILLA PUEYRREDON",
        "Nun\N{COMBINING TILDE}ez": "NUNEZ",
        "Retiro ★": "RETIRO ",
        "A ★ B": "A B",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}lto \N{LATIN SMALL LIGATURE FI}n": "ALTO FIN",
        "Straße Ⅷ": "STRASSE VIII",
        "★": "",
        None: None,
    }
    assert apply_to_texts(spark, fold_name, expected) == expected


def test_name_normalization_matches_unicodedata(spark):
    def normalize(name):
        letters = (
            (
                letter
                if letter == "Ñ"
                else "".join(filter(str.isascii, unicodedata.normalize("NFKD", letter)))
            )
            for letter in name.upper()
        )
        return re.sub(" +", " ", "".join(letters))

    assigned_chars = [
        chr(code)
        for code in range(0x20, 0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    names = [
        f"a{'-'.join(assigned_chars[start : start + 16])}z"
        for start in range(0, len(assigned_chars), 16)
    ]
    assert apply_to_texts(spark, fold_name, names) == {
        name: normalize(name) for name in names
    }


def test_long_names_are_normalized_without_truncation(spark):
    names = {
        "AB " * 50_000 + "C": "AB " * 50_000 + "C",
        "a" + " " * 100_000 + "é ": "A E",
    }
    assert apply_to_texts(spark, fold_name, names) == names


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratios_round_half_to_even_on_exact_value(spark, places):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 700)
        for denominator in (3, 20, 40, 200, -200, 20_000)
    ]
    result = make_df(spark, "a bigint, b bigint", pairs).select(
        "a", "b", rounded_ratio("a", "b", places), round_half_even("a / b", places)
    )
    for numerator, denominator, from_operands, from_quotient in result.collect():
        assert (
            repr(from_operands)
            == repr(from_quotient)
            == repr(float(round(Fraction(numerator, denominator), places)))
        )


def test_half_up_rounding_ratio_formatting_and_division_by_zero(spark):
    row = spark.range(1).select(
        rounded_ratio("1", "0", 2),
        round_half_up("39.5"),
        round_half_up("-2.5"),
        format_ratio("1005", "1000", 2),
        format_ratio("-1005", "1000", 2),
        format_ratio("-1", "10000", 3),
        format_ratio("1", "0", 3),
    )
    assert tuple(row.first()) == (None, 40, -2, "1.01", "-1.01", "0.000", None)
