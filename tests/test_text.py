"""Tests for text normalisation. All malformed values are synthetic."""

from pyspark.sql import functions as F

from orgweave.functions.text import (
    null_if_missing,
    plain_text,
    trading_name,
    trigrams,
    without_legal_forms,
)
from orgweave.operators.cleaning import plain_field
from tests.support import assert_maps


def test_null_if_missing_matches_only_exact_tokens(spark):
    non_null = ["NaN", "N/A", "  ", " nan"]
    assert_maps(
        spark,
        null_if_missing,
        dict.fromkeys(["NAN", "nan", "", " ", None]) | dict(zip(non_null, non_null)),
    )


def test_plain_text_removes_special_characters_without_inserting_spaces(spark):
    cases = {
        "Wal-Mart": "WALMART",
        "a & b": "A  B",
        " two \t\r\n blanks  ": "TWO BLANKS",
        "no\u00a0break": "NOBREAK",
        "café": "CAF",
        "straße ﬁve": "STRASSE FIVE",
        "###": "",
        None: None,
    }
    assert_maps(spark, plain_text, cases)


def test_zip_codes_are_padded_and_truncated(spark):
    cases = {
        "777": "00777",
        "12345-6789": "12345",
        "777.0": "07770",
        "###": "00000",
        "123 - 45": "123  ",
        "nan": None,
    }
    assert_maps(spark, plain_field, cases, column="zipcode")


def test_legal_suffix_removal_matches_whole_words_and_keeps_first_word(spark):
    cases = {
        "A LTD INC CORP LLC": "A",
        "ZINC": "ZINC",
        "CO CO": "CO",
        "A  B  CO": "A  B",
        "A INC B": "A INC B",
    }
    assert_maps(spark, without_legal_forms, cases | {"A" + " CO" * 5_000: "A"})


def test_trading_name(spark):
    cases = {
        "ACME INC DBA THE TACO BAR NO 414 LLC": "TACO BAR",
        "TACO  BAR CO": "TACO BAR",
        "MOTEL 6": "MOTEL 6",
    }
    cases |= {
        "ROUTE 66 DINER": "ROUTE 66 DINER",
        "TACO BAR 12 INC": "TACO BAR",
        "TACO STORE 12 WEST": "TACO WEST",
    }
    assert_maps(spark, trading_name, cases | {"THE": "THE", "1999": "1999", None: None})


def test_trigrams_count_code_points(spark):
    cases = {"ABAB A": "ABA|BAB|AB |B A", "😀\n😀B": "😀\n😀|\n😀B", "AB": ""}
    assert_maps(spark, lambda text: F.array_join(trigrams(text), "|"), cases)
