"""Tests that a rule set produces the same results as applying its rules sequentially."""

import random
import re

import pytest

from orgweave.functions import rules as rules_module
from orgweave.functions.rewrites import RewriteRule
from orgweave.functions.rules import BrandRule, RuleSet
from orgweave.functions.us_rules import build_us_rules
from orgweave.sources.tables import Tables
from tests.odd_tables import BRAND_RULES
from tests.support import assert_maps, sample_dir

WORDS = "N S E W NE ST STE STR RD AV BLVD HWY HWYUS UNIT SUITE INC LLC CO LTD CORP COMPANY A B 7 41".split()

# Rules that match earlier rules' output, delete words, insert punctuation or only resemble whole-word replacements.
EDGE_CASE_RULES = [
    [(r"\bA\b", "B RD"), (r"\b(?:B|N)\b", ""), (r"\bRD\b", "A"), (r"\b(A)\b", "$1$1")],
    [(r"\bA\b", "N-E"), (r"\bE\b", "IT'S"), (r"\bS\b", "SOUTH")],
    [(r"\bN\b", "E"), (r"\bE\b", "XHWY"), ("HWY", " RD"), (r"\bRD\b", "ROAD")],
    [
        ("ST?E", "X"),
        ("INC|LLC", "Y"),
        ("(?i)hwy", "Z"),
        ("(BL)?VD*", "Q"),
        ("[A-C]O{0}", "R"),
        ("(?!N)E", ""),
    ],
]


def apply_rules_sequentially(
    rules: RuleSet, field: str, text: str
) -> tuple[str, list[int]]:
    hits = []
    for rule in rules.rewrites:
        result = (
            re.sub(rule.regex, rule.replacement.replace("$", "\\"), text)
            if rule.applies_to == field
            else text
        )
        hits += [rule.rule_no] * (result != text)
        text = result
    return text, hits


def assert_matches_sequential_rules(spark, rules: RuleSet, field: str) -> None:
    rng = random.Random(1)
    tokens = [word + separator for word in WORDS for separator in ("", " ", " ", "  ")]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(7))).strip() for _ in range(3_000)
    ]
    expected = {text: apply_rules_sequentially(rules, field, text) for text in texts}
    assert_maps(
        spark,
        lambda text: rules.rewrite(field, text),
        {text: out[0] for text, out in expected.items()},
    )
    assert_maps(
        spark,
        lambda text: rules.rewrite_hits(field, text),
        {text: out[1] for text, out in expected.items()},
    )


def test_standardizes_addresses(spark):
    cases = {
        "1 N MAIN ST STE 100": "1 NORTH MAIN STREET SUITE 100",
        "STE100 ST LOUIS AVE": "STE100 STREET LOUIS AVENUE",
        "SUITE100 A": "SUITE 100 A",
        "MAINBLVD": "MAIN BOULEVARD",
        "BLVDBLVD": "BOULEVARD  BOULEVARD",
        "XBLVDY 5": "X BOULEVARDY 5",
        "HWY41": "HIGHWAY 41",
        "HWY41A": "41A HIGHWAY",
        "A41HWY": "A41 HIGHWAY",
        "NHWY 7": "NORTH HIGHWAY 7",
        "5 SW 3 AVE": "5 SOUTH WEST 3 AVENUE",
        "": "",
        None: None,
    }
    assert_maps(
        spark, lambda text: build_us_rules().standardize("address", text), cases
    )


def test_standardizes_entity_names(spark):
    cases = {
        "JOES INC": "JOES ",
        "PRINCEINC": "PRINCE",
        "ZINC": "ZINC",
        "A LTD INC CORP LLC": "A LTD",
        "DANILOS INC LLC": "DANILOS",
        "JOES CO": "JOES CO",
        "WAL MART 12": "WALMART",
        "HOLIDAY INN EXPRESS  SUITES": "HOLIDAY INN EXPRESS",
        "SUBWAY AND PIZZA HUT": "SUBWAY",
        "MC DONALDS": "MC DONALDS",
        "WENDYS 7": "WENDYS 7",
        "ACME DBA WENDYS": "WENDYS",
        "17 ELEVENTH ST": "7 ELEVEN",
        "BEEF O BRADYS LLC": "BEEF O'BRADYS",
        None: None,
    }
    assert_maps(spark, lambda text: build_us_rules().standardize("entity", text), cases)


@pytest.mark.parametrize("field", ["address", "entity"])
def test_configured_and_built_in_rules_on_random_text(spark, field):
    assert_matches_sequential_rules(
        spark, Tables(spark, sample_dir("sf0.001")).rules(), field
    )
    assert_matches_sequential_rules(spark, build_us_rules(), field)


@pytest.mark.parametrize("rewrites", EDGE_CASE_RULES)
def test_edge_case_rules_on_random_text(spark, rewrites):
    rules = RuleSet(
        RewriteRule(rule_no, "address", *rule) for rule_no, rule in enumerate(rewrites)
    )
    assert_matches_sequential_rules(spark, rules, "address")


def test_brand_pass_uses_output_of_previous_pass(spark):
    rules = RuleSet(brands=[BrandRule(*rule) for rule in BRAND_RULES])
    expected_rule_numbers = {"OLD YURT ORV": [2, 3], "ZAP ORV": [1], "X": []}
    assert_maps(
        spark, lambda text: rules.brand_wins(text)["rule_no"], expected_rule_numbers
    )


def test_empty_rule_set_is_noop(spark):
    assert_maps(
        spark,
        lambda text: RuleSet().standardize("entity", text),
        {"A INC": "A INC", None: None},
    )
    assert_maps(spark, RuleSet().has_brand, {"A": False})


def test_rejects_rule_table_exceeding_max_rules(odd, monkeypatch):
    monkeypatch.setattr(rules_module, "MAX_RULES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        odd.rules()
