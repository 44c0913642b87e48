"""Compile rewrite rules to SQL.

Evaluating fifty regexes on every value would dominate a job's runtime, and almost none of them would
match. Each rule is therefore guarded by a substring check, and whole-word replacements are compiled
to a dictionary lookup. The result is equivalent to applying the rules sequentially.
"""

import re
from collections.abc import Collection
from itertools import groupby
from typing import NamedTuple

from orgweave.functions.sql_text import build_fold_sql, literal

# Above this many substring checks, running a step unconditionally is cheaper than evaluating its guard.
_MAX_GUARDS = 8

# Matches patterns of the form \bRD\b or \b(AV|AVE)\b.
_WHOLE_WORDS_PATTERN = re.compile(
    r"\\b(?:(\w+)|\((?:\?:)?(\w+(?:\|\w+)*)\))\\b", re.ASCII
)

# Matches replacements that introduce only word characters and spaces.
_PLAIN_REPLACEMENT_PATTERN = re.compile(r"[\w $]*", re.ASCII)

# Matches the non-literal parts of a pattern: escapes, character classes and simple groups.
_NON_LITERAL_PATTERN = re.compile(r"\\[bdsSw]|\[[\w ^-]+\]|\((?:\?:|(?!\?))[^()\\]*\)")


class RewriteRule(NamedTuple):
    """Replace every match of ``regex`` in the field ``applies_to``; ``$1`` refers to the first capture group."""

    rule_no: int
    applies_to: str
    regex: str
    replacement: str

    def swapped_words(self) -> list[str]:
        """Return the matched words if the rule only replaces whole words with a literal, otherwise an empty list."""
        match = _WHOLE_WORDS_PATTERN.fullmatch(self.regex)
        return (
            (match[1] or match[2]).split("|")
            if match and "$" not in self.replacement
            else []
        )

    def required_texts(self) -> list[str]:
        """Return substrings, at least one of which occurs in every match. Falls back to the empty string."""
        if words := self.swapped_words():
            return words
        simplified_regex = _NON_LITERAL_PATTERN.sub(".", self.regex)
        is_simple = re.fullmatch(r"[A-Z0-9 .*+?^$]*", simplified_regex)
        literal_runs = (
            re.findall(r"(?:[A-Z0-9](?![*?]))+", simplified_regex) if is_simple else []
        )
        return [max(literal_runs, key=len, default="")]

    def to_sql(self, text: str) -> str:
        """Build SQL that applies this rule to the SQL expression ``text``."""
        replace_sql = f"regexp_replace({text}, {literal(self.regex)}, {literal(self.replacement)})"
        return f"if({_build_contains_guard_sql(text, self.required_texts())}, {replace_sql}, {text})"


def build_rewrite_sql(rules: list[RewriteRule]) -> str:
    """Build SQL that applies ``rules`` to the variable ``text`` using as few regexes as possible.

    As long as the text contains only word characters and spaces, it can be split on spaces and
    consecutive word replacements collapse into one lookup pass. Most values cannot trigger any
    other rule, so they take a fast path that applies all word replacements in a single pass.
    """
    if not all(
        _PLAIN_REPLACEMENT_PATTERN.fullmatch(rule.replacement) for rule in rules
    ):
        return build_fold_sql("text", "text", [rule.to_sql("text") for rule in rules])

    steps = []
    for is_word_replacement, group in groupby(
        rules, lambda rule: bool(rule.swapped_words())
    ):
        steps += (
            [_build_word_lookup_sql(list(group))]
            if is_word_replacement
            else [rule.to_sql("text") for rule in group]
        )

    triggers = set()
    for rule in reversed(rules):
        if not rule.swapped_words() or any(
            trigger in rule.replacement for trigger in triggers
        ):
            triggers.update(rule.required_texts())
    fast_path_sql = _build_word_lookup_sql(
        [rule for rule in rules if rule.swapped_words()]
    )
    return f"if({_build_contains_guard_sql('text', triggers)}, {build_fold_sql('text', 'text', steps)}, {fast_path_sql})"


def build_rule_hits_sql(rules: list[RewriteRule], text: str) -> str:
    """Build SQL that returns the numbers of the ``rules`` that change the expression ``text`` when applied in order."""
    steps = [
        f"if({rule.to_sql('seen.text')} = seen.text, seen,"
        f" struct({rule.to_sql('seen.text')} AS text, concat(seen.hits, array({rule.rule_no}L)) AS hits))"
        for rule in rules
    ]
    return (
        build_fold_sql(
            f"struct({text} AS text, cast(array() AS array<bigint>) AS hits)",
            "seen",
            steps,
        )
        + ".hits"
    )


def _build_word_lookup_sql(rules: list[RewriteRule]) -> str:
    if not rules:
        return "text"
    lookup = {}
    for rule in reversed(rules):
        final_replacement = " ".join(
            lookup.get(word, word) for word in rule.replacement.split(" ")
        )
        lookup |= dict.fromkeys(rule.swapped_words(), final_replacement)
    branches = " ".join(
        f"WHEN {literal(word)} THEN {literal(replacement)}"
        for word, replacement in lookup.items()
    )
    lookup_sql = f"if(word IN ({', '.join(map(literal, lookup))}), CASE word {branches} END, word)"
    return f"if({_build_contains_guard_sql('text', lookup)}, array_join(transform(split(text, ' '), word -> {lookup_sql}), ' '), text)"


def _build_contains_guard_sql(text: str, substrings: Collection[str]) -> str:
    """Build a predicate that is false only if ``text`` contains none of ``substrings``. Much cheaper than a regex."""
    minimal_substrings = sorted(
        sub
        for sub in substrings
        if not any(other != sub and other in sub for other in substrings)
    )
    if len(minimal_substrings) > _MAX_GUARDS:
        return "true"
    return (
        " OR ".join(f"contains({text}, {literal(sub)})" for sub in minimal_substrings)
        or "false"
    )
