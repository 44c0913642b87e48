"""Ordered cleaning rules and the column expressions that apply them.

Rules are configuration: a few dozen rows inlined into the query plan as literals, so applying them
needs no join and each regex is compiled once per task.
"""

import hashlib
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.rewrites import (
    RewriteRule,
    build_rule_hits_sql,
    build_rewrite_sql,
)
from orgweave.functions.sql_text import apply_sql, literal

MAX_RULES = 5_000


class BrandRule(NamedTuple):
    """Replace the entire name with ``brand`` if it starts with, or contains, ``needle``.

    If ``second_needle`` is set, the name must also contain it.
    """

    rule_no: int
    pass_no: int
    match_kind: str
    needle: str
    second_needle: str | None
    brand: str

    def matches(self, name: str) -> bool:
        """Check whether the rule applies to ``name``."""
        found = (
            name.startswith(self.needle)
            if self.match_kind == "starts"
            else self.needle in name
        )
        return found and (self.second_needle or "") in name

    def to_sql(self, name: str) -> str:
        """Build the SQL equivalent of `matches` for the SQL expression ``name``."""
        sql_function = "startswith" if self.match_kind == "starts" else "contains"
        extra_condition = (
            f" AND contains({name}, {literal(self.second_needle)})"
            if self.second_needle
            else ""
        )
        return f"{sql_function}({name}, {literal(self.needle)}){extra_condition}"


class RuleSet:
    """Rewrite and brand rules for normalised text (uppercase letters, digits and spaces).

    Rewrite rules run once each in ``rule_no`` order, each on the previous rule's output. Brand
    passes are chained the same way, and within a pass the first matching rule wins.
    """

    def __init__(
        self, rewrites: Iterable[RewriteRule] = (), brands: Iterable[BrandRule] = ()
    ):
        self.rewrites = sorted(rewrites, key=lambda rule: rule.rule_no)
        self.brands = sorted(brands, key=lambda rule: (rule.pass_no, rule.rule_no))

    @classmethod
    def from_tables(
        cls, rewrite_rules: DataFrame, brand_rules: DataFrame | None = None
    ) -> "RuleSet":
        """Load rules from tables with the columns of `RewriteRule` and `BrandRule`."""
        brands = () if brand_rules is None else _load(brand_rules, BrandRule)
        return cls(_load(rewrite_rules, RewriteRule), brands)

    def fingerprint(self) -> str:
        """Return a SHA-256 digest that changes whenever any rule changes."""
        return hashlib.sha256(
            repr([tuple(rule) for rule in self.rewrites + self.brands]).encode()
        ).hexdigest()

    def rewrite(self, field: str, text: Column | str) -> Column:
        """Apply the rewrite rules for ``field`` to ``text``. The result is not trimmed."""
        return apply_sql(text, build_rewrite_sql(self._rewrites_of(field)))

    def rewrite_hits(self, field: str, column: str) -> Column:
        """Return the numbers of the rules for ``field`` that change the value of ``column`` when applied in order."""
        return F.expr(build_rule_hits_sql(self._rewrites_of(field), f"`{column}`"))

    def standardize(self, field: str, text: Column | str) -> Column:
        """Apply all rules for ``field`` to ``text``: `rewrite`, followed by the brand passes for entity names."""
        rewritten = self.rewrite(field, text)
        if field != "entity":
            return rewritten
        return apply_sql(
            rewritten,
            self._by_first_match(
                lambda rule: literal(self._winners(rule)[-1].brand), "text"
            ),
        )

    def brand_wins(self, name: Column | str) -> Column:
        """Return one struct per matching pass, in order: applied ``rule_no``, input ``name`` and output ``brand``."""

        def build_trace_sql(first_rule: BrandRule) -> str:
            applied_rules = self._winners(first_rule)
            name_exprs = ["text", *(literal(rule.brand) for rule in applied_rules)]
            structs = [
                f"struct({rule.rule_no}L AS rule_no, {input_name} AS name, {brand} AS brand)"
                for rule, (input_name, brand) in zip(
                    applied_rules, pairwise(name_exprs)
                )
            ]
            return f"array({', '.join(structs)})"

        untyped_sql = self._by_first_match(build_trace_sql, "array()")
        return apply_sql(
            name,
            f"cast({untyped_sql} AS array<struct<rule_no bigint, name string, brand string>>)",
        )

    def has_brand(self, name: Column | str) -> Column:
        """Check whether any brand rule in any pass matches the unmodified ``name``."""
        return apply_sql(name, self._by_first_match(lambda rule: "true", "false"))

    def _rewrites_of(self, field: str) -> list[RewriteRule]:
        return [rule for rule in self.rewrites if rule.applies_to == field]

    def _winners(self, first_rule: BrandRule) -> list[BrandRule]:
        """Return ``first_rule`` and the rules applied in later passes.

        Later passes only see brand literals, so the chain can be resolved without reading any data.
        """
        applied_rules = [first_rule]
        for rule in self.brands:
            if rule.pass_no > applied_rules[-1].pass_no and rule.matches(
                applied_rules[-1].brand
            ):
                applied_rules.append(rule)
        return applied_rules

    def _by_first_match(
        self, build_result_sql: Callable[[BrandRule], str], default_sql: str
    ) -> str:
        branches = [
            f"WHEN {rule.to_sql('text')} THEN {build_result_sql(rule)}"
            for rule in self.brands
        ]
        return (
            f"CASE {' '.join(branches)} ELSE {default_sql} END"
            if branches
            else default_sql
        )


def _load(rules_df: DataFrame, rule_type: type) -> list:
    rows = rules_df.selectExpr(*rule_type._fields).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"A table of {rule_type.__name__}s may hold at most {MAX_RULES} rows."
        )
    return [rule_type(*row) for row in rows]
