"""Lookups, audits and rule mining for evaluating the cleaning rules and finding coverage gaps."""
