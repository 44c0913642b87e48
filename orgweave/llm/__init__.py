"""Corpus preparation for language-model training: extract, filter, deduplicate, mix and pack.

Each operator is a function on DataFrames, and `orgweave.llm.queries` runs them on a directory of tables.
Documents have an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite input
columns with the same names and pass all others through, regardless of name.
"""
