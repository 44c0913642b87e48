"""Column expressions: text normalisation, cleaning rules, CSV parsing and similarity scores."""
