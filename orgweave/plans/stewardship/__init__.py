"""Data stewardship jobs: edits, merges and manual review of borderline pairs."""
