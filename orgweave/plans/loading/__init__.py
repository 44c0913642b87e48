"""Matching incoming records against the master and merging them into it."""
