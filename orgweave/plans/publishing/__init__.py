"""Publish the master table and its summaries for downstream consumers."""
