"""Detecting and masking personally identifiable information (PII)."""
