"""Ingestion of delivered files: parsing, landing, checksums and validation."""
