"""Readers and writers for source files, input tables and versioned tables."""
