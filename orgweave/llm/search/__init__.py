"""Exact maximum inner product search (MIPS)."""
