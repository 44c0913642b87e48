"""Exact and approximate statistics on the sources and their expected matching cost."""
