"""Finding pairs of master rows that are likely duplicates."""
