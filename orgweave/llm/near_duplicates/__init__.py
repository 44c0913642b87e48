"""Near-duplicate document detection using weighted MinHash."""
