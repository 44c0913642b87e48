"""URL classification using explicit rules and gradient-boosted trees on lexical features."""
