"""Training and evaluation of supervised and unsupervised match models."""
