"""Supervised buyer-level models, each evaluated on held-out data."""
