"""Recency, frequency and monetary value (RFM): measures, scores and segment history."""
