"""Load raw CSV exports into typed, keyed tables, recording every rejected line."""
