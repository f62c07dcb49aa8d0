"""Profiling, feature generation and sampling for tabular rows that arrive in batches."""
