"""Tokenising, packing, scoring and training on text examples."""
