"""Readers and writers for input tables, text files, checkpoints and job results."""
