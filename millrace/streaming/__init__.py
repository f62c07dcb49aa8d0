"""Stateful streaming jobs that process input incrementally and resume after a restart."""
