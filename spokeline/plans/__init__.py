"""Execution utilities: shared scratch space, join strategies, skew-safe windows and file tasks."""
