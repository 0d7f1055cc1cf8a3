"""Test helpers, fixture tables and pure-Python reference implementations of the jobs."""
