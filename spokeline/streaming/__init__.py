"""Structured Streaming versions of the jobs; each resumes from its checkpoint."""
