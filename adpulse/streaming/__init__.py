"""Restartable Structured Streaming versions of the reports, profiles and store upserts."""
