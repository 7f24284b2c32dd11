"""Incremental versions of the cleaning and statistics jobs (Structured Streaming and drops)."""
