"""Structured Streaming versions of the results-feed and prediction-feed jobs."""
