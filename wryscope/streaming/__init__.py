"""Structured Streaming jobs that keep corpora, predictions and monitoring tables up to date."""
