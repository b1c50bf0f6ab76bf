"""Sarcasm analytics over labelled text corpora from several domains, on Apache Spark."""

__version__ = "0.1.0"
