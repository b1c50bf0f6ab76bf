"""Schema definitions, raw input readers and storage for job output tables."""
