"""Queries that expose the intermediate stages of the three core jobs, for tracing data lineage."""
