"""Queries that run a streaming job over the available input and read its output table."""
