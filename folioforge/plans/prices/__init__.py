"""Queries on downloaded prices."""
