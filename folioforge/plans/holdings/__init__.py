"""Queries on valued positions."""
