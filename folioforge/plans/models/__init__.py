"""Queries on the three-factor model."""
