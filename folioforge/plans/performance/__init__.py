"""Queries on returns and risk."""
