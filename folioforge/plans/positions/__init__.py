"""Queries on spreadsheet pulls and the position snapshot archive."""
