"""Queries on factors, macroeconomic series and the ticker universe."""
