"""Similarity, clustering and classification queries across all portfolios or tickers."""
