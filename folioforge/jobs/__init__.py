"""Batch job entry points. Each job takes its input and output paths and is safe to rerun."""
