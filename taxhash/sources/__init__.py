"""Readers: index tables, taxonomy and report CSV text, export tables."""
