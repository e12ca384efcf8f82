"""Spark-native explorer for inverted k-mer hash indexes.

Given postings of (hash, dataset) pairs from one or more hash indexes, the
manifest of each index and taxonomy CSV files, the package resolves datasets to
names and lineages, computes the lowest common ancestor (LCA) of every hash,
exports the fixed 8-column table, summarises hashes by LCA rank, merges hashes
found in several indexes and builds rank distributions per k-mer size.

Every job is a DataFrame plan that Spark distributes; see README.md.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
