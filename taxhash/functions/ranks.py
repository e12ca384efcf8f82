"""Rank vocabularies."""

# Taxonomic ranks by lineage position, most general first.
RANKS = ["domain", "phylum", "class", "order", "family", "genus", "species"]

# Buckets that follow the ranks in reports: no common ancestor, no lineage.
NO_LCA = "no_lca"
UNCLASSIFIED = "unclassified"

# Line order of the per-index console report.
REPORT_ORDER = RANKS + [NO_LCA, UNCLASSIFIED]

# Columns of the rank distribution pivot, in plot order (species first).
PIVOT_RANKS = ["species", "genus", "family", "order", "class", "phylum",
               "kingdom", "domain", "no_lca"]

# Deepest prefix compared by the aggregate LCA; depth 8 stands for "deeper
# than species", which has no rank name.
MAX_PREFIX_DEPTH = len(RANKS) + 1
