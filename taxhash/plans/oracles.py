"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each statement reads the input tables registered as views under their names
and returns the job's columns; the constants live next to the jobs they
describe. Approximate jobs, the component labelling and the streaming
restart behaviour have no entry here and are tested in other ways.
"""

from taxhash.plans import (arrivals, growth, index, merge, search
                           )

ORACLE_SQL: dict[str, str] = {
    "index_scan_decode": index.INDEX_SCAN_DECODE_SQL,
    "hash_key_unsigned": index.HASH_KEY_UNSIGNED_SQL,
    "index_build_dataset_sets": index.INDEX_BUILD_DATASET_SETS_SQL,
    "index_scan_stats": index.INDEX_SCAN_STATS_SQL,
    "index_dir_validation": index.INDEX_DIR_VALIDATION_SQL,
    "manifest_first_record_stamp": index.MANIFEST_FIRST_RECORD_STAMP_SQL,
    "dataset_display_names": index.DATASET_DISPLAY_NAMES_SQL,
    "dataset_accessions": index.DATASET_ACCESSIONS_SQL,
    "postings_manifest_join": index.POSTINGS_MANIFEST_JOIN_SQL,
    "dangling_dataset_ids": index.DANGLING_DATASET_IDS_SQL,
    "hash_scaled_bound_check": index.HASH_SCALED_BOUND_CHECK_SQL,
    "merge_duplicated_hashes": merge.MERGE_DUPLICATED_HASHES_SQL,
    "duplicate_hash_keys": merge.DUPLICATE_HASH_KEYS_SQL,
    "merge_counts": merge.MERGE_COUNTS_SQL,
    "merge_source_combinations": merge.MERGE_SOURCE_COMBINATIONS_SQL,
    "merged_lca_summary": merge.MERGED_LCA_SUMMARY_SQL,
    "merged_lca_summary_by_source_set": merge.MERGED_LCA_SUMMARY_BY_SOURCE_SET_SQL,
    "dataset_containment_search": search.DATASET_CONTAINMENT_SEARCH_SQL,
    "clade_marker_hashes": search.CLADE_MARKER_HASHES_SQL,
    "taxonomy_update_impact": search.TAXONOMY_UPDATE_IMPACT_SQL,
    "unmatched_dataset_lineage": search.UNMATCHED_DATASET_LINEAGE_SQL,
    "index_saturation_curve": growth.INDEX_SATURATION_CURVE_SQL,
    "late_entry_report": arrivals.LATE_ENTRY_REPORT_SQL,
    "stream_index_build_sets": index.INDEX_BUILD_DATASET_SETS_SQL,
}
