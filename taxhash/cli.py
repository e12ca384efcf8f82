"""Command line: export indexes, merge and chart exported tables, or run one job.

    python -m taxhash.cli export DATA_DIR TABLE [--index PATH]... [--taxonomy FILE]... [--summary PATH]
    python -m taxhash.cli merge TABLE... MERGED
    python -m taxhash.cli distribution FILE... [--out PATH]
    python -m taxhash.cli JOB DATA_DIR [--out PATH]

Rows are printed, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import logging

from taxhash.plans import (approx, arrivals, cover, curation, datasets, distribution, export, growth, incremental, index,
                           merge, run, search, streams, summary, taxonomy)
from taxhash.session import build_session

JOBS = {
    "index_scan_decode": index.index_scan_decode,
    "hash_key_unsigned": index.hash_key_unsigned,
    "index_build_dataset_sets": index.index_build_dataset_sets,
    "index_scan_stats": index.index_scan_stats,
    "index_dir_validation": index.index_dir_validation,
    "manifest_first_record_stamp": index.manifest_first_record_stamp,
    "dataset_display_names": index.dataset_display_names,
    "dataset_accessions": index.dataset_accessions,
    "postings_manifest_join": index.postings_manifest_join,
    "dangling_dataset_ids": index.dangling_dataset_ids,
    "hash_scaled_bound_check": index.hash_scaled_bound_check,
    "taxonomy_csv_parse": taxonomy.taxonomy_csv_parse,
    "taxonomy_lineages": taxonomy.taxonomy_lineages,
    "taxonomy_last_wins": taxonomy.taxonomy_last_wins,
    "taxonomy_load_stats": taxonomy.taxonomy_load_stats,
    "taxonomy_version_collisions": taxonomy.taxonomy_version_collisions,
    "lineage_gap_report": taxonomy.lineage_gap_report,
    "taxonomy_rank_conflicts": taxonomy.taxonomy_rank_conflicts,
    "dataset_taxonomy_match": taxonomy.dataset_taxonomy_match,
    "taxonomy_coverage_per_source": taxonomy.taxonomy_coverage_per_source,
    "unmatched_datasets": taxonomy.unmatched_datasets,
    "duplicate_accessions_in_index": taxonomy.duplicate_accessions_in_index,
    "accession_version_mismatch": taxonomy.accession_version_mismatch,
    "export_index_table": export.export_index_table,
    "export_without_taxonomy": export.export_without_taxonomy,
    "hash_lca": export.hash_lca,
    "hash_lca_rank_code": export.hash_lca_rank_code,
    "hash_classification_bucket": export.hash_classification_bucket,
    "lca_lineage_counts": export.lca_lineage_counts,
    "export_le_key_order": export.export_le_key_order,
    "export_restart_after_stop": incremental.export_restart_after_stop,
    "export_upsert_new_entries": incremental.export_upsert_new_entries,
    "lca_summary_per_source": summary.lca_summary_per_source,
    "lca_summary_combined": summary.lca_summary_combined,
    "lca_summary_csv_text": summary.lca_summary_csv_text,
    "lca_console_report": summary.lca_console_report,
    "merge_duplicated_hashes": merge.merge_duplicated_hashes,
    "duplicate_hash_keys": merge.duplicate_hash_keys,
    "merge_counts": merge.merge_counts,
    "merge_source_combinations": merge.merge_source_combinations,
    "merged_lca_summary": merge.merged_lca_summary,
    "lca_rank_distribution": distribution.lca_rank_distribution,
    "lca_rank_pivot": distribution.lca_rank_pivot,
    "merged_rank_distribution": distribution.merged_rank_distribution,
    "rank_distribution_from_reports": distribution.rank_distribution_from_reports,
    "report_file_check": distribution.report_file_check,
    "datasets_per_hash_histogram": datasets.datasets_per_hash_histogram,
    "top_shared_hashes": datasets.top_shared_hashes,
    "hashes_shared_across_sources": datasets.hashes_shared_across_sources,
    "dataset_kmer_estimate": datasets.dataset_kmer_estimate,
    "dataset_unique_hashes": datasets.dataset_unique_hashes,
    "dataset_pair_overlap": datasets.dataset_pair_overlap,
    "dataset_share_components": datasets.dataset_share_components,
    "daily_datasets_added": datasets.daily_datasets_added,
    "lca_summary_by_dataset": datasets.lca_summary_by_dataset,
    "approx_distinct_hashes_per_source": approx.approx_distinct_hashes_per_source,
    "approx_datasets_per_hash_quantiles": approx.approx_datasets_per_hash_quantiles,
    "approx_lca_summary_sample": approx.approx_lca_summary_sample,
    "merged_lca_summary_by_source_set": merge.merged_lca_summary_by_source_set,
    "dataset_containment_search": search.dataset_containment_search,
    "clade_marker_hashes": search.clade_marker_hashes,
    "taxonomy_update_impact": search.taxonomy_update_impact,
    "unmatched_dataset_lineage": search.unmatched_dataset_lineage,
    "late_entry_report": arrivals.late_entry_report,
    "export_command_run": run.export_command_run,
    "merged_file_plot_data": run.merged_file_plot_data,
    "export_run_warnings": run.export_run_warnings,
    "top_hash_lookup": run.top_hash_lookup,
    "dataset_cover_search": cover.dataset_cover_search,
    "sample_lineage_profile": cover.sample_lineage_profile,
    "representative_datasets": curation.representative_datasets,
    "dataset_contamination_report": curation.dataset_contamination_report,
    "index_split_plan": growth.index_split_plan,
    "index_saturation_curve": growth.index_saturation_curve,
    "stream_index_build_sets": streams.stream_index_build_sets,
    "stream_postings_lca_summary": streams.stream_postings_lca_summary,
    "stream_entries_per_hour": streams.stream_entries_per_hour,
}


def main(argv: list[str] | None = None) -> None:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", default="local[*]")
    rows = argparse.ArgumentParser(add_help=False, parents=[session])
    rows.add_argument("--out", help="write the rows there as Parquet instead of printing them")

    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(required=True)
    export_ = commands.add_parser("export", parents=[session], help="export indexes and print the report")
    export_.add_argument("data_dir")
    export_.add_argument("table", help="where to write the exported table")
    export_.add_argument("--index", action="append", metavar="PATH", help="an index directory to export; all by default")
    export_.add_argument("--taxonomy", action="append", metavar="FILE", help="a taxonomy CSV file; later ones override earlier ones")
    export_.add_argument("--summary", metavar="PATH", help="where to write the LCA summary as CSV")
    export_.set_defaults(run=lambda spark, a: run.export_indexes(
        spark, a.data_dir, a.table, a.summary, taxonomy_files=a.taxonomy, indexes=a.index) and None)
    merge_ = commands.add_parser("merge", parents=[session], help="merge the hashes that indexes of an exported table share")
    merge_.add_argument("tables", nargs="+", metavar="table", help="exported tables, also those with unsigned columns")
    merge_.add_argument("merged", help="where to write the merged table")
    merge_.set_defaults(run=lambda spark, a: run.merge_export_files(spark, a.tables, a.merged) and None)
    ranks = commands.add_parser("distribution", parents=[rows], help="percent of hashes per LCA rank")
    ranks.add_argument("files", nargs="+", help="exported .parquet tables, or .csv summaries")
    ranks.set_defaults(run=lambda spark, a: run.rank_distribution_from_files(spark, a.files))
    for name, job in JOBS.items():
        one = commands.add_parser(name, parents=[rows])
        one.add_argument("data_dir")
        one.set_defaults(run=lambda spark, a, job=job: job(spark, a.data_dir))

    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("taxhash").setLevel(logging.INFO)
    df = args.run(build_session(args.master), args)
    if df is None:
        return
    if args.out:
        df.write.parquet(args.out)
    else:
        print(*df.columns, sep="\t")
        for row in df.toLocalIterator():
            print(*row, sep="\t")


if __name__ == "__main__":
    main()
