"""Writers: the export Parquet table, the summary CSV and committed tables."""
