"""The input tables of an index explorer run, read from one folder of Parquet."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("index_dirs", "index_manifest", "index_postings",
               "taxonomy_lines", "lca_report_lines", "index_arrivals")

# With its names and lineage, or with aggregates, a posting takes a few hundred bytes.
POSTINGS_PER_TASK = 500_000


@dataclass
class IndexTables:
    """Lazy handles on the tables of a data folder.

    ``index_dirs``: candidate index directories; ``index_manifest``: one row
    per dataset of an index; ``index_postings``: one row per (hash key,
    dataset) entry; ``taxonomy_lines`` / ``lca_report_lines``: CSV files kept
    as one row per physical line.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @cached_property
    def index_dirs(self) -> DataFrame:
        return self._read("index_dirs")

    @cached_property
    def index_manifest(self) -> DataFrame:
        return self._read("index_manifest")

    @cached_property
    def index_postings(self) -> DataFrame:
        return self._read("index_postings")

    @cached_property
    def index_arrivals(self) -> DataFrame:
        return self._read("index_arrivals")

    @cached_property
    def taxonomy_lines(self) -> DataFrame:
        return self._read("taxonomy_lines")

    @cached_property
    def lca_report_lines(self) -> DataFrame:
        return self._read("lca_report_lines")

    @cached_property
    def parts(self) -> int:
        """Over how many tasks the postings are dealt out (``dataset_members``).

        Counted are the entries, which Parquet knows without reading them.
        """
        return max(self.spark.sparkContext.defaultParallelism, self.index_postings.count() // POSTINGS_PER_TASK)

    def with_taxonomy_lines(self, lines: DataFrame) -> "IndexTables":
        """A copy whose taxonomy comes from ``lines`` (file_name, line_no, line)."""
        return self._with("taxonomy_lines", lines.select("file_name", "line_no", "line"))

    def with_indexes(self, paths: list[str]) -> "IndexTables":
        """A copy that knows only the index directories at ``paths``."""
        return self._with("index_dirs", self.index_dirs.where(F.col("path").isin(list(paths))))

    def _with(self, name: str, table: DataFrame) -> "IndexTables":
        other = IndexTables(self.spark, self.folder)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k in TABLE_NAMES} | {name: table})
        return other

    def postings_path(self) -> str:
        return f"{self.folder.rstrip('/')}/index_postings.parquet"


def load_tables(spark: SparkSession, folder: str) -> IndexTables:
    return IndexTables(spark, folder)
