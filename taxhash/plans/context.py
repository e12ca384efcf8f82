"""Shared, validated inputs of the export family of jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.operators.export import PREFIX_COLUMNS, check_prefix_ids, dataset_dimension, with_versions
from taxhash.operators.joins import fits_broadcast, with_copies
from taxhash.operators.validation import require_valid_indexes
from taxhash.sinks.writers import stored
from taxhash.sources.index import (decoded_postings, index_sources, index_stamps,
                                   manifest_records, stamp_pairs, valid_postings)
from taxhash.sources.tables import IndexTables, load_tables
from taxhash.sources.taxonomy import parse_taxonomy_lines, require_usable, taxonomy_map


@dataclass
class ExportInputs:
    """Inputs of an export over every index of a data folder.

    ``validate`` runs the index and taxonomy checks first, so a run with a bad
    directory or an unusable taxonomy file fails before any work.

    The parsed taxonomy and the dataset dimension (manifest records with their
    lineages) are small and are computed again by each step that reads them,
    beside the scan of the postings. The stamps, one row per index that the user
    gave, are held by the driver.
    """

    tables: IndexTables
    with_taxonomy: bool = True
    validate: bool = True

    def __post_init__(self):
        if self.validate:
            require_valid_indexes(self.tables)
            if self.with_taxonomy:
                require_usable(self.tables.taxonomy_lines, self.parsed_taxonomy)

    @cached_property
    def parsed_taxonomy(self) -> DataFrame:
        """Every taxonomy data line parsed."""
        return parse_taxonomy_lines(self.tables.taxonomy_lines)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def sources(self) -> DataFrame:
        return index_sources(self.tables)

    @cached_property
    def postings(self) -> DataFrame:
        """Distinct decoded postings."""
        return decoded_postings(self.tables)

    @cached_property
    def raw_postings(self) -> DataFrame:
        """Valid postings with repeats (enough for min/max aggregates)."""
        return valid_postings(self.tables)

    @property
    def parts(self) -> int:
        return self.tables.parts

    @cached_property
    def manifest(self) -> DataFrame:
        """Manifest records of the indexes."""
        return manifest_records(self.tables)

    @cached_property
    def stamps(self) -> DataFrame:
        """(source, dir_id, ksize, scaled, datasets) per index with a manifest."""
        stamps = stamp_pairs(self.manifest)
        return self.spark.createDataFrame(stamps.collect(), stamps.schema)

    @cached_property
    def stamps_checked(self) -> DataFrame:
        """Stamps with the uniformity columns."""
        return index_stamps(self.tables)

    @cached_property
    def taxonomy(self) -> DataFrame | None:
        return taxonomy_map(self.tables.taxonomy_lines, self.parsed_taxonomy) if self.with_taxonomy else None

    @cached_property
    def _dimension(self) -> DataFrame:
        return dataset_dimension(self.manifest, self.taxonomy, prefix_ids=True)

    @cached_property
    def datasets_fit(self) -> bool:
        """Whether the dataset dimension is small enough to broadcast."""
        return fits_broadcast(self._dimension.drop(*PREFIX_COLUMNS))

    @cached_property
    def datasets(self) -> DataFrame:
        """Dataset dimension for ``join_datasets``, broadcast when its size allows."""
        dim = self._dimension.drop(*PREFIX_COLUMNS)
        return F.broadcast(dim) if self.datasets_fit else self._copied.drop(*PREFIX_COLUMNS)

    @cached_property
    def _copied(self) -> DataFrame:
        """The dimension for joins without a broadcast."""
        return stored(with_copies(self._dimension, self.raw_postings), "datasets")

    def datasets_before_and_after(self, earlier: DataFrame) -> DataFrame:
        """Dataset dimension with prefix ids by the taxonomy map ``earlier`` and by that of the inputs.

        For ``hash_buckets`` with the versions ``_before`` and ``_after``.
        """
        check_prefix_ids(self.taxonomy.select("lineage").unionByName(earlier.select("lineage")))
        both = with_versions(before=dataset_dimension(self.manifest, earlier, prefix_ids=True), after=self._dimension)
        return F.broadcast(both) if fits_broadcast(both) else stored(with_copies(both, self.raw_postings), "datasets")

    @cached_property
    def datasets_with_ids_fit(self) -> bool:
        """Whether the dimension with prefix ids is small enough to broadcast."""
        return fits_broadcast(self._dimension.drop("display_name", "accession"))  # no job joins these

    @cached_property
    def datasets_with_ids(self) -> DataFrame:
        """Dataset dimension with prefix ids, checked for id collisions."""
        if self.taxonomy is not None:
            check_prefix_ids(self.taxonomy)
        return F.broadcast(self._dimension) if self.datasets_with_ids_fit else self._copied


def export_inputs(spark: SparkSession, data_dir: str, with_taxonomy: bool = True,
                  validate: bool = True) -> ExportInputs:
    return ExportInputs(load_tables(spark, data_dir), with_taxonomy, validate)
