"""What an export leaves out, counted while the table is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from taxhash.functions.hashes import key_is_valid
from taxhash.plans.context import ExportInputs
from taxhash.sources.taxonomy import dropped_rows

WARNINGS = "origin string, warning string, count bigint"


class DropCounts:
    """Counters of one export run, carried by the plan that writes the table.

    Give ``entries`` the raw postings that the export reads and ``members`` to
    ``export_table`` as its ``watch``; after the write, ``rows`` has the counts.
    """

    def __init__(self, inputs: ExportInputs):
        self.inputs = inputs
        self.names = {r.dir_id: r.source for r in inputs.sources.collect()}    # one row per index
        self._entries, self._members = Observation(), Observation()

    def entries(self, postings: DataFrame) -> DataFrame:
        valid = key_is_valid(F.col("hash_key"))
        kinds = {"bad_key": ~valid, "undecodable": valid & F.col("dataset_idx").isNull()}
        return postings.observe(self._entries, F.count(F.lit(1)).alias("entries"), *[
            F.count_if(F.coalesce((F.col("dir_id") == d) & dropped, F.lit(False))).alias(f"{kind} {d}") for d in self.names for kind, dropped in kinds.items()])

    def members(self, members: DataFrame) -> DataFrame:
        return members.observe(self._members, *[
            F.count_if((F.col("dir_id") == d) & F.col("backed").isNull()).alias(f"unknown_dataset {d}") for d in self.names])

    def rows(self) -> list[tuple[str, str, int]]:
        """(origin, warning, count) of everything left out, taxonomy rows included.

        Observed counters take a task's rows twice when a lost executor makes it
        run again. The number of all entries shows that; they are then counted anew.
        """
        found = self._entries.get
        if found.pop("entries") != self.inputs.tables.index_postings.count():
            again = DropCounts(self.inputs)
            again.entries(self.inputs.tables.index_postings).write.format("noop").mode("overwrite").save()
            found = again._entries.get
            found.pop("entries")
        kinds = [(key.split()[0], int(key.split()[1]), n) for key, n in (found | self._members.get).items()]
        drops = [(self.names[d], kind, n) for kind, d, n in kinds if n]
        if self.inputs.with_taxonomy:
            drops += [tuple(r) for r in dropped_rows(self.inputs.parsed_taxonomy).collect()]    # two rows per file at most
        return drops
