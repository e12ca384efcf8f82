"""CSV records from physical lines: a line break inside quotes belongs to its field.

Each line turns "inside quotes or not" at its start into the same at its end.
These turns are combined block by block, so a file of any length is split over
many tasks and an open quote is still carried from block to block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16

# Whole fields up to a quoted one that does not end. Possessive, so long fields don't recurse.
_OPEN_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def ends_in_quotes(text: Column) -> Column:
    """True when a text that starts with a new field ends inside a quoted one."""
    return text.rlike(_OPEN_QUOTE)


def _inside_before(rows: DataFrame, group: list[str], order: str, start: Column) -> DataFrame:
    """Add ``inside``: 1 where a row starts inside quotes, given ``start`` for the group's first row.

    ``flip``: 1 where a row turns the state around; ``sets``: the state after a
    row that does not depend on the one before it, else null.
    """
    until = Window.partitionBy(*group).orderBy(order)
    flips = F.sum("flip").over(until.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("flips", flips)
    known = F.last(F.col("sets") + F.col("flips"), ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("inside", (F.coalesce(known, start) + F.col("flips") - F.col("flip")) % 2)


def csv_records(lines: DataFrame) -> DataFrame:
    """One row per record: (file_name, line_no, line), numbered by its first line.

    ``lines``: (file_name, line_no, line), physical lines without their line
    feed. The lines of a record are joined by line feeds. A quote that is never
    closed takes the rest of its file into its record.
    """
    lines = lines.select("file_name", "line_no", "line")
    if lines.where(ends_in_quotes(F.col("line"))).isEmpty():    # every record is one line
        return lines
    after_out, after_in = ends_in_quotes(F.col("line")).cast("int"), ends_in_quotes(F.concat(F.lit('"'), "line")).cast("int")
    turns = (lines.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
             .withColumn("sets", F.when(after_out == after_in, after_out))
             .withColumn("flip", F.when(after_out > after_in, 1).otherwise(0)))
    block = ["file_name", "block"]
    within = _inside_before(turns, block, "line_no", F.lit(0))
    last_set = F.max_by(F.col("sets") + F.col("flips"), F.when(F.col("sets").isNotNull(), F.col("line_no")))
    blocks = (within.groupBy(*block).agg(F.sum("flip").alias("all_flips"), last_set.alias("last_set"))
              .select(*block, ((F.col("last_set") + F.col("all_flips")) % 2).alias("sets"), (F.col("all_flips") % 2).alias("flip")))
    starts = _inside_before(blocks, ["file_name"], "block", F.lit(0)).select(*block, F.col("inside").alias("start"))
    placed = _inside_before(turns.join(starts, block), block, "line_no", F.col("start"))
    first = F.when(F.col("inside") == 0, F.col("line_no"))
    begun = placed.groupBy(*block).agg(F.max(first).alias("last_first"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select(*block, F.max("last_first").over(earlier).alias("from_before"))
    until = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (placed.withColumn("first", F.max(first).over(until)).join(begun, block)
                .select("file_name", F.coalesce("first", "from_before").alias("first"), "line_no", "line"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (numbered.groupBy("file_name", "first").agg(parts.alias("parts"))
            .select("file_name", F.col("first").alias("line_no"), F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("line")))
